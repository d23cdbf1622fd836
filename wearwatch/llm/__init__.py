"""Prepare text corpora for training language models.

``jobs`` runs each operator on a folder of tables. The rest of the library does not depend on this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
