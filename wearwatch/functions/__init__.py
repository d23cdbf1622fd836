"""Spark SQL expression builders.

These functions take and return SQL strings, for use with ``selectExpr``, ``where`` or ``expr``.
The expressions are large, and Spark parses one string much faster than Python can build the
equivalent ``Column`` objects. All expressions support whole-stage code generation.
"""
