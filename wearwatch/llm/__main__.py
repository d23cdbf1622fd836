"""Run a corpus job on a folder of tables and write its result as Parquet."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from wearwatch.llm import jobs
from wearwatch.session import get_or_create_session

JOBS = (
    jobs.url_verdicts,
    jobs.quality_scores,
    jobs.language_predictions,
    jobs.exact_copies,
    jobs.near_copies,
    jobs.benchmark_overlap,
    jobs.language_model_scores,
    jobs.word_piece_counts,
    jobs.source_mixture,
    jobs.token_files,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="wearwatch.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=doc.partition("\n")[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument("result", help="a new folder to write the result to")
        if job is jobs.token_files:
            subparser.add_argument("--out-dir", help="a new folder for the token files")
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wearwatch").setLevel(logging.INFO)
    job(get_or_create_session(), **options).write.parquet(result_path)


if __name__ == "__main__":
    main()
