"""Command-line interface for the corpus jobs: ``python -m starloom.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from starloom.llm import jobs
from starloom.session import build_session

JOBS = (
    jobs.language_id,
    jobs.kneser_ney_quality,
    jobs.bloom_lm_scores,
    jobs.license_scan,
    jobs.exact_dedup,
    jobs.simhash_near_dedup,
    jobs.suffix_array_dedup,
    jobs.benchmark_decontamination,
    jobs.retrieval_packing,
    jobs.token_parquet,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job on a directory of input tables, and write or show its result."""
    parser = argparse.ArgumentParser(
        prog="starloom.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "folder",
            help="holds documents.parquet and any other table that the job reads",
        )
        subparser.add_argument(
            "--output",
            help="new folder for the whole result; without it the first rows are shown",
        )
        subparser.set_defaults(job=job)

    args = parser.parse_args(argv)
    result_df = args.job(build_session(), args.folder)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
