"""Run one corpus job on a folder of tables, and show or save its result."""

import argparse
import inspect
from collections.abc import Sequence

from cupel.llm import jobs
from cupel.session import build_session

JOBS = (
    jobs.quality_verdicts,
    jobs.language_labels,
    jobs.fluency_scores,
    jobs.near_copy_groups,
    jobs.passage_removals,
    jobs.line_removals,
    jobs.benchmark_leaks,
    jobs.mixture_plan,
    jobs.shard_manifest,
    jobs.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cupel.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        help_text = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            job.__name__, help=help_text.splitlines()[0], description=help_text
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "data_dir", help="the folder of documents.parquet and its relatives"
        )
        job_parser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )

    options = parser.parse_args(argv)
    result = options.job(build_session(), options.data_dir)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
