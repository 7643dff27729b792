"""The command line for the corpus jobs: `python -m signalyard.llm JOB --data FOLDER --out FOLDER`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from signalyard.llm import queries
from signalyard.session import build_session

JOBS = (
    queries.personal_data,
    queries.document_languages,
    queries.document_quality,
    queries.url_verdicts,
    queries.duplicate_groups,
    queries.benchmark_leaks,
    queries.source_mix,
    queries.token_sequences,
    queries.token_totals,
    queries.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        "signalyard.llm", description="Run a corpus job over a data folder."
    )
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    parser.add_argument("--out", required=True, help="where the job keeps its files")
    parser.add_argument(
        "--result",
        default="result",
        help="the name of the new result table in that folder",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    options = parser.parse_args(argv)
    job = jobs_by_name[options.job]
    job_kwargs = (
        {"out_dir": options.out}
        if "out_dir" in inspect.signature(job).parameters
        else {}
    )
    job(build_session(options.local), options.data, **job_kwargs).write.parquet(
        f"{options.out}/{options.result}"
    )


if __name__ == "__main__":
    main()
