"""Command-line interface for the corpus jobs."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tallybook.llm.jobs import ALL_JOBS
from tallybook.session import build_session
from tallybook.sources.exports import write_table
from tallybook.sources.folders import Folder


def main(
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
    argv: Sequence[str] | None = None,
) -> None:
    """Run the selected job on a directory of input tables and write the result as Parquet."""
    jobs = jobs or {job.__name__: job for job in ALL_JOBS}
    job_summaries = "\n".join(
        f"{name:27}{inspect.getdoc(job).splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        epilog=job_summaries, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the names below"
    )
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument(
        "--out",
        required=True,
        help="the folder for result/ and whatever else the job stores",
    )
    args = parser.parse_args(argv)

    spark, job = build_session(), jobs[args.job]
    output_folder = Folder(spark, args.out)
    job_kwargs = (
        {"out_dir": (output_folder / "archives").path}
        if "out_dir" in inspect.signature(job).parameters
        else {}
    )
    write_table(job(spark, args.data, **job_kwargs), output_folder / "result").show()
