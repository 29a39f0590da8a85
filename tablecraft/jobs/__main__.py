"""List the warehouse jobs, or run one by name."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablecraft import jobs


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the package's public functions with the signature ``(spark, data_dir) -> DataFrame``, by name."""
    jobs_by_name = {}
    for module in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            signature = inspect.signature(function)
            is_job = (
                list(signature.parameters) == ["spark", "data_dir"]
                and signature.return_annotation == "DataFrame"
            )
            if is_job and not name.startswith("_"):
                jobs_by_name[name] = function
    return jobs_by_name


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job, or list all jobs with their descriptions if none is given."""
    jobs_by_name = discover_jobs()
    parser = argparse.ArgumentParser(
        prog="python -m tablecraft.jobs", description=__doc__
    )
    parser.add_argument("job", nargs="?", choices=jobs_by_name, metavar="JOB")
    parser.add_argument(
        "data_dir",
        nargs="?",
        metavar="DATA_DIR",
        help="the folder that holds the inputs",
    )
    parser.add_argument(
        "--output",
        help="a new folder to write the result to as Parquet, instead of showing it",
    )
    arguments = parser.parse_args(argv)
    if not arguments.job:
        for name, job in jobs_by_name.items():
            print(f"{name:<33} {inspect.getdoc(job).splitlines()[0]}")
        return
    if not arguments.data_dir:
        parser.error("a job needs DATA_DIR")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tablecraft").setLevel(logging.INFO)
    result_df = jobs_by_name[arguments.job](
        SparkSession.builder.appName(arguments.job).getOrCreate(), arguments.data_dir
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
