"""Run any query or job on a folder of input tables."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from panelcast import catalog
from panelcast.runtime import files
from panelcast.runtime.session import build_session, configure_shuffle_partitions
from panelcast.sources.outputs import JobOutput


def main(argv: Sequence[str] | None = None) -> None:
    tasks = catalog.discover_tasks()
    args = _build_parser(list(tasks)).parse_args(argv)
    if args.command == "list":
        for name, task in tasks.items():
            print(f"{name:34}{catalog.get_task_summary(task)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    spark_conf = {"spark.driver.memory": args.memory}
    spark = build_session(f"panelcast {args.name}", args.master, spark_conf)
    configure_shuffle_partitions(spark, files.size(spark, args.input))

    task = tasks[args.name]
    if catalog.accepts_output_folder(task):
        result = task(spark, args.input, args.output)
        result_format = args.format
    else:
        result = task(spark, args.input)
        result_format = args.format or "parquet"

    if result_format == "parquet":
        JobOutput(spark, args.output).write_table(result, args.name)
    elif result_format == "csv":
        JobOutput(spark, args.output).write_csv(result, args.name)


def _build_parser(names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="panelcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show all queries and jobs")
    run = subparsers.add_parser("run", help="run one query or job")
    run.add_argument(
        "name", choices=names, metavar="name", help="a name shown by `list`"
    )
    run.add_argument("input", help="folder of the input tables, as Parquet or CSV")
    run.add_argument("output", help="folder for the results")
    run.add_argument(
        "--format",
        choices=("parquet", "csv"),
        help="save the result as <output>/<name>; by default Parquet for a query, while a job "
        "writes only its own outputs",
    )
    run.add_argument("--master", help="Spark master, unless spark-submit sets it")
    run.add_argument(
        "--memory", default="4g", help="JVM heap, unless spark-submit starts the JVM"
    )
    return parser
