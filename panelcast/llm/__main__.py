"""Run a corpus query on a folder of tables, or turn its documents into training sequences."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from panelcast.llm import queries
from panelcast.runtime import files
from panelcast.runtime.session import build_session, configure_shuffle_partitions

QUERIES = {
    query.__name__: query
    for query in (
        queries.host_quality_rules,
        queries.quality_scores,
        queries.language_model_scores,
        queries.near_duplicates,
        queries.repeated_passages,
        queries.personal_data,
        queries.token_counts,
        queries.byte_bpe_round_trip,
        queries.packed_pieces,
        queries.training_sequences,
        queries.nearest_embeddings,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    summaries = (f"{name:24}{inspect.getdoc(query)}" for name, query in QUERIES.items())
    parser = argparse.ArgumentParser(
        prog="python -m panelcast.llm",
        description=__doc__,
        epilog="\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    parser.add_argument("input", help="folder of the Parquet tables")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--memory", default="4g", help="JVM heap, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)

    spark_conf = {"spark.driver.memory": args.memory}
    spark = build_session(f"panelcast {args.name}", args.master, spark_conf)
    configure_shuffle_partitions(spark, files.size(spark, args.input))
    QUERIES[args.name](spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
