"""The whole job from the command line: crawl files and a gazetteer in, graph files and a separation out."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from textlinks.plans import jobs
from textlinks.session import local_session


def main(arguments: list[str] | None = None) -> None:
    """Build the graph, write its files and print the counts and the answer."""
    parser = argparse.ArgumentParser(prog="python -m textlinks", description=__doc__)
    parser.add_argument("mode", choices=["local", "cluster"], help="start Spark on this machine, or use the session that spark-submit sets up")
    parser.add_argument("dictionary", help="gazetteer lines, names in the first comma-separated field")
    parser.add_argument("crawl", help="a crawl file, or a folder of them")
    parser.add_argument("start")
    parser.add_argument("target")
    parser.add_argument("out", help="folder for the edge, adjacency, count and trace files")
    args = parser.parse_args(arguments)
    spark = local_session() if args.mode == "local" else SparkSession.builder.getOrCreate()
    row, _, _ = jobs.crawl_files_to_separation(spark, args.dictionary, args.crawl, args.out, args.start, args.target)
    row.show(truncate=False)


if __name__ == "__main__":
    main()
