"""Intermediate tables that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from textlinks.session import work_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps read the files instead of computing the table again, also
    after an executor is lost, and plan their joins by the table's true size.
    """
    path = work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
