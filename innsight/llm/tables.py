"""Small helpers shared by the operators: stored intermediate tables and Arrow columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.sources.store import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    The result no longer depends on the executors that computed it, and it is
    computed once however often it is used.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(text: str = "text") -> Column:
    """A text column's bytes, as the array code reads them."""
    return F.col(text).cast("binary").alias("text")
