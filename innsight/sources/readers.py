"""Typed scans of the inputs.

Parquet tables are read by name from a data folder and cast field by field to
the declared schema; columns the schema does not name are dropped, and columns
it names but the file lacks come back as typed NULLs. Column pruning and filter
pushdown still reach the Parquet scan because the casts are plain projections.
"""

from __future__ import annotations

import csv
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsight.sources import schemas

# Lines of an export file that are looked through for copies in one task.
LINES_TOGETHER = 10_000


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's fields from ``df`` in order, one cast per field."""
    present = set(df.columns)
    cols = [
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = schemas.INPUT_SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def _files_by_header(spark: SparkSession, path: str, names: list[str], sep: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files under ``path``, grouped by the order of their columns.

    Raises an error that names the file and the header if a file lacks one of
    ``names``, has another one or repeats one. One line per file reaches Spark's
    driver, which knows every file by name anyway.
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("position"),
        F.col("_metadata.file_block_start").alias("block"),
    )
    first = lines.where("block = 0").groupBy("file").agg(F.min_by("value", "position").alias("header"))
    found: dict[tuple[str, ...], list[str]] = {}
    for row in first.orderBy("file").collect():
        header = next(csv.reader([row.header.removeprefix("\ufeff")], delimiter=sep), [])
        for problem, wrong in (
            ("lacks the header", [n for n in names if n not in header]),
            ("has the unknown header", [h for h in header if h not in names]),
            ("repeats the header", [h for h in header if header.count(h) > 1]),
        ):
            if wrong:
                raise ValueError(f"{row.file} {problem} {wrong[0]!r}")
        found.setdefault(tuple(header), []).append(row.file)
    return found


def read_export_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read export lines from CSV files that carry the landing columns too, each field by its header.

    Columns may stand in any order, and differently in each file. Text stays as
    written, with its spaces, quotes and line breaks; only empty text becomes
    NULL. A line that was delivered twice counts once. Every file's header is
    checked before any is read.
    """
    landing = [c for c in schemas.PMS_EXPORT_LINES.fieldNames() if c not in schemas.EXPORT_TEXT_COLUMNS]
    columns = dict(zip(landing + schemas.EXPORT_CSV_HEADERS, landing + schemas.EXPORT_TEXT_COLUMNS))
    parts = [
        spark.read.csv(
            files, schema=", ".join(f"`{h}` string" for h in header), header=True, sep=sep, escape='"', multiLine=True, mode="FAILFAST",
        ).select(*[F.nullif(F.col(f"`{h}`"), F.lit("")).alias(c) for h, c in columns.items()])
        for header, files in _files_by_header(spark, path, list(columns), sep).items()
    ]
    if not parts:
        return spark.createDataFrame([], schemas.PMS_EXPORT_LINES)
    lines = conform(reduce(DataFrame.unionByName, parts), schemas.PMS_EXPORT_LINES)
    # Neighbouring lines, which are much alike, stay together: they compress well when moved, and each is sorted only once.
    lines = lines.withColumn("stretch", F.floor(F.col("file_line") / LINES_TOGETHER)).repartition("export_file", "stretch")
    return lines.dropDuplicates(["export_file", "stretch", "file_line"]).drop("stretch")


def read_pms_export_csv(
    spark: SparkSession,
    path: str,
    hotel_id: int | None = None,
    hotel_id_pattern: str | None = None,
    sep: str = ";",
) -> DataFrame:
    """Read landed PMS export CSV files with an all-text schema (no inference).

    Each file is read whole, so ``file_line`` is the exact line number in the
    file (the header is line 1) and stays the same on every re-read; an export
    file is one hotel's daily extract and fits easily in a task. The file name
    becomes ``export_file`` and its modification time ``exported_at``. The hotel
    is ``hotel_id``, or the first group of ``hotel_id_pattern`` matched against
    the file name. Fields are taken by their header, in whatever order they stand;
    a missing, unknown or repeated header is an error. Quoted fields must not
    contain line breaks.
    """
    parts = [
        _read_landed(spark, files, header, hotel_id, hotel_id_pattern, sep)
        for header, files in _files_by_header(spark, path, schemas.EXPORT_CSV_HEADERS, sep).items()
    ]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schemas.PMS_EXPORT_LINES)


def _read_landed(
    spark: SparkSession, paths: list[str], header: tuple[str, ...], hotel_id: int | None, hotel_id_pattern: str | None, sep: str
) -> DataFrame:
    """Read landed files whose columns stand in the order of ``header``."""
    text_schema = ", ".join(f"`{h}` string" for h in header)
    files = (
        spark.read.text(paths, wholetext=True)
        .select(
            F.col("value"),
            F.col("_metadata.file_name").alias("export_file"),
            F.col("_metadata.file_modification_time").alias("exported_at"),
        )
    )
    lines = files.select(
        "export_file",
        "exported_at",
        F.posexplode(F.split(F.regexp_replace("value", "\r", ""), "\n")).alias("idx", "line"),
    ).where((F.col("idx") > 0) & (F.length("line") > 0))
    parsed = lines.select(
        "export_file",
        "exported_at",
        (F.col("idx") + 1).cast("int").alias("file_line"),
        F.from_csv("line", text_schema, {"sep": sep}).alias("r"),
    )
    if hotel_id_pattern is not None:
        hotel = F.regexp_extract("export_file", hotel_id_pattern, 1).cast("long")
    else:
        hotel = F.lit(hotel_id).cast("long")
    renamed = parsed.select(
        hotel.alias("hotel_id"),
        "export_file",
        "file_line",
        "exported_at",
        *[F.col("r")[h].alias(c) for h, c in zip(schemas.EXPORT_CSV_HEADERS, schemas.EXPORT_TEXT_COLUMNS)],
    )
    return conform(renamed, schemas.PMS_EXPORT_LINES)
