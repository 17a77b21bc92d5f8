"""Stored tables as Parquet under a folder, read with their declared types."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meteoflux import schemas
from meteoflux.operators.literals import empty_frame


def table_path(folder: str, name: str) -> str:
    """Where table `name` lives under `folder`: `<folder>/<name>.parquet`."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _same_types(actual: T.StructType, declared: T.StructType) -> bool:
    got = [(f.name, f.dataType) for f in actual.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    return got == want


def check_schema(df: DataFrame, declared: T.StructType, what: str) -> DataFrame:
    """Fail unless `df` has exactly the declared column names and types."""
    if not _same_types(df.schema, declared):
        raise ValueError(f"{what} has schema {df.schema.simpleString()}, "
                         f"declared {declared.simpleString()}")
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a stored table, checking its schema when it is one of the declared tables."""
    df = spark.read.parquet(table_path(folder, name))
    declared = schemas.TABLES.get(name)
    return check_schema(df, declared, name) if declared is not None else df


def _is_missing_path(e: AnalysisException) -> bool:
    cond = e.getCondition() if hasattr(e, "getCondition") else e.getErrorClass()
    return cond == "PATH_NOT_FOUND"


def read_or_empty(spark: SparkSession, folder: str, name: str,
                  declared: T.StructType | None = None) -> DataFrame:
    """Read a table for serving; a table that does not exist yet reads as zero rows.

    Any other failure (unreadable files, a schema other than the declared one) raises.
    """
    declared = declared or schemas.TABLES[name]
    try:
        df = spark.read.parquet(table_path(folder, name))
    except AnalysisException as e:
        if _is_missing_path(e):
            return empty_frame(spark, declared)
        raise
    return check_schema(df, declared, name)


def scan_history(spark: SparkSession, folder: str, name: str = "reading_log") -> DataFrame:
    """The whole reading log with its declared types, split across tasks by file splits
    (see `meteoflux.sources.jdbc.scan_table` for the database form)."""
    return read_table(spark, folder, name)


def create_tables(spark: SparkSession, folder: str,
                  names: tuple = ("reading_log", "alert_log", "city_metrics")) -> list[str]:
    """Create each named table as an empty Parquet table with its declared schema,
    unless it exists already. Returns the names it created."""
    made = []
    for name in names:
        try:
            spark.read.parquet(table_path(folder, name))
        except AnalysisException as e:
            if not _is_missing_path(e):
                raise
            empty_frame(spark, schemas.TABLES[name]).coalesce(1).write.mode("ignore") \
                .parquet(table_path(folder, name))
            made.append(name)
    return made
