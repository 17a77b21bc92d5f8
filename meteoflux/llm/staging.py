"""Intermediate results kept as Parquet in the cluster's shared folder.

A staged table cuts lineage, survives lost executors and gives later joins a measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflux.session import new_run_folder


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to a new folder under the shared root and read it back."""
    spark: SparkSession = df.sparkSession
    path = new_run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
