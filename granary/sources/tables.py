"""Reading the warehouse input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INPUT_TABLES = [
    "grant_applications",
    "registry_entries",
    "registry_failures",
    "lookup_log",
    "audience_labels",
    "audience_categories",
]

# Timestamps in the inputs are naive local times.
_NAIVE_TIME_COLUMNS = {"grant_applications": ["file_time"], "lookup_log": ["load_datetime"]}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; a missing table is an error."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    for c in _NAIVE_TIME_COLUMNS.get(name, []):
        if dict(df.dtypes).get(c) != "timestamp_ntz":
            df = df.withColumn(c, F.col(c).cast("timestamp_ntz"))
    return df
