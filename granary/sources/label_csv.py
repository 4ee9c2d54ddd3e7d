"""Label files: CSV with a header, one row per target-group text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.schemas import REQUIRED_LABEL_COLUMNS


class MissingColumns(ValueError):
    """A label file lacks required columns."""


def scan_label_csv(
    spark: SparkSession, path: str, required: Sequence[str] = REQUIRED_LABEL_COLUMNS
) -> DataFrame:
    """Read a label CSV, keeping quoted newlines; fail naming missing columns.

    Every field is read as text and only an empty field is missing, so words
    like ``NA`` or ``null`` stay text.  ``target_group_id`` is optional and
    becomes a bigint when present.
    """
    df = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise MissingColumns(
            f"label file lacks required columns: {', '.join(missing)}; "
            f"found: {', '.join(df.columns)}"
        )
    if "target_group_id" in df.columns:
        df = df.withColumn("target_group_id", F.col("target_group_id").cast("bigint"))
    return df


def write_label_csv(df: DataFrame, path: str) -> None:
    """Write label rows as a CSV folder with headers (quotes escaped by
    doubling and white space kept, so every text round-trips)."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
