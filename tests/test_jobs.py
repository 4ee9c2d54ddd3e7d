"""Jobs: landing, enrichment, label load, label CSV and streaming ingest."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from granary.plans.labels import seed_categories
from granary.sources.label_csv import MissingColumns, scan_label_csv, write_label_csv


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


FILE_SCHEMA = "source_file string, file_time timestamp_ntz, target_group_id long, target_groups string, labels string"


def test_label_csv_round_trip(spark, scratch):
    # Made-up label rows with commas, quotes, newlines and words that look like NULL.
    labels = spark.createDataFrame(
        [(1, 'a, "quoted"\nnext line', "[1, 2]"), (2, "NA", None), (3, "", "['3']"), (4, "  padded text ", " [4]")],
        "target_group_id long, target_groups string, labels string",
    )
    write_label_csv(labels, f"{scratch}/csv")
    back = scan_label_csv(spark, f"{scratch}/csv").select(*labels.columns)
    assert rows_of(back) == rows_of(labels.withColumn(
        "target_groups", F.when(F.col("target_groups") == "", None).otherwise(F.col("target_groups"))
    ))
    write_label_csv(labels.drop("labels"), f"{scratch}/bad")
    with pytest.raises(MissingColumns, match="labels"):
        scan_label_csv(spark, f"{scratch}/bad")
