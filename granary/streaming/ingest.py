"""Streaming ingestion of snapshot files as they arrive.

The inbox is read with Structured Streaming's file source.  A delivery may come in
several files and these in several micro-batches, so each batch first stores its
rows by load and batch, and every load that it touches is then landed again from all
its stored rows.  A batch that is replayed after a failure replaces its own rows; the
checkpoint records which files were taken, so a restart never reads them again; and
landed files move from the inbox to the archive.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from granary.config import work_dir
from granary.jobs.land import land_snapshots
from granary.schemas import SNAPSHOT_FILE_SCHEMA
from granary.sources.sinks import replace_partitions
from granary.sources.snapshots import conform_schema

STAGED_SCHEMA = T.StructType([*SNAPSHOT_FILE_SCHEMA.fields, T.StructField("batch_id", T.LongType())])


def snapshot_stream(
    spark: SparkSession,
    inbox: str,
    archive_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of the snapshot rows arriving in ``inbox``."""
    reader = spark.readStream.schema(SNAPSHOT_FILE_SCHEMA)
    if archive_dir is not None:
        reader = reader.option("cleanSource", "archive").option(
            "sourceArchiveDir", archive_dir
        )
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(inbox)


def _retire_last_batch(spark: SparkSession, inbox: str, run_stream) -> None:
    """Make Spark archive the files of the last batch.

    Spark retires a batch's files when the next batch begins.  An empty file that this
    function puts into the inbox, and takes out again, makes one more batch.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = lambda text: hadoop.Path(text)
    made = work_dir(spark, "marker")
    spark.createDataFrame([], SNAPSHOT_FILE_SCHEMA).drop("source_file").coalesce(1).write.parquet(made)
    files = path(inbox).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    part = next(f.getPath() for f in files.listStatus(path(made)) if f.getPath().getName().startswith("part-"))
    name = f"end-{uuid.uuid4().hex}"
    by_load = any("=" in f.getPath().getName() for f in files.listStatus(path(inbox)))
    marker = path(f"{inbox}/source_file={name}" if by_load else f"{inbox}/{name}.parquet")
    if by_load:
        files.mkdirs(marker)
        files.rename(part, path(f"{marker}/{name}.parquet"))
    else:
        files.rename(part, marker)
    try:
        run_stream().awaitTermination()
    finally:
        files.delete(marker, True)


def ingest_arrivals(
    spark: SparkSession,
    inbox: str,
    raw_path: str,
    checkpoint_path: str,
    verdicts_path: str,
    staging_path: str,
    archive_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Land every file that has arrived in ``inbox`` exactly once.

    Runs with ``availableNow``: it takes all files present, in micro-batches,
    and stops; call it again (or on a schedule) for later arrivals.  Read the result
    with ``read_raw`` and ``read_rejections``.
    """

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        rows = conform_schema(batch).withColumn("batch_id", F.lit(batch_id))
        replace_partitions(rows, staging_path, ["source_file", "batch_id"])
        staged = spark.read.schema(STAGED_SCHEMA).parquet(staging_path)
        # One name for each load in the batch, so that only their folders are read.
        touched = staged.where(F.col("batch_id") == batch_id).select("source_file").distinct()
        names = [r.source_file for r in touched.collect()]
        if names:
            loads = staged.where(F.col("source_file").isin(names)).drop("batch_id")
            land_snapshots(loads, raw_path, verdicts_path)

    def run_stream() -> StreamingQuery:
        stream = snapshot_stream(spark, inbox, archive_dir, max_files_per_trigger)
        return (
            stream.writeStream.foreachBatch(land_batch)
            .option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )

    query = run_stream()
    query.awaitTermination()
    if archive_dir is not None and query.lastProgress is not None:
        _retire_last_batch(spark, inbox, run_stream)
    return query
