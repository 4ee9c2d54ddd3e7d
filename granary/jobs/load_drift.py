"""Drift between loads: stored profiles, and each load compared with all before it.

A profile holds row and NULL counts and two mergeable sketches for each column of a
load: one of its distinct values and one of the spread of its sizes.  Profiles are a
few kilobytes each, so comparing a new load never reads earlier rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.schemas import APPLICATION_COLUMNS, BUSINESS_COLUMNS
from granary.sources.sinks import sink_append, stored_table

# Precision of the sketches: distinct counts within about 1 %, shares within 0.5 %.
DISTINCT_LOG_BUCKETS = 14
SPREAD_SIZE = 1000

# Number of equal parts in which the spreads of two sides are compared.
PARTS = 400

# Walks through the quantiles of both sides in order and counts those passed on each.
_LARGEST_GAP = f"""aggregate(
    array_sort(concat(
        transform(_now, q -> struct(q AS at, 1 AS now, 0 AS earlier)),
        transform(_earlier, q -> struct(q AS at, 0 AS now, 1 AS earlier)))),
    struct(cast(NULL AS double) AS at, 0 AS now, 0 AS earlier, 0 AS gap),
    (passed, q) -> struct(
        q.at AS at, passed.now + q.now AS now, passed.earlier + q.earlier AS earlier,
        if(q.at > passed.at, greatest(passed.gap, abs(passed.now - passed.earlier)), passed.gap) AS gap),
    passed -> passed.gap / {PARTS})"""


def _size(name: str, kind: T.DataType) -> Column:
    """Numbers count as their value, dates as their day, texts as their length."""
    if isinstance(kind, T.StringType):
        size = F.char_length(name)
    elif isinstance(kind, T.DateType):
        size = F.unix_date(name)
    elif isinstance(kind, T.BooleanType):
        size = F.col(name).cast("int")
    else:
        size = F.col(name)
    return size.cast("double")


def profile_loads(snapshot: DataFrame) -> DataFrame:
    """One row for each load and business column, exact repeats inside a load left out.

    Values leave the scan as a hash and a size, so no long text is shuffled.
    """
    whole_row = F.sha2(F.to_json(F.struct(*BUSINESS_COLUMNS, "source_file", "file_time")), 256)
    measured = [
        F.when(F.col(name).isNotNull(), F.struct(F.xxhash64(name).alias("hash"), _size(name, kind).alias("size"))).alias(name)
        for name, kind, _ in APPLICATION_COLUMNS
    ]
    rows = snapshot.select("source_file", "file_time", whole_row.alias("_row"), *measured)
    profile = lambda name: F.struct(
        F.lit(name).alias("column_name"),
        F.count(name).alias("n_values"),
        F.hll_sketch_agg(f"{name}.hash", DISTINCT_LOG_BUCKETS).alias("distinct"),
        F.kll_sketch_agg_double(f"{name}.size", SPREAD_SIZE).alias("spread"),
    )
    return (
        rows.dropDuplicates(["source_file", "_row"])
        .groupBy("source_file")
        .agg(
            F.max("file_time").alias("file_time"),
            F.count(F.lit(1)).alias("row_count"),
            F.array(*[profile(name) for name in BUSINESS_COLUMNS]).alias("profiles"),
        )
        .select("source_file", "file_time", "row_count", F.inline("profiles"))
    )


def store_profiles(snapshot: DataFrame, path: str) -> DataFrame:
    """Add the profiles of loads that the table at ``path`` lacks; returns the table."""
    stored = stored_table(snapshot.sparkSession, path)
    if stored is not None:
        snapshot = snapshot.join(stored.select("source_file").distinct(), "source_file", "left_anti")
    sink_append(profile_loads(snapshot), path)
    return snapshot.sparkSession.read.parquet(path)


def compare_loads(profiles: DataFrame) -> DataFrame:
    """Every load's columns next to those of all earlier loads together.

    ``shift`` is the largest difference between the shares of sizes up to any value.  It
    is NULL where either side has no value.
    """
    before = (
        Window.partitionBy("column_name")
        .orderBy("file_time", "source_file")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_values = F.col("n_values") > 0
    sides = profiles.select(
        "*",
        F.sum("row_count").over(before).alias("earlier_rows"),
        F.sum("n_values").over(before).alias("earlier_values"),
        F.hll_union_agg("distinct").over(before).alias("earlier_distinct"),
        F.kll_merge_agg_double(F.when(has_values, F.col("spread"))).over(before).alias("earlier_spread"),
    )
    both = has_values & (F.col("earlier_values") > 0)
    ranks = F.array(*[F.lit(i / PARTS) for i in range(1, PARTS + 1)])
    earlier_distinct = F.hll_sketch_estimate("earlier_distinct")
    all_distinct = F.hll_sketch_estimate(F.hll_union("distinct", "earlier_distinct"))
    distinct = F.hll_sketch_estimate("distinct")
    quantiles = {
        "_now": F.when(both, F.kll_sketch_get_quantile_double("spread", ranks)),
        "_earlier": F.when(both, F.kll_sketch_get_quantile_double("earlier_spread", ranks)),
    }
    return sides.withColumns(quantiles).select(
        "source_file",
        "column_name",
        "row_count",
        (1 - F.col("n_values") / F.col("row_count")).alias("null_share"),
        (1 - F.col("earlier_values") / F.col("earlier_rows")).alias("earlier_null_share"),
        distinct.alias("distinct_values"),
        F.when(F.col("earlier_rows").isNull(), distinct)
        .otherwise(F.greatest(all_distinct - earlier_distinct, F.lit(0)))
        .alias("new_values"),
        F.expr(_LARGEST_GAP).alias("shift"),
    )
