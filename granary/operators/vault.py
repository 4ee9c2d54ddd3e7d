"""Insert-only loaders of the history vault.

Each loader takes a staged DataFrame and the stored target (``None`` for an
empty table) and returns only the rows to append.  Stored rows never change,
so a replayed load appends nothing.

Every loader first reduces the stage with an aggregate (one row per key, or
per key and load time) and only then applies windows or anti joins, so hot
keys cost a partial aggregate rather than one oversized task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.config import materialize
from granary.functions.hashing import hash_composite_key, hash_diff
from granary.operators.picks import earliest_per_key, latest_per_key, pick_per_key
from granary.schemas import OPEN_END

LDTS = "load_datetime"
SRC = "record_source"

# Satellite versions, of about 130 bytes each, that may be broadcast.
FEW_VERSIONS = 200_000


def open_end() -> F.Column:
    """The end timestamp of an open validity period."""
    return F.lit(OPEN_END).cast("timestamp_ntz")


def stage(
    df: DataFrame,
    derived: dict | None = None,
    keys: dict | None = None,
    hashdiffs: dict | None = None,
) -> DataFrame:
    """Keep every source column, add derived columns, then hash.

    ``derived`` maps new names to columns; ``keys`` maps key names to the
    business-key columns hashed in declared order; ``hashdiffs`` maps names
    to payload columns (hashed sorted by name).  Derived columns are added
    first, so keys and hashdiffs may use them.
    """
    if derived:
        df = df.withColumns(derived)
    hashed = {n: hash_composite_key(list(cols)) for n, cols in (keys or {}).items()}
    hashed.update({n: hash_diff(list(cols)) for n, cols in (hashdiffs or {}).items()})
    return df.select("*", *[c.alias(n) for n, c in hashed.items()])


def _not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def load_hub(
    stage: DataFrame,
    target: DataFrame | None,
    pk: str,
    business_keys: Sequence[str],
    ldts: str = LDTS,
    src: str = SRC,
) -> DataFrame:
    """Earliest staged row of each new, non-NULL hub key.

    Ties on load time go to the smallest business key, then the smallest
    record source.  Output: ``pk``, business keys, ``src``, ``ldts``.
    """
    rows = earliest_per_key(
        _not_null(stage, [pk]), [pk], ldts, [*business_keys, src],
        [*business_keys, src, ldts],
    )
    if target is not None:
        rows = rows.join(target.select(pk), pk, "left_anti")
    return rows


def load_link(
    stage: DataFrame,
    target: DataFrame | None,
    pk: str,
    foreign_keys: Sequence[str],
    extra: Sequence[str] = (),
    ldts: str = LDTS,
    src: str = SRC,
) -> DataFrame:
    """Earliest staged row of each new link whose keys are all set.

    Output: ``pk``, foreign keys, ``extra`` columns, ``src``, ``ldts``.
    """
    cols = [*foreign_keys, *extra]
    rows = earliest_per_key(
        _not_null(stage, [pk, *foreign_keys]), [pk], ldts, [*cols, src],
        [*cols, src, ldts],
    )
    if target is not None:
        rows = rows.join(target.select(pk), pk, "left_anti")
    return rows


def newest_stored(
    target: DataFrame, pk: str, columns: Sequence[str], ldts: str = LDTS
) -> DataFrame:
    """Newest stored row per key: ``pk``, ``_stored_ldts`` and ``columns``."""
    return latest_per_key(target, [pk], ldts, list(columns), [ldts, *columns]) \
        .withColumnRenamed(ldts, "_stored_ldts")


def load_satellite(
    stage: DataFrame,
    target: DataFrame | None,
    pk: str,
    hashdiff: str,
    payload: Sequence[str],
    ldts: str = LDTS,
    src: str = SRC,
    reread: bool = False,
) -> DataFrame:
    """New satellite versions: rows whose hashdiff differs from the one before.

    Rows with a NULL key are dropped.  Per key and load time one row remains:
    the lowest hashdiff, then the payload ascending.  Rows not strictly newer
    than the key's newest stored row are late and ignored.  The rest, in load
    order, are kept when their hashdiff differs from the previous remaining
    row (the first is compared with the newest stored row), so A, B, A gives
    three versions.  Output: ``pk``, ``hashdiff``, payload, ``src``, ``ldts``.

    With ``reread`` the versions are chosen by key, time and hashdiff alone, and
    the payload is then read from the stage for the kept ones only, which costs a second
    read.  Up to ``FEW_VERSIONS`` are sent to the stage's tasks, so that only the texts of
    kept versions move; beyond that the stage moves once.
    """
    staged = _not_null(stage, [pk])
    carried = [] if reread else [*payload, src]
    rows = pick_per_key(staged, [pk, ldts], [hashdiff, *carried], [hashdiff, *carried])
    seed = F.lit(None).cast("string")
    if target is not None:
        stored = newest_stored(target, pk, [hashdiff]).withColumnRenamed(
            hashdiff, "_stored_hd"
        )
        rows = rows.join(stored, pk, "left").where(
            F.col("_stored_ldts").isNull() | (F.col(ldts) > F.col("_stored_ldts"))
        )
        seed = F.col("_stored_hd")
    previous = F.coalesce(
        F.lag(hashdiff).over(Window.partitionBy(pk).orderBy(ldts)), seed
    )
    rows = rows.withColumn("_previous", previous)
    kept = rows.where(
        F.col("_previous").isNull() | (F.col("_previous") != F.col(hashdiff))
    )
    if reread:
        # Structs are equal even where both load times are NULL.
        version = F.struct(pk, ldts, hashdiff).alias("_version")
        versions = materialize(kept.select(version))
        if versions.count() <= FEW_VERSIONS:
            versions = F.broadcast(versions)
        of_version = staged.select(version, *payload, src).join(versions, "_version", "left_semi")
        kept = pick_per_key(of_version, ["_version"], [*payload, src], [*payload, src]).select("_version.*", *payload, src)
    return kept.select(pk, hashdiff, *payload, src, ldts)


def load_multi_active(
    stage: DataFrame,
    target: DataFrame | None,
    pk: str,
    child_key: str,
    hashdiff: str,
    ldts: str = LDTS,
    src: str = SRC,
) -> DataFrame:
    """Rewrite a key's whole set of child rows when that set changes.

    A key's set is its distinct ``(child_key, hashdiff)`` pairs; it is
    compared with the key's newest stored set by a full outer join on the
    pairs, so no set is ever collected into one row.  A changed set is
    written whole, stamped with the key's newest staged load time and the
    smallest record source at that time.  Output: ``pk``, ``hashdiff``,
    ``child_key``, ``src``, ``ldts``.
    """
    staged = _not_null(stage, [pk, child_key])
    incoming = staged.select(pk, child_key, hashdiff).distinct()
    stamp = latest_per_key(staged, [pk], ldts, [src], [ldts, src])
    if target is not None:
        last = target.groupBy(pk).agg(F.max(ldts).alias(ldts))
        stored = (
            target.join(last, [pk, ldts], "left_semi")
            .select(pk, child_key, hashdiff)
            .join(incoming.select(pk).distinct(), pk, "left_semi")
            .distinct()
            .withColumn("_in_stored", F.lit(True))
        )
        compared = incoming.withColumn("_in_stage", F.lit(True)).join(
            stored, [pk, child_key, hashdiff], "full_outer"
        )
        changed = (
            compared.where(
                F.col("_in_stage").isNull() | F.col("_in_stored").isNull()
            )
            .select(pk)
            .distinct()
        )
        incoming = incoming.join(changed, pk, "left_semi")
    return incoming.join(stamp, pk).select(pk, hashdiff, child_key, src, ldts)


def load_effectivity(
    stage: DataFrame,
    target: DataFrame | None,
    pk: str,
    driving_key: str,
    secondary_key: str,
    ldts: str = LDTS,
    src: str = SRC,
) -> DataFrame:
    """Open a validity period for each staged link that is not open.

    Rows with a NULL link, driving or secondary key are dropped.  Each link
    counts once, from its earliest staged row (ties: smallest secondary key,
    then record source).  A link is open when its newest stored row ends at
    the open end.  Vanished links are left open.  Output: ``pk``,
    ``driving_key``, ``secondary_key``, ``start_date``, ``end_date``,
    ``effective_from``, ``src``, ``ldts``.
    """
    staged = _not_null(stage, [pk, driving_key, secondary_key])
    first = earliest_per_key(
        staged, [pk], ldts, [secondary_key, src, driving_key],
        [driving_key, secondary_key, src, ldts],
    )
    if target is not None:
        newest = newest_stored(target, pk, ["end_date"])
        open_links = newest.where(F.col("end_date") == open_end()).select(pk)
        first = first.join(open_links, pk, "left_anti")
    return first.select(
        pk,
        driving_key,
        secondary_key,
        F.col(ldts).alias("start_date"),
        open_end().alias("end_date"),
        F.col(ldts).alias("effective_from"),
        src,
        ldts,
    )


def effectivity_history(
    stage: DataFrame,
    pk: str,
    driving_key: str,
    secondary_key: str,
    load: str,
    ldts: str = LDTS,
    src: str = SRC,
) -> DataFrame:
    """All rows an end-dating effectivity satellite writes over many loads.

    ``stage`` holds the staged rows of every load, marked by the sortable
    ``load`` column; loads are applied in that order into an empty table.
    At each load, a link staged but not open is opened, and each open link
    whose driving key is staged without it is closed at the driving key's
    earliest staged time in that load.  So after a load in which a driving
    key is staged, its open links are exactly the links staged with it, and
    the whole history follows from runs of consecutive loads: a run of a
    link opens at its first load and closes at the driving key's next load
    after its last one.  This is computed in one pass, with windows over a
    key's loads only (one row per key and load), instead of a loop over loads.
    """
    staged = _not_null(stage, [pk, driving_key, secondary_key])
    # One row per link and load: its earliest staged row in that load.
    member = pick_per_key(
        staged, [pk, load], [ldts, secondary_key, src, driving_key],
        [ldts, secondary_key, src, driving_key],
    )
    # One row per driving key and load: t(r) and the source staged then.
    arrivals = pick_per_key(
        staged, [driving_key, load], [ldts, src], [ldts, src]
    ).select(
        driving_key,
        load,
        F.col(ldts).alias("_t_r"),
        F.col(src).alias("_src_r"),
    )
    by_driver = Window.partitionBy(driving_key).orderBy(load)
    arrivals = arrivals.select(
        "*",
        F.lag(load).over(by_driver).alias("_prev_load"),
        F.lead(load).over(by_driver).alias("_next_load"),
    )
    member = member.join(
        arrivals.select(driving_key, load, "_prev_load", "_next_load"),
        [driving_key, load],
    )
    # Within one link (one row per load, so at most one key's loads): the
    # link was staged at the driving key's previous load exactly when its own
    # previous load is that load, and likewise for the next load.
    by_link = Window.partitionBy(pk).orderBy(load)
    member = member.select(
        "*",
        F.lag(load).over(by_link).alias("_own_prev"),
        F.lead(load).over(by_link).alias("_own_next"),
    )
    member = member.withColumn(
        "_is_start",
        F.col("_prev_load").isNull()
        | F.col("_own_prev").isNull()
        | (F.col("_own_prev") != F.col("_prev_load")),
    )
    running = by_link.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    member = member.withColumn(
        "_run_start",
        F.last(F.when(F.col("_is_start"), F.col(ldts)), ignorenulls=True).over(running),
    )
    is_start = F.col("_is_start")
    opens = member.where(is_start).select(
        pk,
        driving_key,
        secondary_key,
        F.col(ldts).alias("start_date"),
        open_end().alias("end_date"),
        F.col(ldts).alias("effective_from"),
        src,
        ldts,
    )
    ends = member.where(
        F.col("_next_load").isNotNull()
        & (F.col("_own_next").isNull() | (F.col("_own_next") != F.col("_next_load")))
    )
    closes = ends.join(
        arrivals.select(
            driving_key, F.col(load).alias("_next_load"), "_t_r", "_src_r"
        ),
        [driving_key, "_next_load"],
    ).select(
        pk,
        driving_key,
        secondary_key,
        F.col("_run_start").alias("start_date"),
        F.col("_t_r").alias("end_date"),
        F.col("_t_r").alias("effective_from"),
        F.col("_src_r").alias(src),
        F.col("_t_r").alias(ldts),
    )
    return opens.unionByName(closes)


def load_closing_effectivity(
    stage: DataFrame,
    target: DataFrame | None,
    pk: str,
    driving_key: str,
    secondary_key: str,
    load: str,
    ldts: str = LDTS,
    src: str = SRC,
) -> DataFrame:
    """Rows that one load adds to a stored end-dating effectivity satellite.

    ``stage`` holds the rows of a single load, named by its ``load`` column, which
    the satellite keeps: rows of different loads may carry equal times.  Links that
    are staged but not open are opened; open links are closed if their driving key is
    staged without them.  Only stored periods are compared, and a driving key that a
    later load has changed is left alone, so a replayed load adds nothing.
    """
    staged = _not_null(stage, [pk, driving_key, secondary_key])
    values = [ldts, secondary_key, src, driving_key]
    member = pick_per_key(staged, [pk, load], values, values)
    arrivals = pick_per_key(staged, [driving_key, load], [ldts, src], [ldts, src])
    columns = [pk, driving_key, secondary_key, "start_date", "end_date", "effective_from", src, ldts, load]
    opened = member.select(
        "*",
        F.col(ldts).alias("start_date"),
        open_end().alias("end_date"),
        F.col(ldts).alias("effective_from"),
    )
    if target is None:
        return opened.select(columns)
    changed = target.groupBy(driving_key).agg(F.max(load).alias("_changed"))
    arrivals = (
        arrivals.join(changed, driving_key, "left")
        .where(F.col("_changed").isNull() | (F.col("_changed") < F.col(load)))
        .drop("_changed")
    )
    state = F.max_by(F.struct(driving_key, secondary_key, "start_date", "end_date"), load)
    still_open = (
        target.groupBy(pk)
        .agg(state.alias("_state"))
        .select(pk, "_state.*")
        .where(F.col("end_date") == open_end())
    )
    opens = opened.join(arrivals.select(driving_key), driving_key, "left_semi").join(
        still_open.select(pk), pk, "left_anti"
    )
    closes = (
        still_open.drop("end_date")
        .join(member.select(pk), pk, "left_anti")
        .join(arrivals, driving_key)
        .withColumn("end_date", F.col(ldts))
        .withColumn("effective_from", F.col(ldts))
    )
    return opens.select(columns).unionByName(closes.select(columns))
