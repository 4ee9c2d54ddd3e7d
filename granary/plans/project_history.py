"""History of the project satellite, with its feedback loop.

A winner's snapshot row reports the granted amount, so the cleansing view
gives winners the requested amount that the project satellite held before
the load, and the satellite in turn stores what the view gives.  Loaded one
load at a time, each load depends on the previous one.

Instead of a loop over loads, the history is computed per request key in
closed form.  Take a key's loads in order; ``S`` is the requested amount of
its newest satellite row.  At a load where the key has

* only non-winner rows, the picked row (lowest hashdiff, then columns) is
  fixed, and ``S`` becomes its amount;
* only winner rows, every row carries the incoming ``S``, and ``S`` stays;
* both ("mixed"), the pick compares the best non-winner row with the best
  winner row under the incoming ``S``.

So the incoming ``S`` of any load is the outgoing ``S`` of the key's latest
earlier load that has a non-winner row.  Only mixed loads need that value
to decide, and they are resolved by a short fixed-point loop: each round
settles the mixed loads whose anchor is already known.  The number of rounds
is the longest chain of consecutive mixed loads of one key (none in ordinary
data), not the number of loads.  Every step is a join or aggregate keyed by
(request, load), so no key's rows meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.config import materialize
from granary.functions.cleansing import flag_long_term
from granary.functions.hashing import hash_diff_sql, hash_key
from granary.plans.applications import LDTS, PROJECT_PAYLOAD, REQUEST_HK, SRC

HASHDIFF = "grant_request_project_hashdiff"
_MONEY = "money_req_grant"
_OTHER = [c for c in PROJECT_PAYLOAD if c != _MONEY]


def _pick(money: str) -> Column:
    """Struct ordered as the satellite picks rows: hashdiff, payload, source.

    ``money`` names the column that supplies the requested amount.
    """
    values = {c: (money if c == _MONEY else c) for c in PROJECT_PAYLOAD}
    fields = ", ".join(f"`{v}` AS {c}" for c, v in values.items())
    return F.expr(f"struct({hash_diff_sql(values)} AS {HASHDIFF}, {fields}, `{SRC}` AS {SRC})")


def _winner_best(winners: DataFrame, incoming: DataFrame) -> DataFrame:
    """Best winner row per (key, load) once the incoming amount is known."""
    return (
        winners.join(incoming, [REQUEST_HK, LDTS])
        .groupBy(REQUEST_HK, LDTS)
        .agg(F.min(_pick("_s_in")).alias("_best_w"))
    )


def _settle_mixed(
    loads: DataFrame, mixed: DataFrame, winners: DataFrame
) -> DataFrame:
    """Incoming amount of every load when some loads are mixed.

    Outgoing amounts of non-winner loads are known at once; mixed loads are
    settled round by round, each round deciding those whose anchor is known.
    """
    settled = loads.where(~F.col("_has_w")).select(
        REQUEST_HK, LDTS, F.col(f"_best_n.{_MONEY}").alias("_s_out")
    )
    # A key's earliest unsettled load always has a known anchor, so every round
    # settles some load and the loop ends.
    while not mixed.isEmpty():
        anchors = settled.select(
            REQUEST_HK,
            F.col(LDTS).alias("_anchor"),
            F.col("_s_out").alias("_s_in"),
            F.lit(True).alias("_known"),
        )
        ready = mixed.join(anchors, [REQUEST_HK, "_anchor"], "left").where(
            F.col("_anchor").isNull() | F.col("_known")
        )
        best_w = _winner_best(winners, ready.select(REQUEST_HK, LDTS, "_s_in"))
        decided = ready.join(best_w, [REQUEST_HK, LDTS]).select(
            REQUEST_HK,
            LDTS,
            F.when(
                F.col("_best_n") < F.col("_best_w"), F.col(f"_best_n.{_MONEY}")
            ).otherwise(F.col("_s_in")).alias("_s_out"),
        )
        settled = materialize(settled.unionByName(decided))
        mixed = materialize(
            mixed.join(decided.select(REQUEST_HK, LDTS), [REQUEST_HK, LDTS], "left_anti")
        )
    return loads.join(
        settled.select(
            REQUEST_HK, F.col(LDTS).alias("_anchor"), F.col("_s_out").alias("_s_in")
        ),
        [REQUEST_HK, "_anchor"],
        "left",
    )


def project_satellite_history(apps: DataFrame) -> DataFrame:
    """All rows the project satellite receives when the loads of ``apps``
    are applied one at a time, in load order, to an empty table.

    ``apps`` are application rows (see ``application_rows``); repeated rows
    do not change the result, so they need not be removed first.
    """
    rows = apps.select(
        hash_key("req_num").alias(REQUEST_HK),
        LDTS,
        SRC,
        F.coalesce(F.col("winner") == F.lit(True), F.lit(False)).alias("_won"),
        F.col("money_req_grant").alias("_amount"),
        *[c for c in _OTHER if c != "is_long_term_project"],
        flag_long_term("direction").alias("is_long_term_project"),
    ).where(F.col(REQUEST_HK).isNotNull())

    winners = rows.where(F.col("_won")).drop("_amount", "_won")
    loads = rows.groupBy(REQUEST_HK, LDTS).agg(
        F.max("_won").alias("_has_w"),
        F.max(~F.col("_won")).alias("_has_n"),
        F.min(F.when(~F.col("_won"), _pick("_amount"))).alias("_best_n"),
    )
    before = Window.partitionBy(REQUEST_HK).orderBy(LDTS).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # The key's latest earlier load with a non-winner row: its time, whether
    # it is mixed, and its best non-winner amount (the outgoing amount when
    # it is not mixed).
    anchor = F.last(
        F.when(
            F.col("_has_n"),
            F.struct(
                F.col(LDTS).alias("t"),
                F.col("_has_w").alias("mixed"),
                F.col(f"_best_n.{_MONEY}").alias("s"),
            ),
        ),
        True,
    ).over(before)
    loads = loads.withColumn("_a", anchor).select(
        "*",
        F.col("_a.t").alias("_anchor"),
        F.coalesce(F.col("_a.mixed"), F.lit(False)).alias("_anchor_mixed"),
        F.col("_a.s").alias("_anchor_s"),
    ).drop("_a")

    mixed = loads.where(F.col("_has_w") & F.col("_has_n"))
    # A light check first: only the key, load time and winner flag.
    any_mixed = (
        rows.groupBy(REQUEST_HK, LDTS)
        .agg(F.max("_won").alias("w"), F.min("_won").alias("n"))
        .where(F.col("w") & ~F.col("n"))
    )
    if any_mixed.isEmpty():
        # No load mixes winners and non-winners: every anchor is settled by
        # its own non-winner rows, so the window already holds the amount.
        incoming = loads.withColumn("_s_in", F.col("_anchor_s"))
    else:
        incoming = _settle_mixed(loads, mixed, winners)
    best_w = _winner_best(
        winners, incoming.where(F.col("_has_w")).select(REQUEST_HK, LDTS, "_s_in")
    )
    picked = incoming.join(best_w, [REQUEST_HK, LDTS], "left").select(
        REQUEST_HK,
        LDTS,
        F.when(F.col("_best_w").isNull(), F.col("_best_n"))
        .when(F.col("_best_n").isNull(), F.col("_best_w"))
        .when(F.col("_best_n") < F.col("_best_w"), F.col("_best_n"))
        .otherwise(F.col("_best_w"))
        .alias("_row"),
    )
    previous = F.lag(f"_row.{HASHDIFF}").over(
        Window.partitionBy(REQUEST_HK).orderBy(LDTS)
    )
    picked = picked.withColumn("_previous", previous)
    kept = picked.where(
        F.col("_previous").isNull() | (F.col("_previous") != F.col(f"_row.{HASHDIFF}"))
    )
    return kept.select(
        REQUEST_HK,
        F.col(f"_row.{HASHDIFF}").alias(HASHDIFF),
        *[F.col(f"_row.{c}").alias(c) for c in PROJECT_PAYLOAD],
        F.col(f"_row.{SRC}").alias(SRC),
        LDTS,
    )
