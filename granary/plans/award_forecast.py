"""How likely each application is to win, learned from the decided ones.

The share of winners among applications of the same round, theme or region moves the
overall odds, the less so the fewer were decided there.  A decided application never
counts in its own forecast.  Only facts known when it was submitted are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.functions.cleansing import clean_direction

# Decided applications that the overall share stands for in each group.
PRIOR_WEIGHT = 100.0


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def forecast_awards(current: DataFrame) -> DataFrame:
    """``(hub_grant_request_hk, winner, win_probability)`` for every application.

    Until both outcomes have occurred, every probability is one more than the winners
    over two more than the decided.
    """
    facts = {
        "round": F.struct("contest", "year"),
        "theme": clean_direction("direction"),
        "area": F.struct("oktmo"),
    }
    rows = current.select("hub_grant_request_hk", "winner", *(v.alias(k) for k, v in facts.items()))
    decided, winners = rows.agg(F.count("winner"), F.count_if("winner")).first()
    flat = F.lit((winners + 1) / (decided + 2))
    if winners in (0, decided):
        return rows.select("hub_grant_request_hk", "winner", flat.alias("win_probability"))

    # What the application itself adds to the counts of decided ones and of winners.
    own, own_win = F.col("winner").isNotNull().cast("int"), F.coalesce("winner", F.lit(False)).cast("int")
    overall = (winners - own_win + 1) / (decided - own + 2)
    odds = _log_odds(overall)
    for fact in facts:
        counts = rows.groupBy(F.col(fact).alias(f"{fact}_group")).agg(
            F.count("winner").alias(f"{fact}_decided"), F.count_if("winner").alias(f"{fact}_winners")
        )
        rows = rows.join(counts, F.col(fact).eqNullSafe(F.col(f"{fact}_group")))
        share = (F.col(f"{fact}_winners") - own_win + PRIOR_WEIGHT * overall) / (
            F.col(f"{fact}_decided") - own + PRIOR_WEIGHT
        )
        odds = odds + _log_odds(share) - _log_odds(overall)
    probability = 1 / (1 + F.exp(-odds))
    return rows.select("hub_grant_request_hk", "winner", probability.alias("win_probability"))
