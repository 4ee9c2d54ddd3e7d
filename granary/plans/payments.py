"""Payment plan: every grant spread over the months of its project and its audiences.

Shares are apportioned by largest remainder, so that the cells of a grant always
add up to its amount.  A grant's months stay in its own row until the amounts are
fixed, so only the small monthly totals are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.plans.labels import OTHERS_ID
from granary.plans.marts import REQUEST_HK, newest

# Months of a period with the days that fall into each; one NULL month without a period.
_MONTHS = """if(implem_start <= implem_end,
    transform(sequence(trunc(implem_start, 'month'), trunc(implem_end, 'month'), interval 1 month),
        m -> struct(cast(m AS date) AS month, cast(1 + datediff(
            least(last_day(m), implem_end), greatest(cast(m AS date), implem_start)) AS long) AS days)),
    array(struct(cast(NULL AS date) AS month, 1L AS days)))"""


def _grants(sat_project: DataFrame, sat_result: DataFrame) -> DataFrame:
    period = newest(sat_project, REQUEST_HK, ["implem_start", "implem_end"])
    won = newest(sat_result, REQUEST_HK, ["winner", "money_granted"])
    return won.where("winner AND money_granted IS NOT NULL").join(period, REQUEST_HK, "left")


def _request_categories(sat_large_attr: DataFrame, text_categories: DataFrame) -> DataFrame:
    """Sorted distinct category ids of every request whose text has a label row."""
    text = F.sha2("target_groups", 256).alias("_text")
    known = (
        text_categories.where(F.col("audience_category_id") != OTHERS_ID)
        .groupBy(text)
        .agg(F.sort_array(F.collect_set("audience_category_id")).alias("categories"))
    )
    texts = newest(sat_large_attr, REQUEST_HK, ["target_groups"]).select(REQUEST_HK, text)
    return texts.join(known, "_text").select(REQUEST_HK, "categories")


def grant_payments(
    sat_project: DataFrame,
    sat_result: DataFrame,
    sat_large_attr: DataFrame,
    text_categories: DataFrame,
) -> DataFrame:
    """Money to pay by month and audience category.

    A month's share follows its days, a category's share is equal.  Shares are cut to
    cents, and the cents left over go to the largest cut-off parts, then the earlier
    month, then the smaller category.  A project without a valid period is paid in
    month NULL, and a text without a known category counts for the catch-all one.
    """
    cells = (
        _grants(sat_project, sat_result)
        .join(_request_categories(sat_large_attr, text_categories), REQUEST_HK, "left")
        .selectExpr(
            "cast(money_granted * 100 AS long) AS cents",
            f"coalesce(categories, array({OTHERS_ID})) AS categories",
            f"{_MONTHS} AS months",
        )
        .selectExpr(
            "sign(cents) AS sign", "abs(cents) AS cents", "categories", "months",
            "size(categories) AS n",
            "size(categories) * aggregate(months, 0L, (days, m) -> days + m.days) AS parts",
        )
        # Categories of one month lose equal parts, so months can be ranked for all of them.
        .selectExpr(
            "sign", "cents", "categories", "n",
            """sort_array(transform(months, m -> struct(
                -(cents * m.days % parts) AS cut_off, m.month AS month,
                cents * m.days div parts AS share))) AS months""",
        )
        .selectExpr(
            "sign", "categories", "n", "posexplode(months) AS (place, m)",
            "cents - n * aggregate(months, 0L, (paid, m) -> paid + m.share) AS left_over",
        )
        .selectExpr(
            "sign", "m.month AS payment_month", "m.share", "left_over - place * n AS extra",
            "posexplode(categories) AS (rank, audience_category_id)",
        )
    )
    paid = F.expr("cast(sign * (share + if(rank < extra, 1, 0)) AS decimal(17,0))")
    return cells.groupBy("payment_month", "audience_category_id").agg(
        F.count(F.lit(1)).alias("grants"),
        (F.sum(paid) / 100).cast("decimal(25,2)").alias("money"),
    )
