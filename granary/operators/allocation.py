"""Equal split of money across the categories of a text.

The weight is ``1/n`` rounded half-up to 20 decimal places (1 when ``n`` is
0), and each share is ``amount * weight`` rounded half-up to cents.  Shares
are rounded separately, so 100.00 in thirds gives 33.33 three times; dividing
the amount by ``n`` instead would differ in the last cent (100.02 over 12 is
8.33 by weight, 8.34 by division).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEIGHT_TYPE = "decimal(21,20)"
MONEY_TYPE = "decimal(15,2)"


def allocation_weight(n: Column | str) -> Column:
    """``1/n`` as decimal(21,20), rounded half-up; 1 when ``n`` is 0."""
    count = F.col(n) if isinstance(n, str) else n
    one = F.lit(1).cast(WEIGHT_TYPE)
    return (
        F.when(count == 0, one)
        .otherwise((one / count.cast("decimal(20,0)")).cast(WEIGHT_TYPE))
        .cast(WEIGHT_TYPE)
    )


def allocate_measures(
    df: DataFrame, measures: Sequence[str], weight: str, suffix: str = "_allocated"
) -> DataFrame:
    """Add ``<measure><suffix>`` = measure times weight, rounded to cents."""
    return df.withColumns(
        {
            f"{m}{suffix}": (F.col(m) * F.col(weight)).cast(MONEY_TYPE)
            for m in measures
        }
    )
