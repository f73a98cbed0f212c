"""Active months: calendar months with at least one sale, used for report lookback periods.

Sales with a null date form a null month that ranks as the most recent. It counts toward the
lookback length but matches no sales in date filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.clock import month_start


def _distinct_months(fact: DataFrame) -> DataFrame:
    return fact.select(month_start("order_date").alias("active_month")).distinct()


def active_months(fact: DataFrame) -> DataFrame:
    """Rank active months, newest first. The unpartitioned window holds only one row per month."""
    return _distinct_months(fact).select(
        F.year("active_month").alias("year_"),
        F.month("active_month").alias("month_"),
        F.row_number()
        .over(Window.orderBy(F.desc_nulls_first("active_month")))
        .alias("rn_"),
    )


def recent_months_start(fact: DataFrame, months: int) -> Column:
    """Return the start date of the last `months` active months.

    The result is a scalar subquery, which avoids a join and enables partition pruning on a stored
    fact table.
    """
    recent_months = (
        _distinct_months(fact).orderBy(F.desc_nulls_first("active_month")).limit(months)
    )
    return recent_months.agg(F.min("active_month")).scalar()
