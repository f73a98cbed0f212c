"""Decimal types, exact sums and spend tiers for monetary amounts."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
DIFFERENCE_TYPE = "decimal(30,2)"


def total(amount: Column | str) -> Column:
    """Return the exact sum of amounts or subtotals, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


@dataclass(frozen=True)
class SpendTiers:
    """Inclusive upper bounds for the 'Low' and 'Medium' spend tiers; anything above is 'High'."""

    low: Decimal = Decimal(500)
    medium: Decimal = Decimal(2000)

    def of(self, spend: Column) -> Column:
        """Return the tier for `spend`, or null if it is null."""
        return (
            F.when(spend <= self.low, "Low")
            .when(spend <= self.medium, "Medium")
            .when(spend > self.medium, "High")
        )
