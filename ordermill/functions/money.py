"""Exact decimal money arithmetic.

Prices are DECIMAL(12,2). Line amounts are summed as whole cents in BIGINT,
which keeps the aggregation on Spark's fast long path and is exact; an
overflow raises under ANSI mode instead of wrapping. Tax and total keep
every decimal the rate gives and are never rounded.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.sources.schemas import REVENUE, SUBTOTAL, TAX, TOTAL

# Default sales-tax rate and the status that marks an order as not live.
TAX_RATE = Decimal("0.085")
EXCLUDED_STATUS = "cancelled"


def as_decimal(rate) -> Decimal:
    if isinstance(rate, float):
        raise TypeError("pass the tax rate as Decimal or str, not float")
    return Decimal(str(rate))


def line_cents(quantity: Column, unit_price: Column) -> Column:
    """quantity × unit_price in whole cents; null when either is null."""
    return quantity * (unit_price * 100).cast("bigint")


def cents_to_subtotal(cents: Column) -> Column:
    return (cents.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(SUBTOTAL)


def tax_of(subtotal: Column, rate=TAX_RATE) -> Column:
    return (subtotal * F.lit(as_decimal(rate))).cast(TAX)


def total_of(subtotal: Column, rate=TAX_RATE) -> Column:
    return (subtotal * F.lit(1 + as_decimal(rate))).cast(TOTAL)


def taxed_revenue(cents: Column, rate=TAX_RATE) -> Column:
    """Revenue with tax from a sum of whole cents over many orders, exact."""
    return (cents.cast("decimal(28,0)") * F.lit((1 + as_decimal(rate)) / 100)).cast(REVENUE)


def revenue_sum(total: Column) -> Column:
    return F.sum(total).cast(REVENUE)


def mean_value(revenue: Column, n_totals: Column) -> Column:
    """Revenue over the number of non-null totals as a double; null when none."""
    return F.when(n_totals > 0, revenue.cast("double") / n_totals)


def is_live(status: Column, excluded: str = EXCLUDED_STATUS) -> Column:
    """Exact text comparison: 'Cancelled' is live, a null status is not.

    Written as two plain predicates so that both reach the Parquet scan.
    """
    return status.isNotNull() & (status != F.lit(excluded))


def round_cents(x: Column) -> Column:
    """Round half up to two places, reading a null sum as zero."""
    return F.coalesce(F.round(x, 2), F.lit(Decimal("0.00"))).cast("decimal(38,2)")
