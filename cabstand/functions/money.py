"""Exact arithmetic on monetary amounts stored as doubles.

Amounts use six decimal places, results are rounded to cents (half away from zero), and NaN and
infinities are treated as null. Casting a double to a decimal is slow, so these expressions only
do it for the few rows that integer arithmetic cannot handle. A finite amount of 1e32 or more
overflows the decimal type and fails the query rather than distorting the result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabstand.functions.basics import ColumnOrName, to_column, is_finite

_DECIMAL_TYPE = "decimal(38,6)"

# Larger amounts are summed as decimals, which keeps integer sums of cents well below overflow.
_MAX_CENTS_CONVERTIBLE_AMOUNT = 1e5


def exact(amount: ColumnOrName) -> Column:
    """Cast the amount to a decimal with scale 6, or return null if it is not finite."""
    return F.when(is_finite(amount), to_column(amount).cast(_DECIMAL_TYPE))


def whole_cents(amount: ColumnOrName) -> Column:
    """Convert the amount to integer cents, or null if it has fractional cents or is too large."""
    amount = to_column(amount)
    cents = F.rint(amount * 100)
    is_convertible = (F.abs(amount) < _MAX_CENTS_CONVERTIBLE_AMOUNT) & (
        cents / 100 == amount
    )
    return F.when(is_convertible, cents.cast("long"))


def exact_sum(amount: ColumnOrName) -> Column:
    """Aggregate finite amounts into an order-independent decimal sum, or null if there are none."""
    cents = whole_cents(amount)
    fast_path_sum = (F.sum(cents).cast("decimal(20,0)") / 100).cast(_DECIMAL_TYPE)
    fallback_sum = F.sum(F.when(cents.isNull(), exact(amount)))
    return F.coalesce(fast_path_sum + fallback_sum, fast_path_sum, fallback_sum)


def round_to_cents(decimal_amount: ColumnOrName) -> Column:
    """Round a decimal amount to cents and cast it to double for reporting."""
    return F.round(to_column(decimal_amount), 2).cast("double")


def total_revenue() -> Column:
    """Aggregate trip totals into revenue, net of refunds."""
    return round_to_cents(exact_sum("total_amount")).alias("total_revenue")


def trip_cost() -> Column:
    """Return the total minus the tip as a decimal rounded to cents.

    The cost includes tolls, taxes and surcharges.
    """
    return F.round(exact(F.col("total_amount") - F.col("tip_amount")), 2)


def is_paid() -> Column:
    """Check whether a trip has a finite tip and a finite, positive total."""
    return (
        (F.col("total_amount") > 0)
        & is_finite("total_amount")
        & is_finite("tip_amount")
    )


def is_high_tip() -> Column:
    """Check whether a trip is paid and its tip is strictly greater than its cost."""
    tip = F.col("tip_amount")
    total = F.col("total_amount")
    passes_prefilter = tip >= total - tip - 0.01
    return is_paid() & passes_prefilter & (exact(tip) > trip_cost())
