"""Parse numbers from strings, and convert between stored and plotted units."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shelfscope.functions.text import is_full_match

CENTS_PER_DOLLAR = 100

# The only column that is stored in cents and plotted in dollars.
PRICE_COLUMN = "price"


def is_finite(number: Column) -> Column:
    """Check that the number is neither NaN nor infinite. Null input returns null."""
    return F.abs(number.cast("double")) < float("inf")


def parse_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse ASCII digits with an optional minus sign. Invalid input or overflow returns null."""
    return F.when(is_full_match(text, "-?[0-9]+"), text.try_cast(data_type))


def parse_fraction(text: Column) -> Column:
    """Parse a double like :func:`parse_integer`, but allow an optional fractional part."""
    number = text.try_cast("double")
    return F.when(
        is_full_match(text, r"-?[0-9]+(?:\.[0-9]+)?") & is_finite(number), number
    )


def parse_app_key(key: Column) -> Column:
    """Parse a user-entered key as an appid. Allows surrounding spaces, a sign and leading zeros."""
    return F.when(is_full_match(key, " *[+-]?[0-9]+ *"), key.try_cast("bigint"))


def cents_to_dollars(cents: Column) -> Column:
    """Convert a stored price in cents to dollars for plotting."""
    return cents / CENTS_PER_DOLLAR


def dollars_to_cents(dollars: Column) -> Column:
    """Convert a plotted price in dollars back to cents.

    Rounding to a tenth of a cent removes floating-point noise, so 19.99 gives 1999, while a
    coordinate that really lies between two prices matches neither.
    """
    return F.bround(dollars * CENTS_PER_DOLLAR, 1)


def to_plot_value(axis: str, stored_value: Column) -> Column:
    """Convert a stored value to its plot coordinate on the given axis."""
    return (
        cents_to_dollars(stored_value) if axis == PRICE_COLUMN else stored_value
    ).cast("double")


def to_stored_value(axis: Column, plot_value: Column) -> Column:
    """Convert a plot coordinate back to its stored value, using a per-row axis name."""
    return F.when(axis == PRICE_COLUMN, dollars_to_cents(plot_value)).otherwise(
        plot_value
    )


def signed_log(number: Column) -> Column:
    """Compute ``sign(x) * log1p(abs(x))``, which is also defined for zero and negative values."""
    return F.signum(number) * F.log1p(F.abs(number.cast("double")))


def signed_exp(log_value: Column) -> Column:
    """Compute the inverse of :func:`signed_log`."""
    return F.signum(log_value) * F.expm1(F.abs(log_value))


def floor_divide(integer: Column, divisor: int) -> Column:
    """Divide and round toward negative infinity. Exact over the full 64-bit range."""
    return F.call_function("div", integer, F.lit(divisor)) - (
        integer % divisor < 0
    ).cast("int")


def power_of_two_floor(integer: Column) -> Column:
    """Round an integer down to a power of two. Values below 1 return 0."""
    power = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.length(F.bin(integer)) - 1
    )
    return F.when(integer < 1, 0).otherwise(power)


def hash_fraction(key: Column, seed: int) -> Column:
    """Hash the key and seed to a uniformly distributed value in [0, 1).

    Unlike ``rand``, the result is deterministic across task retries and repartitioning.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / 2.0**53
