"""Numeric parsing and money rounding as Column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fillflow.schemas import MONEY, PRICE


def as_decimal(text: Column, precision: int, scale: int) -> Column:
    """Decimal text to DECIMAL(precision, scale), rounded half up; null when not a number."""
    return text.try_cast(f"decimal({precision},{scale})")


def whole_number(text: Column) -> Column:
    """A whole number written as text ('2', '2.0', ' 3 ') to BIGINT; null when not whole."""
    d = text.try_cast("decimal(38,10)")
    # The cast rounds, so digits beyond its scale are looked for in the text.
    fraction = text.rlike(r"^[^eE]*\.[0-9]*[1-9][^eE]*$")
    return F.when((d == F.floor(d)) & ~fraction, F.floor(d).try_cast("long"))


def bad_whole(text: Column) -> Column:
    """True when the text is present but not a whole number."""
    return text.isNotNull() & whole_number(text).isNull()


def bad_decimal(text: Column, precision: int, scale: int) -> Column:
    """True when the text is present but not a decimal number that fits the type."""
    return text.isNotNull() & as_decimal(text, precision, scale).isNull()


def price(text: Column) -> Column:
    return as_decimal(text, PRICE.precision, PRICE.scale)


def money(text: Column) -> Column:
    return as_decimal(text, MONEY.precision, MONEY.scale)


def half_even_mean(total: Column, count: Column, scale: int) -> Column:
    """Exact mean of decimals rounded to cents, halves to even, as DOUBLE.

    ``total`` is a sum of DECIMAL(*, scale) values and ``count`` how many were
    summed. The mean is total / count; in cents that is K / D with
    K = total * 10**scale (a whole number) and D = count * 10**(scale - 2).
    Integer arithmetic keeps ties exact, which a floating or rounded decimal
    division would not once count is large. Null when count is 0.
    """
    k = (total * F.lit(10**scale)).cast("decimal(38,0)")
    d = (count * F.lit(10 ** (scale - 2))).cast("decimal(38,0)")
    r = F.pmod(k, d)
    q = ((k - r) / d).cast("decimal(38,0)")
    twice = r * F.lit(2)
    cents = (
        F.when(twice > d, q + F.lit(1))
        .when((twice == d) & (F.pmod(q, F.lit(2)) == F.lit(1)), q + F.lit(1))
        .otherwise(q)
    )
    return F.when(count > 0, cents.cast("double") / F.lit(100.0))


def round_cents(value: Column) -> Column:
    """A decimal rounded to 2 places, halves to even, as DOUBLE."""
    return F.bround(value, 2).cast("double")
