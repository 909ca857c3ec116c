"""Rounding, averaging and hashing that are deterministic regardless of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_CENT = 10_000


def round_half_up(value: Column, digits: int) -> Column:
    """Round as floor(value * 10^digits + 0.5) / 10^digits in doubles, which is consistent across SQL engines."""
    scale = 10.0**digits
    return F.floor(value * scale + 0.5) / scale


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to [low, high]. Unlike `least` and `greatest`, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def row_hash(*columns: str, seed: int = 0) -> Column:
    """Return a 64-bit hash that, unlike Spark's built-in hashes, distinguishes ('a', null) from (null, 'a')."""
    return F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))


def row_digest(*columns: str) -> Column:
    """Return the 32-byte SHA-256 digest of the column values, usable as a surrogate key."""
    json_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), json_options), 256))


def price_mean(price: Column, weight: Column, skip_nulls: bool = False) -> Column:
    """Compute the exact weighted mean of prices rounded to 6 decimals, then round half up to 2 decimals.

    Any null price makes the mean null unless `skip_nulls` is set. Sums use integers because
    floating-point sums depend on row order and could shift published prices by a cent between runs.
    Whole cents and remainders are summed separately to avoid 64-bit overflow on trillions of rows.
    """
    micros = F.floor(price * 1e6 + 0.5)
    cents = F.call_function("div", micros, F.lit(_MICROS_PER_CENT))
    total_micros = F.sum(cents * weight).cast("decimal(20)") * _MICROS_PER_CENT
    total_micros += F.sum(micros % _MICROS_PER_CENT * weight)
    denominator = F.sum(F.when(price.isNotNull(), weight)).cast("decimal(20)") * (
        2 * _MICROS_PER_CENT
    )
    numerator = total_micros * 2 + (denominator / 2).cast("decimal(30)")
    mean = (
        F.call_function("div", numerator - F.pmod(numerator, denominator), denominator)
        / 100.0
    )
    return mean if skip_nulls else F.when(F.bool_and(price.isNotNull()), mean)
