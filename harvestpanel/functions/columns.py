"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so that they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number cell: optional sign, digits with an optional fraction, or a bare fraction.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Leading or trailing white space in the Unicode sense: tabs, line ends,
# no-break spaces and the ASCII separator controls included.
EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def strip_text(col: Column) -> Column:
    """Remove leading and trailing white space, no-break spaces and tabs included."""
    return F.regexp_replace(col, EDGE_SPACE, "")


def parse_number(cell: Column) -> Column:
    """A text cell as a double when it is a plain signed decimal, else NULL."""
    text = strip_text(cell)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def guarded_ratio(numerator: Column, denominator: Column, default: Column | float = 0.0) -> Column:
    """``numerator / denominator`` when the denominator is above 0, else the default."""
    fallback = default if isinstance(default, Column) else F.lit(float(default))
    return F.when(denominator > 0, numerator / denominator).otherwise(fallback)


def flag(col: Column, value: str) -> Column:
    """1 when the column equals ``value`` exactly, else 0 (NULL included)."""
    return F.coalesce((col == F.lit(value)).cast("int"), F.lit(0))


def round_half_even(col: Column, places: int) -> Column:
    """Round a double to ``places`` decimals: scale, round to the nearest integer
    with halves to even, and scale back."""
    factor = float(10**places)
    return F.rint(col * factor) / factor


def trunc_long(col: Column) -> Column:
    """Truncate a double toward zero and return it as a bigint."""
    return F.when(col >= 0, F.floor(col)).otherwise(F.ceil(col)).cast("long")


def trunc_double(col: Column) -> Column:
    """Truncate a double toward zero, keeping the double type."""
    return F.when(col >= 0, F.floor(col)).otherwise(F.ceil(col)).cast("double")


def season_rank(col: Column) -> Column:
    """Calendar order of a season: Yala 0, Maha 1, any other value 2."""
    return F.when(col == "Yala", 0).when(col == "Maha", 1).otherwise(2)


def safe_correlation(cov: Column, var_a: Column, var_b: Column) -> Column:
    """Pearson correlation from population moments; NULL when either side is constant."""
    return F.when((var_a > 0) & (var_b > 0), cov / F.sqrt(var_a * var_b))


_UNIT_BITS = 2**53


def _unit(h: Column) -> Column:
    """A uniform draw in (0, 1) from a 64-bit hash, using its low 53 bits."""
    return (F.pmod(h, F.lit(_UNIT_BITS)).cast("double") + F.lit(0.5)) / F.lit(float(_UNIT_BITS))


def _keyed(seed: int, parts) -> list[Column]:
    return [F.lit(seed), *[F.col(p) if isinstance(p, str) else p for p in parts]]


def hash_uniform(seed: int, *parts: Column | str) -> Column:
    """A uniform draw in (0, 1) fixed by the seed and the given key columns."""
    return _unit(F.xxhash64(*_keyed(seed, parts)))


def hash_normal(seed: int, *parts: Column | str) -> Column:
    """A standard normal draw fixed by the seed and the given key columns.

    Two 64-bit hashes of the seed and the keys (the second salted) give two
    independent uniforms, and the Box-Muller transform turns them into a
    normal draw.  The draw depends only on the values, never on partitioning
    or on the run.
    """
    keys = _keyed(seed, parts)
    u1 = _unit(F.xxhash64(*keys))
    u2 = _unit(F.xxhash64(F.lit("second"), *keys))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
