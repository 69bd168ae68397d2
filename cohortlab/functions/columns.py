"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins,
so it compiles into whole-stage code and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event code categories, recognised by an anchored, case-sensitive prefix.
CATEGORIES = ("DIAG", "LAB", "DRUG")

# Seed of every reproducible draw (splits, bags, samples).
DEFAULT_SEED = 6505

# A decimal number as written in text files: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

_TWO_POW_32 = 4294967296.0


def hash_uniform(*parts: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """A uniform number in [0, 1) derived from ``md5('seed:part1:part2...')``.

    The first eight hex digits of the digest are read as an unsigned 32-bit
    integer and divided by 2**32. The draw depends only on the key, never on
    row order, partitioning or task layout, so reruns and retries agree.
    """
    pieces: list[Column] = [F.lit(str(seed))]
    for part in parts:
        c = F.col(part) if isinstance(part, str) else part
        pieces.extend([F.lit(":"), c.cast("string")])
    digest = F.md5(F.concat(*pieces))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(_TWO_POW_32)


def sigmoid(margin: Column) -> Column:
    """Logistic function. ``exp`` of a huge argument is +inf, so very
    negative margins give 0.0 rather than an error."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def category_of(code: Column, categories=CATEGORIES) -> Column:
    """The category whose prefix starts ``code`` (case-sensitive, untrimmed),
    else null."""
    expr = None
    for cat in categories:
        cond = code.startswith(cat)
        expr = F.when(cond, F.lit(cat)) if expr is None else expr.when(cond, F.lit(cat))
    return expr


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later``; null when either is null."""
    return F.datediff(later, earlier).cast("int")


def strict_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string into a date; null unless it has exactly
    that shape and names a real day."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def strict_long(text: Column) -> Column:
    """An integer written in decimal digits, else null (overflow included)."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def strict_double(text: Column) -> Column:
    """A decimal number, else null. Words such as ``NaN`` do not count."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
