"""Column-level building blocks (hash draws, sigmoid, strict parsers)."""

from cohortlab.functions.columns import (
    CATEGORIES,
    DEFAULT_SEED,
    category_of,
    days_between,
    hash_uniform,
    sigmoid,
    strict_date,
    strict_double,
    strict_long,
)

__all__ = [
    "CATEGORIES",
    "DEFAULT_SEED",
    "category_of",
    "days_between",
    "hash_uniform",
    "sigmoid",
    "strict_date",
    "strict_double",
    "strict_long",
]
