"""Approximate aggregates with accuracy settings shared by all reports."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, percentile_approx, xxhash64

# 2**14 registers give a standard error of 0.8 percent.
_REGISTER_BITS = 14
# Limits a percentile's rank error to 1/10,000 of the group size.
RANK_ACCURACY = 10_000


def distinct_sketch(column: Column | str) -> Column:
    """Build a mergeable HLL sketch, hashing values first so empty strings are not skipped."""
    return hll_sketch_agg(xxhash64(column), _REGISTER_BITS)


def percentiles(column: Column | str, **fractions: float) -> list[Column]:
    """Return one named percentile column per fraction, all computed from a single sketch."""
    quantiles = percentile_approx(column, list(fractions.values()), RANK_ACCURACY)
    return [quantiles[index].alias(name) for index, name in enumerate(fractions)]
