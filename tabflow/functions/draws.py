"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike ``rand()`` and ``sample()``, they do not depend on partitioning or row order, so results are reproducible
across task retries, reruns and cluster sizes.
"""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import lit, sequence, shiftrightunsigned, transform, xxhash64

from tabflow.functions.categories import case_when


def random_sort_key(seed: int, *keys: Column | str) -> Column:
    """Return a 64-bit sort key that orders rows randomly. Distinct integer ids get distinct sort keys."""
    return xxhash64(lit("shuffle"), lit(seed), *keys)


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit("uniform"), lit(seed), *keys), 11) / 2.0**53


def poisson_count(draw: Column, mean: float) -> Column:
    """Convert a ``uniform`` draw to a Poisson count: the row's frequency when sampling with replacement."""
    counts = range(math.ceil(mean + 10 * math.sqrt(mean)) + 8)
    pmf = (
        math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        for count in counts
    )
    return case_when(
        ((draw < cdf, count) for count, cdf in enumerate(accumulate(pmf))), len(counts)
    )


def bootstrap_counts(
    row_id: Column | str, num_samples: int, fraction: float, seed: int
) -> Column:
    """Return the row's count in each of ``num_samples`` bootstrap samples, each drawing ``fraction`` of the rows."""
    draws = transform(
        sequence(lit(0), lit(num_samples - 1)),
        lambda index: uniform(seed, index, row_id),
    )
    return transform(draws, lambda draw: poisson_count(draw, fraction))
