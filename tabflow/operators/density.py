"""Per-group Gaussian kernel density estimation of a numeric column on an evenly spaced grid."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    stddev_samp,
)

from tabflow.operators.lookup import lookup_join
from tabflow.workspace import materialize, ensure_min_partitions

# Beyond this many bandwidths the kernel underflows to 0 in double precision, so those grid points are skipped.
KERNEL_CUTOFF = 39
# Binning values at this resolution changes the density at any point by less than 0.3%.
CELLS_PER_BANDWIDTH = 256


def kernel_density(
    df: DataFrame,
    value_col: str,
    group_col: str,
    num_points: int = 1000,
    approximate: bool = False,
) -> DataFrame:
    """Return one row per group and ``point_no``, with the grid position in ``value_col`` and its ``density``.

    The bandwidth follows Scott's rule (sample standard deviation times ``n ** (-1/5)``), and the grid extends half
    the range beyond the minimum and maximum. Groups with fewer than two distinct values produce no rows.

    Duplicate values are counted first, so kernels are evaluated once per distinct value. With ``approximate``, nearby
    values are also binned together, which makes the evaluation cost independent of cardinality.
    """
    values = df.select(
        col(group_col).alias("key"), col(value_col).cast("double").alias("x")
    ).dropna()
    grids = materialize(_build_grids(values, num_points))
    if approximate:
        bin_id = floor(
            (col("x") - col("start")) / col("bandwidth") * CELLS_PER_BANDWIDTH
        )
        bins = lookup_join(values, grids, "key").groupBy(
            *grids.columns, bin_id.alias("cell")
        )
        kernels = bins.agg(avg("x").alias("x"), count("*").alias("weight"))
    else:
        kernels = lookup_join(
            values.groupBy("key", "x").agg(count("*").alias("weight")), grids, "key"
        )

    radius = KERNEL_CUTOFF * col("bandwidth")
    first_point = greatest(
        floor((col("x") - radius - col("start")) / col("spacing")), lit(0)
    )
    last_point = least(
        ceil((col("x") + radius - col("start")) / col("spacing")), lit(num_points - 1)
    )
    position = (col("start") + col("point_no") * col("span") / (num_points - 1)).alias(
        "position"
    )
    distance = (position - col("x")) / col("bandwidth")
    height = col("weight") / (col("size") * col("bandwidth") * math.sqrt(2 * math.pi))

    contributions = (
        ensure_min_partitions(materialize(kernels.filter(col("bandwidth").isNotNull())))
        .withColumn(
            "point_no",
            explode(sequence(first_point.cast("int"), last_point.cast("int"))),
        )
        .select(
            "key",
            "point_no",
            position,
            (height * exp(-0.5 * distance * distance)).alias("density"),
        )
    )
    grid_points = grids.withColumn(
        "point_no", explode(sequence(lit(0), lit(num_points - 1)))
    )
    return (
        contributions.union(grid_points.select("key", "point_no", position, lit(0.0)))
        .groupBy("key", "point_no", "position")
        .agg(F.sum("density"))
        .toDF(group_col, "point_no", value_col, "density")
    )


def _build_grids(values: DataFrame, num_points: int) -> DataFrame:
    value_range = F.max("x") - F.min("x")
    grids = values.groupBy("key").agg(
        count("*").alias("size"),
        (stddev_samp("x") * F.pow(count("*"), -0.2)).alias("bandwidth"),
        (F.min("x") - value_range / 2).alias("start"),
        (2 * value_range).alias("span"),
        (2 * value_range / (num_points - 1)).alias("spacing"),
    )
    return grids.filter(col("span") > 0)
