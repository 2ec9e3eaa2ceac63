"""Farthest-pair search over points in the plane.

Projected onto a direction close to their own, the two points of the farthest pair span almost the
full width of the point set. The search divides all directions into angular sectors, keeps only the
points with sufficiently extreme projections in each, and subdivides the remaining sectors until
each has a small number of candidates at one end.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpost.functions.geometry import distance
from pedalpost.workspace import materialize

_FAN_OUT = 16
# Narrower sectors cannot separate points any further at double precision.
_MAX_SECTORS = _FAN_OUT**6
_FLOAT_TOLERANCE = 1e-13


def farthest_pair(points: DataFrame, few: int = 256) -> DataFrame:
    """Return the farthest pair as one row ``id_a <= id_b, distance``, breaking ties by smallest ids.

    A single point is paired with itself. Sectors are refined until one end of each has at most
    ``few`` points, or the precision limit is reached.
    """
    candidates = points.select(
        "*", F.lit(0).alias("sector"), F.explode(F.lit([1, -1])).alias("end")
    )
    num_sectors = 1
    while num_sectors == 1 or (
        num_sectors < _MAX_SECTORS and _has_oversized_sector(candidates, few)
    ):
        num_sectors *= _FAN_OUT
        candidates = materialize(_refine_sectors(candidates, num_sectors))

    point = F.struct("id", "x", "y")
    heads = candidates.filter(F.col("end") > 0).select("sector", point.alias("head"))
    tails = candidates.filter(F.col("end") < 0).select("sector", point.alias("tail"))
    pairs = heads.join(tails, "sector").select(
        F.least("head.id", "tail.id").alias("id_a"),
        F.greatest("head.id", "tail.id").alias("id_b"),
        distance(F.col("head"), F.col("tail")).alias("distance"),
    )
    return pairs.orderBy(F.desc("distance"), "id_a", "id_b").limit(1)


def _refine_sectors(candidates: DataFrame, num_sectors: int) -> DataFrame:
    """Subdivide each sector and prune points that cannot belong to the farthest pair."""
    x = F.col("x")
    y = F.col("y")
    end = F.col("end")
    projection = F.col("reach")
    first_child = F.col("sector") * _FAN_OUT
    angle = (F.col("sector") + 0.5) * (math.pi / num_sectors)
    projected = candidates.withColumn(
        "sector", F.explode(F.sequence(first_child, first_child + (_FAN_OUT - 1)))
    ).withColumn("reach", end * (x * F.cos(angle) + y * F.sin(angle)))
    extents = materialize(
        projected.groupBy("sector").agg(
            F.max(F.when(end > 0, projection)).alias("ahead"),
            F.max(F.when(end < 0, projection)).alias("behind"),
            F.max(F.abs(x) + F.abs(y)).alias("magnitude"),
        )
    )
    width = F.col("ahead") + F.col("behind")
    # No width exceeds the maximum distance, and the farthest pair is at most half a sector off-axis.
    projection_factor = math.cos(math.pi / num_sectors / 2)
    min_width = extents.agg(
        F.max(width) * projection_factor - F.max("magnitude") * _FLOAT_TOLERANCE
    ).first()[0]
    opposite_extent = F.when(end > 0, F.col("behind")).otherwise(F.col("ahead"))
    # Broadcast on the first pass, which joins every point to only a few sectors.
    extents = F.broadcast(extents) if num_sectors == _FAN_OUT else extents
    return (
        projected.join(extents.filter(width >= min_width), "sector")
        .filter(projection + opposite_extent >= min_width)
        .groupBy("sector", end, x, y)
        .agg(F.min("id").alias("id"))
    )


def _has_oversized_sector(candidates: DataFrame, few: int) -> bool:
    smaller_end_count = F.least(
        F.count_if(F.col("end") > 0), F.count_if(F.col("end") < 0)
    )
    sector_flags = candidates.groupBy("sector").agg(
        (smaller_end_count > few).alias("crowded")
    )
    return not sector_flags.filter("crowded").isEmpty()
