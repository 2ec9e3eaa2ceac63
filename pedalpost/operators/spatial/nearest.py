"""K-nearest-neighbour search that handles spatially skewed data.

Points are sorted along a space-filling curve and split into equal-sized leaves, which are grouped
bottom-up into a tree of bounding boxes. A point's own leaf gives an initial search radius that
contains enough neighbours. The search descends into the boxes within that radius and tightens it at
each level, so an isolated point only scans the nearest edge of a dense cluster.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalpost.functions.geometry import distance, length, normalize_negative_zero
from pedalpost.operators.joins import lookup_join
from pedalpost.operators.ordered import with_row_numbers
from pedalpost.operators.ranking import top_n_per_group
from pedalpost.operators.spatial.grid import z_order
from pedalpost.workspace import materialize

_COORDINATE_COLUMNS = ["x", "y"]


def nearest_neighbours(points: DataFrame, count: int, fan_out: int = 32) -> DataFrame:
    """Return ``id, place, neighbour_id, distance`` for points with unique ids.

    ``place`` ranks each point's ``count`` nearest neighbours by distance and then by id.
    """
    points = points.withColumns(
        {axis: normalize_negative_zero(F.col(axis)) for axis in _COORDINATE_COLUMNS}
    )
    # Co-located points share one search. Fetch an extra neighbour, as each must exclude itself.
    k = count + 1
    candidates = find_neighbour_candidates(points, k, fan_out)
    closest = (
        top_n_per_group(
            candidates, _COORDINATE_COLUMNS, ["distance", "neighbour_id"], k
        )
        .groupBy(_COORDINATE_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "neighbour_id"))).alias(
                "closest"
            )
        )
    )
    neighbours = F.filter(
        "closest", lambda neighbour: neighbour["neighbour_id"] != F.col("id")
    )
    return (
        lookup_join(points, closest, _COORDINATE_COLUMNS)
        .select("id", F.posexplode(F.slice(neighbours, 1, count)))
        .select(
            "id", (F.col("pos") + 1).alias("place"), "col.neighbour_id", "col.distance"
        )
    )


def find_neighbour_candidates(points: DataFrame, k: int, fan_out: int) -> DataFrame:
    """Return ``x, y, neighbour_id, distance`` for all candidates scanned for each location."""
    leaves, num_boxes = _build_leaf_level(points, k, max(fan_out // 2, k))
    levels = [leaves]
    while num_boxes > 1:
        levels.append(_build_parent_level(levels[-1], fan_out))
        num_boxes = -(-num_boxes // fan_out)

    location = F.struct(*_COORDINATE_COLUMNS)
    radius = F.col("radius")
    leaf_distances = F.sort_array(
        F.transform("points", lambda other: distance(location, other))
    )
    locations = leaves.select("points", F.inline("points")).filter("place = 1")
    queries = locations.select(
        *_COORDINATE_COLUMNS,
        F.array_max(F.slice(leaf_distances, 1, k)).alias("radius"),
        F.lit(0).alias("box"),
    )
    for level in reversed(levels[1:]):
        min_distance, max_distance = _min_max_distances(F.col("bounds"))
        # Every box has at least k points, so any box's farthest corner bounds the search radius.
        tightened_radius = F.least(
            radius, F.min(max_distance).over(Window.partitionBy(_COORDINATE_COLUMNS))
        )
        queries = (
            lookup_join(queries, level.select("box", "children"), ["box"])
            .select(*_COORDINATE_COLUMNS, radius, F.inline("children"))
            .filter(min_distance <= radius)
            .withColumn("radius", tightened_radius)
            .filter(min_distance <= radius)
            .drop("bounds")
        )
    candidates = lookup_join(queries, leaves, ["box"]).withColumn(
        "other", F.explode("points")
    )
    candidate_distance = distance(location, F.col("other")).alias("distance")
    return candidates.select(
        *_COORDINATE_COLUMNS,
        F.col("other.id").alias("neighbour_id"),
        candidate_distance,
    )


def _build_leaf_level(
    points: DataFrame, k: int, leaf_size: int
) -> tuple[DataFrame, int]:
    """Return leaves of ``leaf_size`` points and the leaf count; the last absorbs the remainder."""
    # Ties are broken by smallest id, so only the first k points per location can be neighbours.
    eligible = top_n_per_group(points, _COORDINATE_COLUMNS, ["id"], k)
    z_indexed = eligible.withColumn("z", z_order(F.col("x"), F.col("y")))
    numbered = with_row_numbers(
        z_indexed, [], ["z", *_COORDINATE_COLUMNS, "id"], "number"
    )
    num_boxes = max(numbered.count() // leaf_size, 1)
    box = F.least(
        F.expr(f"(number - 1) div {leaf_size:d}"), F.lit(num_boxes - 1)
    ).alias("box")
    leaf_points = F.collect_list(F.struct("id", *_COORDINATE_COLUMNS, "place")).alias(
        "points"
    )
    axis_bounds = {axis: (F.col(axis), F.col(axis)) for axis in _COORDINATE_COLUMNS}
    return (
        materialize(numbered.groupBy(box).agg(leaf_points, _bounding_box(axis_bounds))),
        num_boxes,
    )


def _build_parent_level(level: DataFrame, fan_out: int) -> DataFrame:
    children = F.collect_list(F.struct("box", "bounds")).alias("children")
    axis_bounds = {
        axis: (F.col(f"bounds.{axis}.low"), F.col(f"bounds.{axis}.high"))
        for axis in _COORDINATE_COLUMNS
    }
    parents = level.groupBy(F.expr(f"box div {fan_out:d}").alias("parent"))
    return materialize(
        parents.agg(children, _bounding_box(axis_bounds)).withColumnRenamed(
            "parent", "box"
        )
    )


def _bounding_box(axis_bounds: dict[str, tuple[Column, Column]]) -> Column:
    spans = (
        F.struct(F.min(low).alias("low"), F.max(high).alias("high")).alias(axis)
        for axis, (low, high) in axis_bounds.items()
    )
    return F.struct(*spans).alias("bounds")


def _min_max_distances(bounds: Column) -> tuple[Column, Column]:
    """Return the minimum and maximum distances from a query point to a bounding box."""
    offsets = [
        (bounds[axis]["low"] - F.col(axis), F.col(axis) - bounds[axis]["high"])
        for axis in _COORDINATE_COLUMNS
    ]
    min_distance = length(*(F.greatest(*pair, F.lit(0.0)) for pair in offsets))
    return min_distance, length(*(F.least(*pair) for pair in offsets))
