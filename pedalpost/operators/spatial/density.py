"""Density-based clustering (DBSCAN) on a grid.

Cells are small enough that all points in a cell are within the radius of each other. The points
of a dense cell are therefore core points of one cluster, with no distance checks. It remains to
count the neighbours of points in sparse cells and to determine which cells are connected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalpost.functions.geometry import distance, length
from pedalpost.operators.graph.components import connected_components
from pedalpost.operators.joins import lookup_join
from pedalpost.operators.ranking import top_n_per_group
from pedalpost.operators.spatial.grid import cell_index
from pedalpost.workspace import checkpoint_iteration, materialize

# Greater than sqrt(2), so that a cell's diagonal is shorter than the radius.
_CELLS_PER_RADIUS = 1.5
_CELL_COLUMNS = ["cell_x", "cell_y"]
_BOX_KEYS = ["dst", *_CELL_COLUMNS]


def density_clusters(
    points: DataFrame, radius: float, min_points: int, witnesses: int = 16
) -> DataFrame:
    """Return ``id, is_core, cluster`` for points with unique ids.

    A core point has at least ``min_points`` points within ``radius``, including itself. Connected
    core points form a cluster, labelled with its smallest core id. A non-core point gets the
    smallest label among its core neighbours, or null if it has none. ``witnesses`` is the sample
    size per box when testing cell connectivity; it only affects performance.
    """
    cell_size = radius / _CELLS_PER_RADIUS
    grid_points = _assign_cells(
        points.select("id", F.struct("x", "y").alias("spot")), cell_size
    )
    classified = materialize(_classify_core_points(grid_points, radius, min_points))

    core = classified.filter("is_core")
    cell_labels = core.groupBy(_CELL_COLUMNS).agg(F.min("id").alias("anchor"))
    core = materialize(
        lookup_join(core, cell_labels, _CELL_COLUMNS).select(
            "id", "anchor", "spot", *_CELL_COLUMNS
        )
    )
    edges = _find_connected_cells(
        core.drop("id").distinct(), radius, cell_size, witnesses
    )
    components = connected_components(edges).withColumnRenamed("node", "anchor")
    core = lookup_join(core, components, ["anchor"], "left").select(
        "id",
        F.lit(True).alias("is_core"),
        F.coalesce("component", "anchor").alias("cluster"),
    )

    non_core = classified.filter(~F.col("is_core")).withColumn(
        "other_id", F.explode("neighbours")
    )
    non_core = (
        lookup_join(
            non_core,
            core.select(F.col("id").alias("other_id"), "cluster"),
            ["other_id"],
            "left",
        )
        .groupBy("id", "is_core")
        .agg(F.min("cluster").alias("cluster"))
    )
    return core.unionByName(non_core)


def _assign_cells(df: DataFrame, cell_size: float) -> DataFrame:
    location = F.col("spot")
    return df.withColumns(
        {f"cell_{axis}": cell_index(location[axis], cell_size) for axis in "xy"}
    )


def _explode_neighbour_cells(df: DataFrame) -> DataFrame:
    """Replicate each row to the 5x5 block of cells that covers its search radius."""
    for column in _CELL_COLUMNS:
        neighbour_indices = F.array(
            *(F.col(column) + offset for offset in range(-2, 3))
        )
        df = df.withColumn(column, F.explode(F.array_distinct(neighbour_indices)))
    return df


def _classify_core_points(
    grid_points: DataFrame, radius: float, min_points: int
) -> DataFrame:
    """Add ``is_core`` and ``neighbours``, which is only guaranteed complete for non-core points."""
    sparse_cells = (
        grid_points.groupBy(_CELL_COLUMNS).count().filter(F.col("count") < min_points)
    )
    candidates = grid_points.withColumnsRenamed({"id": "other_id", "spot": "other"})
    neighbour_pairs = (
        _explode_neighbour_cells(
            lookup_join(grid_points, sparse_cells, _CELL_COLUMNS, "left_semi")
        )
        .join(candidates, _CELL_COLUMNS)
        .filter(distance(F.col("spot"), F.col("other")) <= radius)
    )
    neighbours = (
        top_n_per_group(
            neighbour_pairs.select("id", "other_id"), ["id"], ["other_id"], min_points
        )
        .groupBy("id")
        .agg(F.collect_list("other_id").alias("neighbours"))
    )
    in_dense_cell = F.col("neighbours").isNull()
    return grid_points.join(neighbours, "id", "left").withColumn(
        "is_core", in_dense_cell | (F.size("neighbours") >= min_points)
    )


def _find_connected_cells(
    locations: DataFrame, radius: float, box_size: float, witnesses: int
) -> DataFrame:
    """Return ``src, dst`` edges between the labels of cells with a point pair within ``radius``.

    Each location is compared with up to ``witnesses`` samples from every nearby box, starting with
    whole cells. If two cells remain unconnected and a partially sampled box is within the radius,
    that box is subdivided and tested again, until every candidate is resolved.
    """
    targets = locations.withColumnRenamed("anchor", "dst")
    probes = (
        _explode_neighbour_cells(
            locations.withColumnsRenamed({"anchor": "src", "spot": "probe"})
        )
        .join(targets.select(_BOX_KEYS).distinct(), _CELL_COLUMNS)
        .filter(F.col("src") < F.col("dst"))
    )
    edges = probes.select("src", "dst").limit(0)
    unresolved = probes
    while True:
        samples = top_n_per_group(targets, _BOX_KEYS, [F.xxhash64("spot")], witnesses)
        matches = lookup_join(probes, samples, _BOX_KEYS).filter(
            distance(F.col("probe"), F.col("spot")) <= radius
        )
        edges = checkpoint_iteration(
            edges, edges.union(matches.select("src", "dst")).distinct()
        )

        oversized_boxes = _compute_bounding_boxes(targets).filter(
            F.col("spots") > witnesses
        )
        in_range = lookup_join(probes, oversized_boxes, _BOX_KEYS).filter(
            _distance_to_bounds() <= radius
        )
        unconnected = lookup_join(in_range, edges, ["src", "dst"], "left_anti")
        parent = F.struct(*_BOX_KEYS).alias("parent")
        unresolved = checkpoint_iteration(
            unresolved, unconnected.select("src", "probe", parent)
        )
        if unresolved.isEmpty():
            return edges

        box_size /= 5
        children = _assign_cells(
            targets.withColumn("parent", F.struct(*_BOX_KEYS)), box_size
        )
        parents = unresolved.select("parent").distinct()
        targets = checkpoint_iteration(
            targets, lookup_join(children, parents, ["parent"], "left_semi")
        )
        probes = unresolved.join(
            targets.select("parent", *_BOX_KEYS).distinct(), "parent"
        ).drop("parent")
        targets = targets.drop("parent")


def _compute_bounding_boxes(targets: DataFrame) -> DataFrame:
    return targets.groupBy(_BOX_KEYS).agg(
        F.count("*").alias("spots"),
        F.struct(F.min("spot.x").alias("x"), F.min("spot.y").alias("y")).alias("low"),
        F.struct(F.max("spot.x").alias("x"), F.max("spot.y").alias("y")).alias("high"),
    )


def _distance_to_bounds() -> Column:
    probe = F.col("probe")
    low = F.col("low")
    high = F.col("high")
    dx, dy = (
        F.greatest(low[axis] - probe[axis], probe[axis] - high[axis], F.lit(0.0))
        for axis in "xy"
    )
    return length(dx, dy)
