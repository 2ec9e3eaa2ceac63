"""Pair generation within groups, for outputs that need every pair of members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpost.operators.ranges import spread
from pedalpost.workspace import materialize

# Blocks up to this size are cheaper to explode in place than to shuffle.
_SMALL_GROUP_SIZE = 12


def generate_member_pairs(
    members: DataFrame, group_col: str, member_col: str, block_size: int = 256
) -> DataFrame:
    """Return ``group_col, a, b`` with ``a <= b`` from distinct ``(group_col, member_col)`` rows.

    Large groups are hashed into blocks of about ``block_size`` members, and each pair of blocks
    can be expanded by a separate task. No task holds an entire large group, and no generated pair
    is discarded. ``members`` is scanned twice.
    """
    blocks = materialize(_split_into_blocks(members, group_col, member_col, block_size))
    items, index = F.col("items"), F.col("index")
    is_large = F.size(items) > _SMALL_GROUP_SIZE
    within_block_pairs = (
        spread(blocks.filter(is_large), group_col, "block")
        .union(blocks.filter(~is_large))
        .select(group_col, items, F.posexplode(items).alias("index", "a"))
        .select(
            group_col,
            "a",
            F.explode(F.slice(items, index + 1, F.size(items))).alias("b"),
        )
    )
    split_groups = blocks.filter(F.col("blocks") > 1)
    earlier_block = F.explode(F.sequence(F.lit(0), F.col("block") - 1))
    block_pairs = (
        split_groups.filter(F.col("block") > 0)
        .select(group_col, items.alias("others"), earlier_block.alias("block"))
        .join(split_groups, [group_col, "block"])
    )
    cross_block_pairs = (
        spread(block_pairs, group_col, "block", "others")
        .select(group_col, "others", F.explode(items).alias("a"))
        .select(group_col, "a", F.explode("others").alias("b"))
    )
    return within_block_pairs.union(cross_block_pairs).select(
        group_col, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )


def _split_into_blocks(
    members: DataFrame, group_col: str, member_col: str, block_size: int
) -> DataFrame:
    block_counts = members.groupBy(group_col).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    large_groups = materialize(block_counts.filter(F.col("blocks") > 1))
    return (
        members.join(large_groups, group_col, "left")
        .fillna({"blocks": 1})
        .groupBy(
            group_col, "blocks", F.pmod(F.xxhash64(member_col), "blocks").alias("block")
        )
        .agg(F.collect_list(member_col).alias("items"))
    )
