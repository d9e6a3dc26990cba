"""Count how often two items occur in the same group, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About how many items of a group one task pairs with as many others at a time.
BLOCK_ITEMS = 256


def shared_groups(df: DataFrame, group: list[str], item: str, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``a, b, shared``: the number of groups that hold both items, for every pair ``a < b`` that shares one.

    An item counts once per group.  Groups are cut into blocks of items, and
    every pair of blocks is a row of its own, so the pairs of one large group
    are made by many tasks and added up where they are made.  Rows with a null
    item are left out; nulls in the group columns are values like others.
    """
    items = df.where(F.col(item).isNotNull()).select(F.struct(*group).alias("_group"), F.col(item).alias("_item")).distinct()
    sizes = (items.groupBy("_group").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
             .select("_group", F.ceil(F.col("_n") / block_items).cast("int").alias("_blocks")))
    blocks = (items.join(sizes, "_group").withColumn("_block", F.pmod(F.hash("_item"), F.col("_blocks")))
              .groupBy("_group", "_blocks", "_block").agg(F.collect_list("_item").alias("_items")))
    # every block meets itself and the blocks after it
    ahead = blocks.select("_group", "_items", F.col("_block").alias("_from"),
                          F.explode(F.sequence(F.col("_block"), F.col("_blocks") - 1)).alias("_block"))
    met = ahead.join(blocks.select("_group", "_block", F.col("_items").alias("_others")), ["_group", "_block"])
    pairs = (met.select((F.col("_from") == F.col("_block")).alias("_same"), "_others", F.explode("_items").alias("_a"))
             .select("_same", "_a", F.explode("_others").alias("_b")).where("_a < _b OR (_a > _b AND NOT _same)"))
    return (pairs.groupBy(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"))
            .agg(F.count(F.lit(1)).alias("shared")))
