"""Which items share most of their groups, such as items bought by the same users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Groups with more items than this are compared by kinds of items instead of item by item.
LARGE_GROUP = 1000


def _best(rows: DataFrame, per: str, item: str, count: int) -> DataFrame:
    """The ``count`` rows of each ``per`` with the most ``shared``, the smaller item first among equals."""
    rank = F.row_number().over(Window.partitionBy(per).orderBy(F.desc("shared"), item))
    return rows.withColumn("rank", rank).where(F.col("rank") <= count)


def _pairs(rows: DataFrame, value: str, same: bool) -> DataFrame:
    """In how many groups two values stand together: ``a``, ``b``, ``shared``; ``same`` adds both directions and a = b."""
    left, right = rows.select("group", F.col(value).alias("a")), rows.select("group", F.col(value).alias("b"))
    met = left.join(right, "group")
    return (met if same else met.where("a < b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))


def top_partners(rows: DataFrame, group: str, item: str, count: int, large: int = LARGE_GROUP) -> DataFrame:
    """For each item the ``count`` other items that share most groups with it: ``item``, ``rank``, ``other``, ``shared``.

    Exact for groups of any size. Groups of up to ``large`` items are joined
    with themselves. A larger group would make as many rows as the square of
    its size, so there items that stand in the same large groups form a kind,
    and only kinds are compared. Among the items of a kind, which all score
    alike, only the first few by id can be among an item's best, unless they
    also meet it in a smaller group; those pairs are counted anyway.
    Rows without a group or an item are left out, and repeated rows count once.
    """
    rows = rows.select(F.col(group).alias("group"), F.col(item).alias("item")).dropna().distinct()
    sizes = rows.groupBy("group").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > large).select("group")
    small, big = rows.join(sizes, "group", "left_anti"), rows.join(sizes, "group", "left_semi")

    # Items with equal sets of large groups are of one kind, named by two hashes of that set.
    marks = [F.bit_xor(F.xxhash64("group", F.lit(seed))) for seed in (1, 2)]
    kinds = big.groupBy("item").agg(F.concat_ws("/", *[m.cast("string") for m in marks]).alias("kind"))
    between = _pairs(big.join(kinds, "item").select("group", "kind").distinct(), "kind", same=True)

    # One more than asked for, because an item is no partner of its own.
    firsts = _best(kinds.withColumn("shared", F.lit(0)), "kind", "item", count + 1).select(F.col("kind").alias("b"), "item")
    leading = _best(between.join(firsts, "b"), "a", "item", count + 1)
    by_kind = kinds.join(leading.select(F.col("a").alias("kind"), F.col("item").alias("other"), "shared"), "kind")

    def kind_of(side: str) -> DataFrame:
        return kinds.select(F.col("item").alias(side), F.col("kind").alias(f"{side}_kind"))

    met = _pairs(small, "item", same=False).join(kind_of("a"), "a", "left").join(kind_of("b"), "b", "left")
    more = between.select(F.col("a").alias("a_kind"), F.col("b").alias("b_kind"), F.col("shared").alias("more"))
    met = met.join(more, ["a_kind", "b_kind"], "left")
    both = F.array(*[F.struct(F.col(x).alias("item"), F.col(y).alias("other")) for x, y in ("ab", "ba")])
    by_item = met.select(F.explode(both).alias("pair"), (F.col("shared") + F.coalesce("more", F.lit(0))).alias("shared"))

    found = by_item.select("pair.*", "shared").unionByName(by_kind.select("item", "other", "shared")).where("item != other")
    # A pair found both ways has its full count in the row from the small groups.
    found = found.groupBy("item", "other").agg(F.max("shared").alias("shared"))
    return _best(found, "item", "other", count).select("item", "rank", "other", "shared")
