"""Split a table into contiguous ranges of an integer key, sized by weight.

Jobs that need "the row before", "the row after" or "everything before" over
a whole table order the rows inside such ranges and settle the borders with
one small row per range, so no task ever sees the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE = "_range"
KEY = "_range_key"
_CELL = "_cell"
_LOWEST = -(2**63)
#: Cells that the rows are cut into before cells are merged to ranges; a cell
#: that is far heavier than the others is cut again. It bounds what the driver
#: sees and what is broadcast.
CELLS = 65_536


def with_ranges(df: DataFrame, key: str, weight: Column, target: int) -> tuple[DataFrame, DataFrame]:
    """Add ``RANGE`` and ``KEY``; return the rows and one row per range.

    The ranges hold about ``target`` of ``weight`` each and rise with the key;
    a null key counts as the lowest one. Rows with equal keys share a range.
    The second frame has each range with its ``first_key`` and ``before``, the
    range before it (before the first: the last); it has at most ``CELLS`` rows.
    """
    spark = df.sparkSession
    keyed = df.withColumn(_CELL, F.lit(0)).withColumn(KEY, F.coalesce(F.col(key).cast("long"), F.lit(_LOWEST)))
    while True:
        found = (
            keyed.groupBy(_CELL)
            .agg(F.sum(weight.cast("double")).alias("w"), F.min(KEY).alias("first_key"), F.min(key).alias("lo"), F.max(key).alias("hi"))
            .orderBy(_CELL)
            .collect()
        )
        whole = sum(row["w"] or 0.0 for row in found)
        most = max(target, 4 * whole / CELLS)
        cuts, parts = [], 0
        for row in found:
            span, wanted = 1, 1
            if (row["w"] or 0.0) > most and row["lo"] is not None:
                span = int(row["hi"]) - int(row["lo"]) + 1
                wanted = min(span, max(2, int(CELLS * row["w"] / whole)))
            # A cell that stays whole has no lowest key to count from.
            cuts.append((row[_CELL], parts, int(row["lo"]) if span > 1 else None, -(-span // wanted)))
            parts += wanted
        if parts == len(found):
            break
        place = F.coalesce(F.floor((F.col(key) - F.col("_lo")) / F.col("_width")), F.lit(0))
        cut = F.broadcast(spark.createDataFrame(cuts, f"{_CELL} int, _first int, _lo long, _width long"))
        keyed = keyed.join(cut, _CELL).withColumn(_CELL, (F.col("_first") + place).cast("int")).drop("_first", "_lo", "_width")
    cells, ranges, total = [], [], 0.0
    for row in found:
        if not ranges or total >= target:
            ranges.append([len(ranges), row["first_key"]])
            total = 0.0
        total += row["w"] or 0.0
        cells.append((row[_CELL], len(ranges) - 1))
    n = len(ranges)
    mapping = spark.createDataFrame(cells, f"{_CELL} int, {RANGE} int")
    table = spark.createDataFrame([(i, k, (i - 1) % n) for i, k in ranges], f"{RANGE} int, first_key long, before int")
    return keyed.join(F.broadcast(mapping), _CELL).drop(_CELL), table
