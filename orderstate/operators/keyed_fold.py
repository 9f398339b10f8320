"""Fold each key's rows in order with user state, however many rows one key has.

A plain keyed function sees a key's rows one after the other, so a key with a
third of all rows keeps one task busy for the whole job. Here the user also
says how states combine. Each range of a hot key is summarised on its own, the
summaries are merged along the key's ranges, and every range is then folded
from the state that holds before it.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderstate.operators.scan import RANGE, WHOLE, split_hot_lanes, stage
from orderstate.session import ship_package

Rows = list[dict[str, Any]]
_STATE = "_state"


class KeyedFold(ABC):
    """User code that folds one key's rows. States are plain values that JSON can hold; None is the start."""

    @abstractmethod
    def summarise(self, rows: Rows) -> Any:
        """The state after ``rows``, as far as it can be known without the state before them."""

    @abstractmethod
    def merge(self, before: Any, after: Any) -> Any:
        """The state after both stretches; must be associative."""

    @abstractmethod
    def emit(self, key: Any, before: Any, rows: Rows) -> list[tuple]:
        """The rows that ``rows`` put out when they follow the state ``before``."""


def fold_keys(
    df: DataFrame, key: str, order: Sequence[str], bucket: str, fold: KeyedFold, schema: str,
    states: DataFrame | None = None, descending: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Fold the rows of each ``key`` (null is a key) in ``order``; rows with equal order are copies.

    ``bucket`` never decreases along the order. ``states`` has ``key`` and the
    ``_state`` to start from. Returns what the fold emits, with ``schema``, and
    the states after all rows, of the keys in ``df`` alone.

    A task takes its keys one after the other from sorted batches. Only hot keys
    are summarised first.
    """
    spark = df.sparkSession
    ship_package(spark)
    rows, split = split_hot_lanes(df, [key], bucket)
    rows = rows.withColumn("_key", F.struct(key))
    if states is None:
        rows = rows.withColumn("_before", F.lit(None).cast("string"))
    else:
        rows = rows.join(states.select(F.struct(key).alias("_key"), F.col(_STATE).alias("_before")), "_key", "left")
    group = f"_key STRUCT<{key}: {df.schema[key].dataType.simpleString()}>, {RANGE} BIGINT"
    stretches = _Stretches(fold, key, list(order))

    def in_order(part: DataFrame) -> DataFrame:
        way = [F.desc_nulls_last(c) if descending else F.asc_nulls_last(c) for c in order]
        return part.repartition("_key", RANGE).sortWithinPartitions("_key", RANGE, *way)

    def summarise(part: DataFrame) -> DataFrame:
        out = f"{group}, {_STATE} STRING"
        arrow = to_arrow_schema(StructType.fromDDL(out))
        return in_order(part).mapInArrow(lambda batches: stretches.states(batches, arrow), out)

    def merge(_: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([(RANGE, "descending" if descending else "ascending")])
        before, now = [], table["_start"][0].as_py() or "null"
        for text in table[_STATE].to_pylist():
            before.append(now)
            now = _merged(fold, now, json.loads(text))
        after = pa.array([now] * len(before))
        return table.select(["_key", RANGE]).append_column("_before", pa.array(before)).append_column("_after", after)

    after = summarise(rows.where(F.col(RANGE) == WHOLE)).select("_key", F.col(_STATE).alias("_after"))
    if split:
        hot = rows.where(F.col(RANGE) != WHOLE)
        parts = summarise(hot.withColumn("_before", F.lit(None).cast("string")))
        start = hot.groupBy("_key").agg(F.max("_before").alias("_start"))
        parts = parts.join(start, "_key").groupBy("_key").applyInArrow(merge, f"{group}, _before STRING, _after STRING")
        parts = stage(parts, spark, "fold-states")
        known = parts.select("_key", RANGE, F.col("_before").alias("_earlier"))
        rows = rows.join(known, ["_key", RANGE], "left").withColumn("_before", F.coalesce("_earlier", "_before")).drop("_earlier")
        after = after.unionByName(parts.select("_key", "_after").distinct())
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    out = in_order(rows).mapInArrow(lambda batches: stretches.emitted(batches, arrow), schema)
    return out, after.select(F.col(f"_key.{key}").alias(key), F.col("_after").alias(_STATE))


def _merged(fold: KeyedFold, before: str, after: Any) -> str:
    state = json.loads(before)
    return json.dumps(after if state is None else fold.merge(state, after))


class _Stretches:
    """Folds the rows of a task, which come in batches sorted by key, range and order.

    Where a batch ends within a key's rows, the fold goes on from the state there.
    """

    def __init__(self, fold: KeyedFold, key: str, order: list[str]):
        self.fold, self.key, self.order = fold, key, order

    def _cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[tuple, str, Rows]]]:
        """Of each batch, the stretches of one key and range: which, the state before it, and its rows without copies."""
        place = itemgetter(*self.order)
        last, before, rows = None, "null", []
        for batch in batches:
            found = []
            for group, new in groupby(_rows(batch), key=lambda r: (str(r[self.key]), r[self.key] is None, r[RANGE])):
                new = list(new)
                if group == last:
                    before = _merged(self.fold, before, self.fold.summarise(rows)) if rows else before
                    at = place(rows[-1]) if rows else at
                else:
                    before, at = new[0]["_before"] or "null", None
                last, rows = group, []
                for r in new:
                    if at is None or place(r) != at:
                        rows.append(r)
                        at = place(r)
                if rows:
                    found.append((group, before, rows))
            yield found

    def emitted(self, batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        for found in self._cut(batches):
            out = [row for _, before, rows in found for row in self.fold.emit(rows[0][self.key], json.loads(before), rows)]
            if out:
                columns = zip(zip(*out, strict=True), schema.types, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in columns], schema=schema)

    def states(self, batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """The state after each key and range."""
        last, waiting = None, None
        for found in self._cut(batches):
            done = []
            for group, before, rows in found:
                if waiting is not None and group != last:
                    done.append(waiting)
                state = _merged(self.fold, before, self.fold.summarise(rows))
                last, waiting = group, {"_key": {self.key: rows[0][self.key]}, RANGE: rows[0][RANGE], _STATE: state}
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if waiting is not None:
            yield pa.RecordBatch.from_pylist([waiting], schema)


def _rows(batch: pa.RecordBatch) -> Rows:
    names = [n for n in batch.schema.names if n != "_key"]
    return [dict(zip(names, values)) for values in zip(*[_values(batch[n]) for n in names])]


def _values(column: pa.Array) -> list:
    """Like ``to_pylist``, which is slow, by way of NumPy where no value is null."""
    kind = column.type
    if column.null_count == len(column):
        return [None] * len(column)
    if column.null_count == 0:
        if pa.types.is_integer(kind) or pa.types.is_floating(kind) or pa.types.is_boolean(kind):
            return column.to_numpy(zero_copy_only=False).tolist()
        if pa.types.is_struct(kind):
            return [dict(zip(kind.names, values)) for values in zip(*[_values(c) for c in column.flatten()])]
        if pa.types.is_list(kind):
            items, ends = _values(column.flatten()), column.offsets.to_numpy()
            ends = (ends - ends[0]).tolist()
            return [items[a:b] for a, b in zip(ends, ends[1:])]
    return column.to_pylist()


class WindowMeans(KeyedFold):
    """The mean, cut towards zero, of every ``n`` rows of a key; nulls do not count, an open window waits."""

    def __init__(self, n: int, value: str, end: str):
        self.n, self.value, self.end = n, value, end

    def summarise(self, rows: Rows) -> Any:
        return {"rows": len(rows), "last": [r[self.value] for r in rows[-self.n + 1 :]] if self.n > 1 else []}

    def merge(self, before: Any, after: Any) -> Any:
        last = (before["last"] + after["last"])[-self.n + 1 :] if self.n > 1 else []
        return {"rows": before["rows"] + after["rows"], "last": last}

    def emit(self, key: Any, before: Any, rows: Rows) -> list[tuple]:
        waiting = before["rows"] % self.n if before else 0
        window = before["last"][-waiting:] if waiting else []
        out = []
        for r in rows:
            window.append(r[self.value])
            if len(window) == self.n:
                known = [v for v in window if v is not None]
                mean = (abs(sum(known)) // len(known)) * (1 if sum(known) >= 0 else -1) if known else None
                out.append((key, r[self.end], mean))
                window = []
        return out


class NextMatches(KeyedFold):
    """For every rule, each row with its first symbol and the next one with its second.

    Meant for descending order: the state is the nearest row with each rule's second symbol.
    Each row lists in ``rules`` the rules that see it: ``rule_id, is_first, is_second``.
    """

    def __init__(self, payload: Sequence[str]):
        self.payload = list(payload)

    def summarise(self, rows: Rows) -> Any:
        return {str(rule["rule_id"]): [r[c] for c in self.payload] for r in rows for rule in r["rules"] if rule["is_second"]}

    def merge(self, before: Any, after: Any) -> Any:
        return {**before, **after}

    def emit(self, key: Any, before: Any, rows: Rows) -> list[tuple]:
        nearest, out = dict(before or {}), []
        for r in rows:
            here = [r[c] for c in self.payload]
            for rule in r["rules"]:
                second = nearest.get(str(rule["rule_id"]))
                if rule["is_first"] and second is not None:
                    out.append((rule["rule_id"], key, *here, *second))
                if rule["is_second"]:
                    nearest[str(rule["rule_id"])] = here
        return out
