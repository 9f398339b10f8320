"""Rule-driven "A then B" matching per key.

For every rule (a, b) and key, each row with symbol a is paired with the
first later row of the same key with symbol b; rows in between are ignored
and there is no time limit. With a = b a row pairs with the next one of that
symbol. A rule sees only rows at or after its ``active_from``. Rows with
symbol a and no later b are the pending partial matches.

The next row with a symbol is the same for every rule that looks for it, and
it comes after a row that the rule sees, so it is seen too. So each row is
scanned once per key, not once per rule: it gets the next row of every second
symbol, by a reverse carry of the parallel ordered scan, and then meets its
rules. Rule tables with many second symbols are unpivoted to one row per
(rule, symbol) instead, and each rule has lanes of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderstate.operators.scan import Next, scan

BROADCAST_RULE_ROWS = 100_000
SYMBOLS_PER_SCAN = 8


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after counting it below ``max_rows``; else leave the join to Spark."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def rule_symbols(rules: DataFrame) -> DataFrame:
    """One row per (rule, symbol) with the roles the symbol plays in the rule."""
    roles = F.explode(
        F.array(
            F.struct(F.col("first_symbol").alias("symbol"), F.lit(True).alias("is_a"), F.lit(False).alias("is_b")),
            F.struct(F.col("second_symbol").alias("symbol"), F.lit(False).alias("is_a"), F.lit(True).alias("is_b")),
        )
    )
    return (
        rules.select("rule_id", "active_from", "first_symbol", "second_symbol", roles.alias("r"))
        .groupBy("rule_id", "active_from", "first_symbol", "second_symbol", F.col("r.symbol").alias("symbol"))
        .agg(F.max("r.is_a").alias("is_a"), F.max("r.is_b").alias("is_b"))
    )


def match_rules(
    items: DataFrame,
    rules: DataFrame,
    key: str,
    order: Sequence[str],
    bucket: str,
    symbol: str,
    active: str,
    payload: Sequence[str] = (),
    dedup_key: str | None = None,
    waiting: DataFrame | None = None,
) -> DataFrame:
    """Every row with a rule's first symbol, and its match (null when still pending).

    Output: ``rule_id``, key, the first row's order, ``symbol`` and
    ``payload`` columns, ``first_symbol``, ``second_symbol``, and ``second``
    — a struct of the matching row's order and payload columns, or null for
    a pending row. ``active`` never decreases along the order. ``waiting`` adds
    pending rows carried from earlier input (same columns as a pending output
    row, all before ``items``), so a stream can continue matching across
    micro-batches.
    """
    order = list(order)
    carried = [*order, *[p for p in payload if p not in (*order, symbol)]]
    rules = rules.select("rule_id", "active_from", "first_symbol", "second_symbol").distinct()
    seconds = [r[0] for r in rules.select("second_symbol").distinct().limit(SYMBOLS_PER_SCAN + 1).collect()]
    if len(seconds) > SYMBOLS_PER_SCAN:
        out = _next_per_rule(items, rules, key, order, bucket, symbol, active, carried, dedup_key)
    else:
        out = _next_per_symbol(items, rules, seconds, key, order, bucket, symbol, active, carried, dedup_key)
    if waiting is None:
        return out
    # All rows that wait for a symbol meet the first row that has it.
    firsts = items.groupBy(F.col(key).alias("_key"), F.col(symbol).alias("_symbol")).agg(
        F.min(F.struct(*carried)).alias("_first")
    )
    known = broadcast_if_small(rules.select(F.col("rule_id").alias("_rule")).distinct(), BROADCAST_RULE_ROWS)
    met = waiting.join(known, F.col("rule_id") == F.col("_rule"), "left").join(
        firsts, F.col(key).eqNullSafe(F.col("_key")) & (F.col("second_symbol") == F.col("_symbol")), "left"
    )
    second = F.when(F.col("_rule").isNotNull() & F.col("_first").isNotNull(), _second("_first", carried, symbol))
    met = met.select(*[c for c in waiting.columns if c != "second"], second.alias("second"))
    return out.unionByName(met, allowMissingColumns=True)


def _second(row: str, carried: Sequence[str], symbol: str) -> Column:
    return F.struct(*[F.col(f"{row}.{c}").alias(c) for c in carried], F.col("second_symbol").alias(symbol))


def _next_per_symbol(items, rules, seconds, key, order, bucket, symbol, active, carried, dedup_key) -> DataFrame:
    """Matches by one scan per key that finds the next row of each of the ``seconds``."""
    used = rule_symbols(rules).groupBy(F.col("symbol").alias("_symbol")).agg(F.min("active_from").alias("_from"))
    used = broadcast_if_small(used, BROADCAST_RULE_ROWS)
    seen = items.join(used, (items[symbol] == used["_symbol"]) & (items[active] >= used["_from"])).select(*items.columns)
    ops = [Next(f"_next_{i}", F.when(F.col(symbol) == s, F.struct(*carried))) for i, s in enumerate(seconds)]
    ahead = scan(seen, [key], order, bucket, ops, dedup_key=dedup_key, many_lanes=True) if ops else seen
    found = ahead.join(broadcast_if_small(rules, BROADCAST_RULE_ROWS), F.col(symbol) == F.col("first_symbol"))
    second = [
        F.when((F.col("second_symbol") == s) & F.col(op.name).isNotNull(), _second(op.name, carried, symbol))
        for op, s in zip(ops, seconds, strict=True)
    ]
    none = F.lit(None).cast(_second_type(items, carried, symbol))
    return found.where(F.col(active) >= F.col("active_from")).select(
        *items.columns, "rule_id", "first_symbol", "second_symbol", F.coalesce(*second, none).alias("second")
    )


def _second_type(items: DataFrame, carried: Sequence[str], symbol: str) -> StructType:
    return StructType([items.schema[c] for c in (*carried, symbol)])


def _next_per_rule(items, rules, key, order, bucket, symbol, active, carried, dedup_key) -> DataFrame:
    """Matches by a scan with lanes for each rule and key, whatever the number of symbols."""
    sym = broadcast_if_small(rule_symbols(rules), BROADCAST_RULE_ROWS)
    joined = items.join(sym, items[symbol] == sym["symbol"]).where(F.col(active) >= F.col("active_from"))
    second = F.when(F.col("is_b"), F.struct(*carried, symbol))
    out = scan(joined, ["rule_id", key], order, bucket, [Next("second", second)], dedup_key=dedup_key, many_lanes=True)
    return out.where("is_a").select(*items.columns, "rule_id", "first_symbol", "second_symbol", "second")
