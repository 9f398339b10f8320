"""Preference pairs for training on chosen and rejected conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _turns(conversations: DataFrame, name: str) -> DataFrame:
    turn = F.struct("turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    return conversations.groupBy("conv_id").agg(F.sort_array(F.collect_set(turn)).alias(name))


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"), turn["text"], F.lit("<|end|>\n"))


def _masked(turns: Column, trained_role: str) -> Column:
    """Pieces of text in order, each with whether it is trained on: what ``trained_role`` says, with its end mark."""
    head = lambda t: F.concat(F.lit("<|"), F.coalesce(t["role"], F.lit("unknown")), F.lit("|>\n"))
    own = lambda t: F.coalesce(t["role"] == trained_role, F.lit(False))
    pieces = lambda t: F.array(
        F.struct(head(t).alias("text"), F.lit(False).alias("trained")),
        F.struct(F.concat(t["text"], F.lit("<|end|>\n")).alias("text"), own(t).alias("trained")),
    )
    return F.flatten(F.transform(turns, pieces))


def preference_pairs(chosen: DataFrame, rejected: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation that has a chosen and a rejected form.

    Both tables have ``conv_id``, ``turn``, ``role`` and ``text``. The turns that
    both forms begin with are rendered once as ``prompt`` (``n_common`` of them);
    ``chosen`` and ``rejected`` are the rest, as pieces with a training mask.
    Turns are equal if role and text are. Repeated rows count once, turns with
    equal numbers follow by role and text, a null text is empty, and
    conversations without an id are left out. If one form is the beginning of
    the other, its completion is empty.
    """
    both = _turns(chosen, "_chosen").join(_turns(rejected, "_rejected"), "conv_id")
    said = lambda t: F.struct(t["role"], t["text"])
    other = lambda i: F.get("_rejected", i)
    differs = F.transform("_chosen", lambda t, i: F.when(~said(t).eqNullSafe(said(other(i))) | other(i).isNull(), i))
    common = F.coalesce(F.array_min(F.filter(differs, lambda i: i.isNotNull())), F.size("_chosen"))
    rest = lambda turns: F.slice(turns, F.col("n_common") + 1, F.greatest(F.size(turns) - F.col("n_common"), F.lit(0)))
    return both.withColumn("n_common", common).select(
        "conv_id",
        "n_common",
        F.array_join(F.transform(F.slice("_chosen", F.lit(1), F.col("n_common")), _rendered), "").alias("prompt"),
        _masked(rest("_chosen"), trained_role).alias("chosen"),
        _masked(rest("_rejected"), trained_role).alias("rejected"),
    )
