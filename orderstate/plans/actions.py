"""Jobs over the user-action stream: click statistics, counters, lookups and matches.

Actions are ordered by ``(ts, action_id)``; ``ts`` is event time in epoch
seconds, and about 2% of rows arrive late, so arrival order is never used.
Redelivered copies (equal ``action_id``) count once; ordered jobs drop them
inside their first scan instead of a separate shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstate.functions.scalar import action_match_text, millis_text, utc_day
from orderstate.operators.flush import flush_every
from orderstate.operators.histogram import category_counts as keyed_counts
from orderstate.operators.ordering import chunk_rows, running_count
from orderstate.operators.patterns import match_rules
from orderstate.operators.snapshot import snapshot_counts, snapshot_report
from orderstate.operators.state import latest_value, live_at_end, ttl_counts, ttl_lookup
from orderstate.plans.common import BUCKET, read, stager, with_bucket
from orderstate.sources.cleaning import behavior_rows, clean_actions, quarantine_actions

ORDER = ["ts", "action_id"]
WEEK = 604_800
HALF_DAY = 43_200
DAY = 86_400


def _actions(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "user_actions")


def _bucketed(spark: SparkSession, base: str, df_fn) -> DataFrame:
    raw = _actions(spark, base)
    return with_bucket(spark, df_fn(raw), raw, F.col("ts"))


# --- clean and quarantine ---------------------------------------------------

def user_actions_clean(spark: SparkSession, base: str) -> DataFrame:
    """Typed, de-duplicated actions with a canonical behaviour, user and category."""
    return clean_actions(_actions(spark, base))


def user_actions_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Rejected actions with the first failing check: null_user, null_category, bad_behavior."""
    return quarantine_actions(_actions(spark, base))


# --- click statistics ---------------------------------------------------------

COUNTER_COLUMNS = ["action_id", "behavior", "category_id", "ts"]


def _counter_rows(raw: DataFrame) -> DataFrame:
    # Only the columns the counters need travel through shuffles and stages.
    return behavior_rows(raw).select(*COUNTER_COLUMNS)


def _click_snapshots(spark: SparkSession, base: str, ttl: int, whole_stream: bool) -> DataFrame:
    rows = _bucketed(spark, base, _counter_rows)
    return snapshot_counts(
        rows, "behavior", "category_id", ORDER, BUCKET, "ts", ttl, n=100,
        whole_stream=whole_stream, dedup_key="action_id", stage=stager(spark, "click-stats"),
    )


def click_stats_job(spark: SparkSession, base: str) -> DataFrame:
    """At every 100th valid action of a behaviour, that behaviour's live per-category counts.

    Counters are per (behaviour, category), expire after 7 idle days and are
    never cleared by a report.
    """
    snaps = _click_snapshots(spark, base, WEEK, whole_stream=False)
    return snaps.select(
        "behavior", "trigger_pos", "trigger_action_id", "trigger_ts", "category_id", "count"
    )


def click_stats_report_job(spark: SparkSession, base: str) -> DataFrame:
    """The click statistics as one sorted, labelled text block per trigger."""
    snaps = _click_snapshots(spark, base, WEEK, whole_stream=False)
    return snapshot_report(snaps, "behavior", "category_id", millis_text)


def snapshot_counts_whole_stream(spark: SparkSession, base: str) -> DataFrame:
    """Snapshots at every 100th valid action of the whole stream (one shared counter)."""
    snaps = _click_snapshots(spark, base, WEEK, whole_stream=True)
    return snaps.select("behavior", "trigger_pos", "trigger_action_id", "category_id", "count")


def snapshot_counts_short_ttl(spark: SparkSession, base: str) -> DataFrame:
    """Per-behaviour snapshots with a 12-hour TTL, so categories expire between reports."""
    snaps = _click_snapshots(spark, base, HALF_DAY, whole_stream=False)
    return snaps.select("behavior", "trigger_pos", "trigger_action_id", "category_id", "count")


def _ttl_category_counts(spark: SparkSession, base: str, ttl: int, last_only: bool = False) -> DataFrame:
    rows = _bucketed(spark, base, _counter_rows)
    counted = ttl_counts(
        rows, ["behavior", "category_id"], ORDER, BUCKET, "ts", ttl, dedup_key="action_id", ends=[] if last_only else None
    )
    if last_only:  # the last row of each range, and so the last of each counter
        counted = counted.where("_ends")
    return counted.select("action_id", "behavior", "category_id", "ts", "count")


def ttl_category_counts(spark: SparkSession, base: str) -> DataFrame:
    """Each valid action's expiring (behaviour, category) count, 7-day TTL."""
    return _ttl_category_counts(spark, base, WEEK)


def ttl_category_counts_short(spark: SparkSession, base: str) -> DataFrame:
    """Each valid action's expiring (behaviour, category) count, 12-hour TTL."""
    return _ttl_category_counts(spark, base, HALF_DAY)


def final_live_counts(spark: SparkSession, base: str) -> DataFrame:
    """The (behaviour, category) counters still live at the end of the stream."""
    # The end of the stream is the largest event time among used rows; copies
    # do not change a maximum, so one partially aggregated pass over the raw
    # table gives it as a single number.
    end = _counter_rows(_actions(spark, base)).agg(F.max("ts")).first()[0]
    counts = _ttl_category_counts(spark, base, WEEK, last_only=True)
    if end is None:
        return counts.select("behavior", "category_id", "count", F.col("ts").alias("last_ts"))
    return live_at_end(counts, ["behavior", "category_id"], ORDER, "ts", "count", WEEK, int(end))


def category_counts(spark: SparkSession, base: str) -> DataFrame:
    """Valid actions per (behaviour, category), without expiry."""
    rows = behavior_rows(_actions(spark, base)).dropDuplicates(["action_id"])
    return keyed_counts(rows, ["behavior"], "category_id", count="actions")


# --- running counts, flushes and chunks ---------------------------------------

def behavior_running_count(spark: SparkSession, base: str) -> DataFrame:
    """Position of each action within its behaviour lane in event-time order."""
    rows = _bucketed(spark, base, lambda raw: behavior_rows(raw, need_category=False).select(*ORDER, "behavior"))
    out = running_count(rows, ORDER, BUCKET, lane=["behavior"], dedup_key="action_id")
    return out.select("action_id", "behavior", "running_count")


def user_action_flush_counts(spark: SparkSession, base: str) -> DataFrame:
    """Every 7th action of the stream: how many actions its user made since that user's last flush."""
    rows = _bucketed(spark, base, lambda raw: raw.select("action_id", "user_id", "ts"))
    out = flush_every(
        rows, "user_id", ORDER, BUCKET, 7,
        {"records": (F.count, F.lit(1))},
        whole_stream=True, dedup_key="action_id", stage=stager(spark, "action-flush"),
    )
    return out.select(
        "user_id", "trigger_action_id", "trigger_pos",
        F.when(F.col("records") > 0, F.col("records")).alias("records"),
    )


def chunks_pending(spark: SparkSession, base: str) -> DataFrame:
    """Actions a 500-row chunking sink per behaviour lane still holds at the end."""
    rows = _bucketed(spark, base, lambda raw: behavior_rows(raw, need_category=False).select(*ORDER, "behavior"))
    out = chunk_rows(rows, ORDER, BUCKET, size=500, lane=["behavior"], dedup_key="action_id")
    return out.where(~F.col("complete")).select("behavior", "action_id", "pos")


# --- latest values and expiring lookups ---------------------------------------

def latest_action_per_user(spark: SparkSession, base: str) -> DataFrame:
    """Each user's most recent action (null user is its own key)."""
    rows = _actions(spark, base)
    return latest_value(rows, ["user_id"], ORDER, ["action_id", "behavior", "item_id", "ts"])


def _last_buy(spark: SparkSession, base: str, renew: bool) -> DataFrame:
    def prepare(raw: DataFrame) -> DataFrame:
        symbol = F.lower(F.trim(raw.behavior))
        return raw.where(raw.user_id.isNotNull()).select(
            "action_id", "user_id", "item_id", "ts",
            F.coalesce(symbol == "buy", F.lit(False)).alias("_write"),
            F.coalesce(symbol == "pv", F.lit(False)).alias("_read"),
        )

    rows = _bucketed(spark, base, prepare)
    out = ttl_lookup(
        rows, ["user_id"], ORDER, BUCKET, "ts", "item_id", "_write", "_read", DAY,
        renew_on_read=renew, name="last_item", dedup_key="action_id",
        stage=stager(spark, "last-buy"),
    )
    return out.select("action_id", "user_id", "ts", "last_item")


def last_buy_lookup(spark: SparkSession, base: str) -> DataFrame:
    """At each page view, the item the user last bought if that purchase is under 24 hours old."""
    return _last_buy(spark, base, renew=False)


def last_buy_lookup_renew(spark: SparkSession, base: str) -> DataFrame:
    """The same lookup where each successful read also renews the purchase's 24 hours."""
    return _last_buy(spark, base, renew=True)


# --- behaviour rule matching --------------------------------------------------

def behavior_rules(spark: SparkSession, base: str) -> DataFrame:
    rules = read(spark, base, "pattern_rules")
    return rules.where(F.col("applies_to") == "behavior")


def _behavior_matches(spark: SparkSession, base: str, rules: DataFrame | None = None) -> DataFrame:
    rows = _bucketed(spark, base, lambda raw: behavior_rows(raw, need_category=False, need_user=True))
    rules = behavior_rules(spark, base) if rules is None else rules
    return match_rules(
        rows.select("action_id", "user_id", "behavior", "ts", BUCKET), rules,
        "user_id", ORDER, BUCKET, "behavior", "ts", dedup_key="action_id",
    )


def behavior_rule_match_job(spark: SparkSession, base: str) -> DataFrame:
    """Per user and behaviour rule (a, b): each a-action with the first later b-action."""
    m = _behavior_matches(spark, base).where(F.col("second").isNotNull())
    return m.select(
        "rule_id", "user_id", F.col("action_id").alias("first_action_id"),
        F.col("second.action_id").alias("second_action_id"),
        F.col("ts").alias("first_ts"), F.col("second.ts").alias("second_ts"),
    )


def behavior_pending_matches(spark: SparkSession, base: str) -> DataFrame:
    """First-symbol actions still waiting for a second-symbol action at the end."""
    m = _behavior_matches(spark, base).where(F.col("second").isNull())
    return m.select(
        "rule_id", "user_id", F.col("action_id").alias("first_action_id"), F.col("ts").alias("first_ts")
    )


def behavior_match_text(spark: SparkSession, base: str) -> DataFrame:
    """Printable message of each behaviour-rule match."""
    m = _behavior_matches(spark, base).where(F.col("second").isNotNull())
    text = action_match_text(
        F.col("behavior"), F.col("second.behavior"), F.col("user_id"), F.col("ts"), F.col("second.ts")
    )
    return m.select("rule_id", F.col("action_id").alias("first_action_id"), text.alias("text"))


def match_counts_per_rule_day(spark: SparkSession, base: str) -> DataFrame:
    """Matches and distinct users per rule per UTC day of the completing action."""
    m = behavior_rule_match_job(spark, base)
    return m.groupBy("rule_id", utc_day(F.col("second_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("matches"), F.count_distinct("user_id").alias("users")
    )
