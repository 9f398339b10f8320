"""Jobs on how users act over time: funnels, sessions, favourites, reminders, retention and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstate.functions.scalar import utc_day
from orderstate.operators.activity import active_keys, peak_within
from orderstate.operators.scan import LastSeen, Next, Prev, scan
from orderstate.operators.together import top_partners
from orderstate.plans.common import BUCKET, read, stager, with_bucket

SESSION_PAUSE = 1800
TOP_ITEMS = 10
REMINDER_WAIT = 86_400
PEAK_SPAN = 3600


def _actions(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "user_actions").withColumn("behavior", F.lower(F.trim("behavior")))


def purchase_funnel_job(spark: SparkSession, base: str) -> DataFrame:
    """Per category, how many users viewed, then put in the cart, then bought."""
    pair = ["user_id", "category_id"]
    rows = _actions(spark, base).where("user_id is not null and category_id is not null")
    rows = rows.select(*pair, "behavior", F.struct("ts", "action_id").alias("at"))
    step = rows.where("behavior = 'pv'").groupBy(*pair).agg(F.min("at").alias("pv"))
    before = "pv"
    for behavior in ("cart", "buy"):
        later = rows.where(F.col("behavior") == behavior).join(step, pair).where(F.col("at") > F.col(before))
        step = step.join(later.groupBy(*pair).agg(F.min("at").alias(behavior)), pair, "left")
        before = behavior
    return step.groupBy("category_id").agg(
        F.count("pv").alias("viewers"), F.count("cart").alias("carters"), F.count("buy").alias("buyers")
    )


def user_sessions_job(spark: SparkSession, base: str) -> DataFrame:
    """Runs of a user's actions without a pause of half an hour."""
    raw = _actions(spark, base).where("user_id is not null").select("action_id", "user_id", "item_id", "behavior", "ts")
    order = ["ts", "action_id"]
    rows = scan(
        with_bucket(spark, raw, raw, F.col("ts")), ["user_id"], order, BUCKET, [Prev("before", F.col("ts"))],
        dedup_key="action_id", many_lanes=True,
    )
    rows = stager(spark, "session-starts")(rows)
    opens = F.when(F.col("before").isNull() | (F.col("ts") - F.col("before") >= SESSION_PAUSE), F.col("action_id"))
    rows = scan(
        rows.drop(BUCKET).transform(lambda r: with_bucket(spark, r, r, F.col("ts"))), ["user_id"], order, BUCKET,
        [LastSeen("first_action_id", opens)], many_lanes=True,
    )
    return rows.groupBy("user_id", "first_action_id").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("actions"),
        F.count_distinct("item_id").alias("items"), F.count(F.when(F.col("behavior") == "buy", 1)).alias("purchases"),
    )


def hot_items_job(spark: SparkSession, base: str) -> DataFrame:
    """The ten most viewed items of each day, the smaller id first among equals."""
    day = utc_day(F.col("ts"))
    views = _actions(spark, base).where("behavior = 'pv'").dropDuplicates(["action_id"]).groupBy(day.alias("day"), "item_id")
    counted = views.agg(F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("viewers"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("views"), "item_id"))
    return counted.withColumn("rank", rank).where(F.col("rank") <= TOP_ITEMS).select("day", "rank", "item_id", "views", "viewers")


def arrival_lateness_job(spark: SparkSession, base: str) -> DataFrame:
    """How many actions arrive how many hours behind the newest event time before them."""
    raw = read(spark, base, "user_actions").select("action_id", "ts")
    rows = with_bucket(spark, raw.dropDuplicates(["action_id"]), raw, F.col("action_id"))
    # One row per range of ids; its running maximum is what each range starts from.
    earlier = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy(BUCKET).agg(F.max("ts").alias("newest")).select(BUCKET, F.max("newest").over(earlier).alias("before"))
    inside = Window.partitionBy(BUCKET).orderBy("action_id").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.greatest(F.max("ts").over(inside), F.col("before"))
    late = rows.join(ranges, BUCKET).select(F.greatest(F.coalesce(newest - F.col("ts"), F.lit(0)), F.lit(0)).alias("late"))
    hours = late.groupBy(F.floor(F.col("late") / 3600).alias("hours_late")).agg(
        F.count(F.lit(1)).alias("actions"), F.max("late").alias("max_lateness")
    )
    later = F.sum("actions").over(Window.orderBy(F.desc("hours_late")).rowsBetween(Window.unboundedPreceding, -1))
    return hours.withColumn("later_actions", F.coalesce(later, F.lit(0)))


def cart_reminder_job(spark: SparkSession, base: str) -> DataFrame:
    """Items left in the cart for a day, without being bought or put in again."""
    raw = _actions(spark, base)
    newest = raw.agg(F.max("ts")).first()[0]
    rows = raw.where("user_id is not null and behavior in ('cart', 'buy')").select("action_id", "user_id", "item_id", "behavior", "ts")
    rows = scan(
        with_bucket(spark, rows, raw, F.col("ts")), ["user_id", "item_id"], ["ts", "action_id"], BUCKET,
        [Next("next_ts", F.col("ts"))], dedup_key="action_id", many_lanes=True,
    )
    due = F.col("ts") + REMINDER_WAIT
    waited = (F.col("next_ts").isNull() | (F.col("next_ts") >= due)) & (due <= F.lit(newest))
    return rows.where((F.col("behavior") == "cart") & waited).select(
        F.col("action_id").alias("cart_action_id"), "user_id", "item_id", due.alias("due_ts")
    )


def bought_together_job(spark: SparkSession, base: str) -> DataFrame:
    """The ten other items that most buyers of an item also bought."""
    bought = _actions(spark, base).where("behavior = 'buy' and user_id is not null").select("user_id", "item_id").distinct()
    return top_partners(stager(spark, "purchases")(bought), "user_id", "item_id", TOP_ITEMS).select(
        F.col("item").alias("item_id"), "rank", F.col("other").alias("other_item_id"), F.col("shared").alias("users")
    )


def _user_days(spark: SparkSession, base: str) -> DataFrame:
    rows = read(spark, base, "user_actions").where("user_id is not null")
    return rows.select("user_id", utc_day(F.col("ts")).alias("day")).distinct()


def user_retention_job(spark: SparkSession, base: str) -> DataFrame:
    """How many of the users who first came on a day are active again so many days later."""
    first = F.min("day").over(Window.partitionBy("user_id"))
    days = _user_days(spark, base).withColumn("cohort_day", first)
    active = days.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_since")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    # Everyone is active on their first day, so that day counts the cohort.
    cohort = F.max("active_users").over(Window.partitionBy("cohort_day"))
    return active.select("cohort_day", "days_since", cohort.alias("cohort_users"), "active_users")


def active_users_job(spark: SparkSession, base: str) -> DataFrame:
    """Users active on each day, in the week and in the 30 days that end with it."""
    return active_keys(_user_days(spark, base), "user_id", "day", {"daily_users": 1, "weekly_users": 7, "monthly_users": 30})


def user_peak_hour_job(spark: SparkSession, base: str) -> DataFrame:
    """The most actions of each user within any 60 minutes, and when they were first reached."""
    rows = read(spark, base, "user_actions").where("user_id is not null")
    peaks = peak_within(rows, "user_id", "ts", "action_id", PEAK_SPAN)
    return peaks.select("user_id", F.col("records").alias("actions"), F.col("peak").alias("peak_actions"), F.col("peak_time").alias("peak_ts"))
