"""Production runners: read the tables, publish results, quarantines and saved state.

The named job functions return DataFrames; these runners are how a data team
schedules them. Each publishes its tables together as one version under
``out`` (a folder shared by the cluster), so readers see all of a run's tables
or none, and returns their paths. A rerun after a failure publishes a version
of its own; nothing is overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstate.functions.scalar import canonical_behavior, is_behavior
from orderstate.plans import actions, carryover, rainfall, shapes
from orderstate.plans.common import read
from orderstate.sources.cleaning import first_failure, quarantine_readings
from orderstate.sources.versions import VersionedTables


def _publish(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> dict[str, str]:
    versions = VersionedTables(spark, root)
    versions.publish(tables)
    return {name: versions.path(name) for name in tables}


def run_action_cleaning(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Clean user actions and their quarantine (first failing check per action)."""
    return _publish(spark, f"{out}/action_cleaning", {
        "user_actions_clean": actions.user_actions_clean(spark, base),
        "user_actions_quarantine": actions.user_actions_quarantine(spark, base),
    })


def click_stats_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Actions the click statistics do not use, with the first failing check."""
    rows = read(spark, base, "user_actions").dropDuplicates(["action_id"])
    reason = first_failure(
        [
            ("bad_behavior", is_behavior(canonical_behavior(F.col("behavior")))),
            ("null_category", F.col("category_id").isNotNull()),
        ]
    )
    return rows.select("action_id", "behavior", reason.alias("reason")).where(F.col("reason").isNotNull())


def run_click_stats(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Flagship: snapshot rows, their text report and the quarantined actions."""
    return _publish(spark, f"{out}/click_stats", {
        "click_stats": actions.click_stats_job(spark, base),
        "click_stats_report": actions.click_stats_report_job(spark, base),
        "click_stats_quarantine": click_stats_rejects(spark, base),
    })


def run_rainfall_grades(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Rainfall grade histogram per year, with the rejected readings and their reasons."""
    return _publish(spark, f"{out}/rainfall_grades", {
        "rainfall_grades": rainfall.rainfall_grade_job(spark, base),
        "rainfall_quarantine": quarantine_readings(read(spark, base, "rainfall_readings"), need_city=False),
    })


def run_rule_matches(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Shape and behaviour rule matches, and the partial matches still waiting."""
    return _publish(spark, f"{out}/rule_matches", {
        "shape_matches": shapes.shape_rule_match_job(spark, base),
        "shape_pending": shapes.shape_pending_matches(spark, base),
        "behavior_matches": actions.behavior_rule_match_job(spark, base),
        "behavior_pending": actions.behavior_pending_matches(spark, base),
    })


def run_letter_running_count(spark: SparkSession, base: str, out: str) -> VersionedTables:
    """Count the records that are new since the run before, going on from the counts it saved.

    Table ``running_count`` has the new records' positions, ``counts`` the
    count of the whole stream and of every letter for the next run.
    """
    tables = VersionedTables(spark, f"{out}/letter_running_count")
    carryover.count_records(tables, read(spark, base, "letter_numbers"), read(spark, base, "saved_counts"))
    return tables


def run_letter_chunk_sink(spark: SparkSession, base: str, out: str) -> VersionedTables:
    """Release the chunks of 500 records that are complete by now; the rest is held for the next run."""
    tables = VersionedTables(spark, f"{out}/letter_chunks")
    carryover.deliver_chunks(tables, read(spark, base, "letter_numbers"))
    return tables


def run_daily_counts(spark: SparkSession, base: str, out: str) -> VersionedTables:
    """Publish the category counts of the days that have closed, and correct earlier ones for late actions."""
    tables = VersionedTables(spark, f"{out}/daily_counts")
    carryover.count_days(tables, read(spark, base, "user_actions"))
    return tables
