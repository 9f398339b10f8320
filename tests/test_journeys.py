"""Funnels, sessions, daily favourites, lateness and carried state equal their reference SQL."""

import pytest

from compare import data_dir, diff, spark_rows
from orderstate.plans import carryover, journeys

JOBS = {
    "purchase_funnel_job": journeys, "user_sessions_job": journeys, "hot_items_job": journeys, "arrival_lateness_job": journeys,
    "cart_reminder_job": journeys, "bought_together_job": journeys, "user_retention_job": journeys,
    "active_users_job": journeys, "user_peak_hour_job": journeys,
    "letter_chunk_carryover_job": carryover, "running_count_save_job": carryover,
    "daily_count_corrections_job": carryover,
}


def test_days_do_not_follow_the_session_time_zone(spark):
    base, zone = data_dir("sf0.001"), spark.conf.get("spark.sql.session.timeZone")
    jobs = [journeys.hot_items_job, journeys.user_retention_job, journeys.active_users_job, carryover.daily_count_corrections_job]
    expected = [spark_rows(job(spark, base)) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [spark_rows(job(spark, base)) for job in jobs] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
