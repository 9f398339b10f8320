"""Reference SQL for the named jobs, written for DuckDB over the same tables.

Each ``sql/<job>.sql`` states what the job returns with plain window
functions and brute-force joins, as an independent check of the Spark plans.
Tables are expected as views under their own names.
"""

from __future__ import annotations

from importlib import resources


# Streaming jobs whose emitted rows (or final state) equal a batch job's
# result, so that batch job's SQL states them too.
SAME_RESULT = {
    "category_counts_stream": "category_counts",
    "rainfall_grade_stream": "rainfall_grade_job",
    "latest_value_stream": "latest_value_per_counter",
    "count_window_avg_stream": "counter_window_avg_job",
    "flush_per_key_stream": "flush_sum_per_key",
    "letter_flush_stream": "letter_reduce_flush_job",
    "running_count_stream": "letter_running_count_job",
    "shape_match_stream": "shape_rule_match_job",
    "ttl_category_counts_stream": "ttl_category_counts",
    "click_stats_stream_restart": "click_stats_job",
    "snapshot_report_stream": "click_stats_report_job",
    "last_buy_lookup_stream": "last_buy_lookup",
    "behavior_match_stream": "behavior_rule_match_job",
    "behavior_match_rule_update": "behavior_rule_match_job",
    "pending_matches_state": "behavior_pending_matches",
    "expiring_value_stream": "expiring_value_job",
    "keyed_process": "counter_window_avg_job",
    "keyed_rule_process": "behavior_rule_match_job",
    "custom_sink_delivery": "chunk_sink_stream",
}


def reference_sql() -> dict[str, str]:
    folder = resources.files("orderstate.plans").joinpath("sql")
    sql = {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
    sql.update({name: sql[same] for name, same in SAME_RESULT.items()})
    return sql
