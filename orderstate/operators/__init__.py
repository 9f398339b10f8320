"""Batch operators: ordered scans, counters, flushes, expiring state, matching.

Each takes and returns DataFrames and adds columns or rows; none collects
rows to the driver.
"""

from orderstate.operators.flush import accumulate, count_window_avg, flush_every, fold_values, ordered_values
from orderstate.operators.histogram import bucket_histogram, category_counts
from orderstate.operators.ordering import chunk_rows, every_nth, resume_offsets, running_count
from orderstate.operators.patterns import match_rules, rule_symbols
from orderstate.operators.scan import (
    LaneSize,
    LastSeen,
    Next,
    Prev,
    Rank,
    RunningSum,
    range_bucket,
    scan,
    stage,
)
from orderstate.operators.snapshot import report_live, snapshot_counts, snapshot_report
from orderstate.operators.state import latest_value, live_at_end, ttl_counts, ttl_lookup

__all__ = [
    "accumulate", "LaneSize", "LastSeen", "Next", "Prev", "Rank", "RunningSum",
    "bucket_histogram", "category_counts", "chunk_rows", "count_window_avg", "every_nth", "flush_every",
    "fold_values", "latest_value", "live_at_end", "match_rules", "ordered_values", "range_bucket",
    "report_live", "resume_offsets", "rule_symbols", "running_count", "scan", "snapshot_counts",
    "snapshot_report", "stage", "ttl_counts", "ttl_lookup",
]
