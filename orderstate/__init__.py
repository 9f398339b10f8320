"""Ordered, stateful analytics on event tables and streams, built on Spark.

The library turns per-key, arrival-ordered state machines (running counts,
count-triggered flushes, expiring counters, periodic snapshots, "A then B"
rule matching, fixed-size output batches) into DataFrame plans that stay
parallel even when one key or one lane holds a large share of the rows.
"""

from orderstate.session import state_root, work_dir

__all__ = ["state_root", "work_dir"]
