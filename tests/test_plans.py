"""Batch plans stay in the JVM and read only the columns they need."""

import contextlib
import io

import pytest

from compare import data_dir
from orderstate.plans import actions, counters, letters, shapes


def _formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        actions.click_stats_job, actions.behavior_running_count, actions.last_buy_lookup_renew,
        actions.behavior_rule_match_job, letters.letter_reduce_flush_job, letters.chunks_per_letter,
        counters.counter_window_avg_job, shapes.shape_rule_match_job,
    ],
)
def test_no_python_and_pruned_scans(spark, job):
    plan = _formatted(job(spark, data_dir("sf0.001")))
    assert "Python" not in plan
    for line in plan.splitlines():
        if "ReadSchema" in line and "struct<action_id" in line:
            assert "client" not in line
