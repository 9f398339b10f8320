"""Running a stateful stream as a restartable job.

A job is a streaming DataFrame, a sink and a checkpoint folder. Restarting
with the same checkpoint resumes from the committed source offsets and
operator state, so a stopped job continues without loss or repeats as long
as its source can be replayed and its sink is idempotent (see
``orderstate.sources.sinks``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def run_job(
    df: DataFrame,
    checkpoint: str,
    sink: str | Callable[[DataFrame, int], None] = "console",
    output_mode: str = "append",
    processing_time: str | None = None,
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``df`` with a checkpoint and return the running query.

    ``sink`` is a sink format name (``"console"`` prints each batch, like a
    print sink) or a ``foreachBatch`` function. ``processing_time`` sets a
    periodic trigger (for example ``"30 seconds"``); ``available_now`` drains
    what is available and stops.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.foreachBatch(sink) if callable(sink) else writer.format(sink)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
