"""Streaming forms of the jobs: each replays its table as a stream and returns what it emitted.

Every job runs as a restartable Structured Streaming query: the table is
delivered in ordered slices, each processed by a fresh start from the same
checkpoint, and results go to an idempotent per-batch sink. Built-in
streaming aggregation serves the latest values. Ordered jobs run each
micro-batch through the parallel batch operators with small carried state
tables (``orderstate.streaming.carry``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderstate.functions.scalar import (
    COLORS,
    SHAPES,
    canonical_behavior,
    canonical_upper,
    is_behavior,
    rain_grade,
)
from orderstate.operators.keyed_fold import NextMatches, WindowMeans, fold_keys
from orderstate.operators.ordering import resume_offsets
from orderstate.operators.patterns import rule_symbols
from orderstate.plans.common import BUCKET, read, with_bucket
from orderstate.session import ship_package
from orderstate.sources.cleaning import parsed_readings, quarantine_readings
from orderstate.sources.delivery import JsonFolder, deliver
from orderstate.sources.replay import Replay, replay_table
from orderstate.sources.sinks import read_batches, read_chunks, read_last_batch, write_batch
from orderstate.streaming.carry import (
    chunk_batches,
    count_batches,
    count_window_batches,
    flush_batches,
    key_flush_batches,
    keyed_fold_batches,
    lookup_batches,
    match_batches,
    previous_value_batches,
    read_pending_matches,
    running_count_batches,
    shape_match_batches,
    snapshot_batches,
    ttl_count_batches,
)
from orderstate.streaming.jobs import run_job
from orderstate.streaming.live_rules import LiveRuleMatches

STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SLICES = 3


def _prepare(spark: SparkSession) -> None:
    # Keyed state lives in RocksDB (on disk, off heap); it is chosen before a
    # query's first start and then fixed by its checkpoint.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_PROVIDER)
    ship_package(spark)


# --- built-in streaming aggregations ------------------------------------------

def category_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    """Per-behaviour category counts over a stream; redelivered actions are dropped across batches.

    Action ids increase with arrival, so the largest id counted so far marks
    every later copy; the carried state is the count table itself.
    """
    _prepare(spark)
    table = read(spark, base, "user_actions")
    schema = "behavior STRING, category_id INT, actions BIGINT"

    def prepare(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("behavior", canonical_behavior(F.col("behavior")))
        return rows.where(is_behavior(F.col("behavior")) & F.col("category_id").isNotNull())

    columns = "action_id BIGINT, behavior STRING, category_id INT"
    return _released(
        spark, table, "action_id", "category-counts-stream", schema,
        lambda root, output: count_batches(
            spark, root, output, columns, "action_id", [("behavior", "STRING"), ("category_id", "INT")], "actions", prepare
        ),
        lambda stream: stream.select("action_id", "behavior", "category_id"),
        last_only=True,
    )


def rainfall_grade_stream(spark: SparkSession, base: str) -> DataFrame:
    """Rainfall grade histogram per year over a stream; invalid readings are quarantined as they arrive.

    Reading ids increase with the log, so the largest id counted so far
    marks later copies; the carried state is the histogram itself, and each
    batch's rejected readings go to a quarantine folder with their reason.
    """
    _prepare(spark)
    table = read(spark, base, "rainfall_readings")
    schema = "year INT, grade STRING, readings BIGINT"

    def graded(rows: DataFrame) -> DataFrame:
        rows = parsed_readings(rows)
        valid = rows.reading_at.isNotNull() & F.coalesce(rows.mm.between(0, 269), F.lit(False))
        return rows.where(valid).select(
            F.year("reading_at").alias("year"), rain_grade(F.col("mm")).alias("grade"), "reading_id"
        )

    columns = "reading_id BIGINT, reading_time STRING, city STRING, mm INT"
    return _released(
        spark, table, "reading_id", "rainfall-grade-stream", schema,
        lambda root, output: count_batches(
            spark, root, output, columns, "reading_id", [("year", "INT"), ("grade", "STRING")], "readings",
            graded, rejects=lambda rows: quarantine_readings(rows, need_city=False),
        ),
        last_only=True,
    )


def latest_value_stream(spark: SparkSession, base: str) -> DataFrame:
    """Latest value per counter maintained over a stream."""
    _prepare(spark)
    table = read(spark, base, "counter_values")

    def build(stream: DataFrame, replay: Replay):
        latest = stream.groupBy("counter").agg(F.max(F.struct("seq", "value", "emitted_at")).alias("_l"))
        out = latest.select(
            "counter", F.col("_l.seq").alias("last_seq"), F.col("_l.value").alias("value"),
            F.col("_l.emitted_at").alias("emitted_at"),
        )
        return out.writeStream.outputMode("complete").foreachBatch(write_batch(replay.output))

    replay = replay_table(spark, table, "seq", build, "latest-value-stream", SLICES)
    return read_last_batch(spark, replay.output, "counter INT, last_seq BIGINT, value INT, emitted_at TIMESTAMP")


def count_window_avg_stream(spark: SparkSession, base: str) -> DataFrame:
    """Per counter, the truncated mean of each consecutive pair of records, over a stream.

    Each micro-batch averages complete windows with the batch operator; the
    unfinished window of each counter carries to the next batch.
    """
    _prepare(spark)
    table = read(spark, base, "counter_values")
    schema = "counter INT, end_seq BIGINT, avg BIGINT"
    return _released(
        spark, table, "seq", "count-window-stream", schema,
        lambda root, output: count_window_batches(spark, root, output, 2),
        lambda stream: stream.select("seq", "counter", "value"),
    )


def flush_per_key_stream(spark: SparkSession, base: str) -> DataFrame:
    """Per-letter reducing flush every 10th record, over a stream.

    Each micro-batch ranks letters in parallel after their carried counts;
    open per-letter buffers carry to the next batch.
    """
    _prepare(spark)
    table = read(spark, base, "letter_numbers")
    schema = "letter STRING, trigger_seq BIGINT, trigger_pos BIGINT, total BIGINT"
    return _released(
        spark, table, "seq", "flush-per-key-stream", schema,
        lambda root, output: key_flush_batches(spark, root, output, 10),
        lambda stream: stream.select("seq", "letter", "number"),
    )


def letter_flush_stream(spark: SparkSession, base: str) -> DataFrame:
    """Whole-stream reducing flush every 1000 letter records, over a stream.

    Each micro-batch is ranked in parallel after the carried count; open
    per-letter buffers carry to the next batch.
    """
    _prepare(spark)
    table = read(spark, base, "letter_numbers")
    schema = "letter STRING, trigger_seq BIGINT, trigger_pos BIGINT, total BIGINT"

    def build(stream: DataFrame, replay: Replay):
        return stream.writeStream.foreachBatch(flush_batches(spark, f"{replay.root}/carried", replay.output, 1000))

    replay = replay_table(spark, table, "seq", build, "letter-flush-stream", SLICES)
    return read_batches(spark, replay.output, schema)


def running_count_stream(spark: SparkSession, base: str) -> DataFrame:
    """Whole-stream running count seeded from the saved whole-stream offset, across restarts.

    Each micro-batch is ranked in parallel and offset by the count carried
    from the batch before; the first batch starts from the saved counts.
    """
    _prepare(spark)
    offsets = resume_offsets(read(spark, base, "saved_counts")).where(F.col("lane").isNull())
    # At most one row: the whole-stream lane.
    row = offsets.select("offset").first()
    start = int(row["offset"]) if row is not None and row["offset"] is not None else 0
    table = read(spark, base, "letter_numbers")
    schema = "seq BIGINT, letter STRING, running_count BIGINT"

    def build(stream: DataFrame, replay: Replay):
        return stream.writeStream.foreachBatch(running_count_batches(spark, f"{replay.root}/carried", replay.output, start))

    replay = replay_table(spark, table, "seq", build, "running-count-stream", SLICES)
    return read_batches(spark, replay.output, schema)


def chunk_sink_stream(spark: SparkSession, base: str) -> DataFrame:
    """Threshold sink as a stream: full 500-row chunks written once per chunk id; the rest carried."""
    _prepare(spark)
    table = read(spark, base, "letter_numbers")
    schema = "seq BIGINT, letter STRING, number INT, chunk_id BIGINT"

    def build(stream: DataFrame, replay: Replay):
        return stream.writeStream.foreachBatch(chunk_batches(spark, f"{replay.root}/carried", replay.output, 500))

    replay = replay_table(spark, table, "seq", build, "chunk-sink-stream", SLICES)
    return read_chunks(spark, replay.output, schema)


def _released(spark, table, order, name, schema, job_for, prepare=None, last_only=False):
    """Replay ``table`` in ``order`` slices through a carried micro-batch job; return what it wrote.

    ``last_only`` returns only the latest batch, for jobs whose every batch
    writes the full result so far.
    """
    holder = {}

    def build(stream: DataFrame, replay: Replay):
        rows = prepare(stream) if prepare is not None else stream
        if "job" not in holder:
            holder["job"] = job_for(f"{replay.root}/carried", replay.output)
        holder["schema"] = rows.schema
        return rows.writeStream.foreachBatch(holder["job"])

    replay = replay_table(spark, table, order, build, name, SLICES)
    holder["job"].finish(replay.output, holder["schema"])
    if last_only:
        return read_last_batch(spark, replay.output, schema)
    return holder["job"].results(replay.output, schema)


def shape_match_stream(spark: SparkSession, base: str) -> DataFrame:
    """Shape rule matching over a stream keyed by colour; pending items carry over between batches."""
    _prepare(spark)
    table = read(spark, base, "shape_items")
    rules = read(spark, base, "pattern_rules").where(F.col("applies_to") == "shape")
    schema = "rule_id INT, color STRING, first_seq BIGINT, second_seq BIGINT, text STRING"

    def prepare(stream: DataFrame) -> DataFrame:
        shape, color = canonical_upper(F.col("shape")), canonical_upper(F.col("color"))
        return stream.select("item_seq", shape.alias("shape"), color.alias("color")).where(
            F.coalesce(F.col("shape").isin(*SHAPES) & F.col("color").isin(*COLORS), F.lit(False))
        )

    return _released(
        spark, table, "item_seq", "shape-match-stream", schema,
        lambda root, output: shape_match_batches(spark, root, output, lambda: rules), prepare,
    )


def ttl_category_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    """Expiring (behaviour, category) counters over a stream with late rows; each action's count once.

    Released rows are counted with the batch operator after the counters
    carried from earlier micro-batches.
    """
    schema = "action_id BIGINT, behavior STRING, category_id INT, ts BIGINT, count BIGINT"
    out, _, _ = _released_actions(
        spark, base, "ttl-counts-stream", schema,
        lambda root, output: ttl_count_batches(spark, root, output, 604_800),
    )
    return out


def click_stats_stream_restart(spark: SparkSession, base: str) -> DataFrame:
    """The flagship click statistics as a restartable stream, each snapshot row emitted once.

    Every micro-batch runs the batch snapshot operators in parallel over the
    rows the event-time watermark has released, continuing from a small
    carried state (positions, counters, waiting rows); the end of the
    replay releases the rest.
    """
    schema = (
        "behavior STRING, trigger_pos BIGINT, trigger_action_id BIGINT, trigger_ts BIGINT, "
        "category_id INT, count BIGINT"
    )
    out, _, _ = _released_actions(
        spark, base, "click-stats-stream", schema,
        lambda root, output: snapshot_batches(spark, root, output, 604_800, 100),
    )
    return out


def _released_actions(
    spark: SparkSession, base: str, name: str, schema: str, make, keep=None, columns=None, before_slice=None
):
    """Replay user actions through an event-time micro-batch job; return what it wrote and the job.

    ``keep`` filters rows (default: known behaviour and category), over
    ``columns`` (canonical behaviour). ``before_slice(i)`` runs before each
    restart.
    """
    _prepare(spark)
    table = read(spark, base, "user_actions")
    holder = {"slice": 0}
    columns = columns or ["action_id", "behavior", "category_id", "ts"]
    table = table.select(*[c for c in table.columns if c in {"ts", *[c for c in columns if isinstance(c, str)]}])

    def build(stream: DataFrame, replay: Replay):
        if before_slice is not None:
            before_slice(holder["slice"])
        holder["slice"] += 1
        rows = stream.withColumn("behavior", canonical_behavior(F.col("behavior")))
        test = keep if keep is not None else (is_behavior(F.col("behavior")) & F.col("category_id").isNotNull())
        rows = rows.where(test).select(*columns)
        if "job" not in holder:
            holder["job"] = make(f"{replay.root}/carried", replay.output)
        holder["schema"] = rows.schema
        return rows.writeStream.foreachBatch(holder["job"])

    replay = replay_table(spark, table, "action_id", build, name, SLICES)
    if before_slice is not None:
        before_slice(SLICES)
    holder["job"].finish(replay.output, holder["schema"])
    return holder["job"].results(replay.output, schema), holder["job"], replay


def last_buy_lookup_stream(spark: SparkSession, base: str) -> DataFrame:
    """Expiring last-purchase lookup at each page view over a stream of actions."""
    schema = "action_id BIGINT, user_id BIGINT, ts BIGINT, last_item BIGINT"
    keep = F.col("user_id").isNotNull() & F.coalesce(F.col("behavior").isin("pv", "buy"), F.lit(False))
    out, _, _ = _released_actions(
        spark, base, "last-buy-stream", schema,
        lambda root, output: lookup_batches(spark, root, output, 86_400),
        keep=keep, columns=["action_id", "user_id", "item_id", "behavior", "ts"],
    )
    return out


MATCH_SCHEMA = (
    "rule_id INT, user_id BIGINT, first_action_id BIGINT, first_ts BIGINT, "
    "second_action_id BIGINT, second_ts BIGINT"
)


def _behavior_match(spark, base, name, rules_for=None):
    rules = read(spark, base, "pattern_rules").where(F.col("applies_to") == "behavior")
    current = {"rules": rules}

    def before_slice(i: int) -> None:
        current["rules"] = rules_for(i, rules) if rules_for is not None else rules

    keep = F.col("user_id").isNotNull() & is_behavior(F.col("behavior"))
    return _released_actions(
        spark, base, name, MATCH_SCHEMA,
        lambda root, output: match_batches(spark, root, output, lambda: current["rules"]),
        keep=keep, columns=["action_id", "user_id", "behavior", "ts"], before_slice=before_slice,
    )


def _matches_out(out: DataFrame) -> DataFrame:
    return out.select("rule_id", "user_id", "first_action_id", "second_action_id", "first_ts", "second_ts")


def behavior_match_stream(spark: SparkSession, base: str) -> DataFrame:
    """Behaviour-rule matching over a stream of actions with a fixed rule table per run.

    Each micro-batch matches the released rows with the batch operator after
    the pending first-symbol rows carried per (rule, user).
    """
    out, _, _ = _behavior_match(spark, base, "behavior-match-stream")
    return _matches_out(out)


def keyed_rule_process(spark: SparkSession, base: str) -> DataFrame:
    """User code folds each user's actions against all rules, from the last action to the first.

    Going backwards, the state is one action per rule, so it stays small and a
    crawler's actions can be folded in many ranges at once.
    """
    symbol = canonical_behavior(F.col("behavior"))
    actions = read(spark, base, "user_actions").select("action_id", "user_id", "ts", symbol.alias("symbol"))
    actions = actions.where(is_behavior(F.col("symbol")) & F.col("user_id").isNotNull())
    rules = rule_symbols(read(spark, base, "pattern_rules").where("applies_to = 'behavior'"))
    rule = F.struct("rule_id", "active_from", F.col("is_a").alias("is_first"), F.col("is_b").alias("is_second"))
    known = rules.groupBy("symbol").agg(F.collect_list(rule).alias("rules"))
    active = F.filter("rules", lambda r: r.active_from <= F.col("ts"))
    roles = F.transform(active, lambda r: F.struct(r.rule_id, r.is_first, r.is_second))
    seen = actions.join(known, "symbol").select("action_id", "user_id", "ts", roles.alias("rules")).where(F.size("rules") > 0)
    out, _ = fold_keys(
        with_bucket(spark, seen, actions, F.col("ts")), "user_id", ["ts", "action_id"], BUCKET,
        NextMatches(["action_id", "ts"]), MATCH_SCHEMA, descending=True,
    )
    return _matches_out(out)


def behavior_match_rule_update(spark: SparkSession, base: str) -> DataFrame:
    """Behaviour matching that gains rules on a restart; waiting rows survive the restart."""

    def rules_for(i: int, rules: DataFrame) -> DataFrame:
        return rules.where(F.col("rule_id") < 8) if i == 0 else rules

    out, _, _ = _behavior_match(spark, base, "behavior-match-update", rules_for=rules_for)
    return _matches_out(out)


def pending_matches_state(spark: SparkSession, base: str) -> DataFrame:
    """The waiting partial matches, read from the state folder that a finished matching stream has left."""
    _, _, replay = _behavior_match(spark, base, "pending-matches")
    return read_pending_matches(spark, f"{replay.root}/carried")


def expiring_value_stream(spark: SparkSession, base: str) -> DataFrame:
    """Single-key value with a one-second event-time TTL over a stream of counter values, however late they come."""
    _prepare(spark)
    table = read(spark, base, "counter_values")
    return _released(
        spark, table, "seq", "expiring-value-stream", "seq BIGINT, state_counter INT, state_value INT",
        lambda root, output: previous_value_batches(spark, root, output, 1_000_000),
        lambda stream: stream.select("seq", "counter", "value", F.unix_micros("emitted_at").alias("at_us")),
    )


def snapshot_report_stream(spark: SparkSession, base: str) -> DataFrame:
    """The click statistics as text blocks that the stream itself emits, one for each trigger."""
    out, _, _ = _released_actions(
        spark, base, "snapshot-report-stream", "behavior STRING, trigger_pos BIGINT, report STRING",
        lambda root, output: snapshot_batches(spark, root, output, 604_800, 100, text=True),
    )
    return out


def live_rule_match_job(spark: SparkSession, base: str) -> DataFrame:
    """Behaviour matches with rules that are added while the stream runs, without stopping it.

    One query reads both tables as streams. The rules come in parts between
    the actions, so most of them find actions that have been processed.
    """
    _prepare(spark)
    symbol = F.lower(F.trim("behavior"))
    actions = read(spark, base, "user_actions").where(is_behavior(symbol) & F.col("user_id").isNotNull())
    actions = actions.select("action_id", "user_id", symbol.alias("behavior"), "ts")
    starts = F.greatest("active_from", F.ceil(F.unix_micros("created_at") / 1_000_000))
    rules = read(spark, base, "pattern_rules").where("applies_to = 'behavior'")
    rules = rules.select("rule_id", "first_symbol", "second_symbol", starts.alias("active_from"))

    replay = Replay(spark, "live-rules")
    job = LiveRuleMatches(spark, f"{replay.root}/carried", replay.output)
    sources = [(actions, "action_id", replay.source), (rules, "rule_id", f"{replay.root}/rules")]
    slices = [replay.slices(table, order, SLICES) for table, order, _ in sources]
    query = None
    try:
        for part in range(SLICES):
            for (_, _, folder), parts in zip(sources, slices, strict=True):
                if part < len(parts):
                    parts[part].write.mode("append").parquet(folder)
            if query is None:
                both = [spark.readStream.schema(table.schema).parquet(folder) for table, _, folder in sources]
                query = run_job(both[0].unionByName(both[1], allowMissingColumns=True), replay.checkpoint, job)
            query.processAllAvailable()
    finally:
        if query is not None:
            query.stop()
    job.finish()
    return _matches_out(job.results(replay.output, MATCH_SCHEMA))


def keyed_process(spark: SparkSession, base: str) -> DataFrame:
    """User code with state per counter over a stream: the mean of every two records, cut towards zero.

    Any ``KeyedFold`` plugs in the same way.
    """
    _prepare(spark)
    schema = "counter INT, end_seq BIGINT, avg BIGINT"
    return _released(
        spark, read(spark, base, "counter_values"), "seq", "keyed-process", schema,
        lambda root, output: keyed_fold_batches(
            spark, root, output, "seq BIGINT, counter INT, value INT", "counter", "seq", "seq", WindowMeans(2, "value", "seq"), schema
        ),
        lambda stream: stream.select("seq", "counter", "value"),
    )


def latest_value_checkpoint_job(spark: SparkSession, base: str) -> DataFrame:
    """The latest record under one constant key, kept by a job that saves its state at a fixed interval.

    The job is stopped after each part of the records and goes on from its checkpoint.
    """
    _prepare(spark)
    table = read(spark, base, "counter_values")
    replay = Replay(spark, "latest-value")
    for part in replay.slices(table, "seq", SLICES):
        replay.append(part)
        query = run_latest_value(replay.stream(table.schema), replay.checkpoint, write_batch(replay.output))
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    last = read_last_batch(spark, replay.output, "last_seq BIGINT, counter INT, value INT")
    return last.where("last_seq is not null")


def run_latest_value(records: DataFrame, checkpoint: str, sink, interval: str = "1 second") -> StreamingQuery:
    """Start the job that keeps the record with the largest ``seq``; every ``interval`` it saves its state and emits it."""
    latest = records.agg(F.max_by(F.struct("seq", "counter", "value"), "seq").alias("_l"))
    columns = [F.col("_l.seq").alias("last_seq"), F.col("_l.counter").alias("counter"), F.col("_l.value").alias("value")]
    partitions = "spark.sql.shuffle.partitions"
    spark, before = records.sparkSession, records.sparkSession.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(partitions, "1")  # one key has one state; tasks combine their records before it
    try:
        return run_job(latest.select(*columns), checkpoint, sink, output_mode="complete", processing_time=interval)
    finally:
        spark.conf.set(partitions, before)


def custom_sink_delivery(spark: SparkSession, base: str) -> DataFrame:
    """Hand released 500-row chunks to user delivery code, batch by batch, each batch once or not at all.

    Returns the delivered rows as the target's readers see them.
    """
    _prepare(spark)
    table = read(spark, base, "letter_numbers")
    schema = "seq BIGINT, letter STRING, number INT, chunk_id BIGINT"
    targets = []

    def build(stream: DataFrame, replay: Replay):
        root = replay.output if "://" in replay.output or replay.output.startswith("file:") else f"file://{replay.output}"
        targets.append(JsonFolder(root))
        return stream.writeStream.foreachBatch(
            chunk_batches(
                spark, f"{replay.root}/carried", replay.output, 500,
                release=lambda rows, batch_id: deliver(rows, targets[-1], batch_id),
            )
        )

    replay_table(spark, table, "seq", build, "custom-sink", SLICES)
    return targets[-1].read(spark, schema)


def click_stats_wallclock_ttl(spark: SparkSession, base: str) -> DataFrame:
    """The click statistics as a live stream whose counters expire by the wall clock.

    Rows count in arrival order per behaviour; a counter's age is measured
    in processing time (the micro-batch clock), so expiry follows how long
    the job has actually been idle on a category, as a live deployment
    runs it. Every 100th arrival of a behaviour reports its live counters.
    Each micro-batch runs the parallel snapshot operators from carried
    positions and counters.
    """
    schema = (
        "behavior STRING, trigger_pos BIGINT, trigger_action_id BIGINT, trigger_ts BIGINT, "
        "category_id INT, count BIGINT"
    )
    arrived = F.unix_seconds(F.current_timestamp())
    out, _, _ = _released_actions(
        spark, base, "click-stats-wallclock", schema,
        lambda root, output: snapshot_batches(spark, root, output, 604_800, 100, lateness=0, release_by="action_id"),
        columns=["action_id", "behavior", "category_id", arrived.alias("ts")],
    )
    return out.withColumnRenamed("trigger_ts", "trigger_arrived_at")
