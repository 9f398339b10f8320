"""Whole-stream lanes in streaming: each micro-batch is a parallel batch job plus a small carried state.

A counter shared by the whole stream (running count, every-Nth trigger,
fixed-size chunks) would make a keyed state machine run on one key, in one
task. Here every micro-batch is ranked with the parallel ordered scan, and
only what the next batch needs is carried: the count so far, the last
position seen, open flush buffers (one row per key) or the rows of an
unfinished chunk (fewer than the chunk size). The carried state is a small
table written per batch id next to the query checkpoint; a retried batch
reads the state of the batch before it and overwrites its own outputs, so a
replayed batch gives the same result once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orderstate.operators.keyed_fold import KeyedFold, fold_keys
from orderstate.operators.scan import range_bucket, stage
from orderstate.sources.sinks import batch_folder

BUCKET = "_bucket"


class CarriedState:
    """Per-batch state tables under ``root`` (one folder per batch id)."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root = spark, root
        self.schema = StructType.fromDDL(schema)

    def last_before(self, batch_id: int) -> int | None:
        """Id of the latest batch before ``batch_id`` that saved this state, or None."""
        return self.read_all().where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]

    def read(self, batch_id: int | None) -> DataFrame:
        if batch_id is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(batch_folder(self.root, batch_id))

    def read_all(self) -> DataFrame:
        """The tables of all batches, with their ``batch_id``."""
        schema = StructType([*self.schema.fields, StructField("batch_id", LongType())])
        try:
            return self.spark.read.schema(schema).parquet(self.root)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def save(self, state: DataFrame, batch_id: int, *parts: str) -> None:
        """Write the table of a batch, in folders by ``parts`` if given."""
        state.select(*self.schema.names).write.mode("overwrite").partitionBy(*parts).parquet(batch_folder(self.root, batch_id))


def bucketed(spark: SparkSession, batch: DataFrame, order: str, within: str | None = None) -> DataFrame:
    return batch.withColumn(BUCKET, range_bucket(spark, batch, F.col(order), within=F.col(within) if within else None))


def scalar_state(state: DataFrame | None, defaults: dict) -> dict:
    """The single row of a scalar state table as a dict (``defaults`` at the start)."""
    if state is None:
        return dict(defaults)
    row = state.first()
    return dict(defaults) if row is None else {k: (row[k] if row[k] is not None else v) for k, v in defaults.items()}


PROGRESS = "count BIGINT, last_seq BIGINT"


def _progress(spark: SparkSession, root: str) -> CarriedState:
    # One row per batch: rows counted so far and the last position seen.
    # Rows at or before the last position are copies redelivered later.
    return CarriedState(spark, f"{root}/progress", PROGRESS)


def _start(progress: CarriedState, batch_id: int, count: int) -> tuple[int | None, dict]:
    prev_id = progress.last_before(batch_id)
    state = scalar_state(progress.read(prev_id) if prev_id is not None else None, {"count": count, "last_seq": None})
    return prev_id, state


def _new_rows(batch: DataFrame, state: dict) -> DataFrame:
    if state["last_seq"] is None:
        return batch
    return batch.where(F.col("seq") > F.lit(state["last_seq"]))


def running_count_batches(spark: SparkSession, root: str, output: str, start: int = 0):
    """``foreachBatch`` function: whole-stream running count from ``start``, ordered by ``seq``."""
    from orderstate.operators.ordering import running_count

    progress = _progress(spark, root)

    def process(batch: DataFrame, batch_id: int) -> None:
        _, state = _start(progress, batch_id, start)
        rows = bucketed(spark, _new_rows(batch.select("seq", "letter"), state), "seq")
        ranked = running_count(rows, ["seq"], BUCKET, dedup_key="seq")
        out = ranked.select("seq", "letter", (F.col("running_count") + F.lit(state["count"])).alias("running_count"))
        out.write.mode("overwrite").parquet(batch_folder(output, batch_id))
        written = spark.read.parquet(batch_folder(output, batch_id))
        totals = written.agg(F.max("running_count").alias("count"), F.max("seq").alias("last_seq"))
        progress.save(
            totals.select(
                F.coalesce("count", F.lit(state["count"])).cast("long").alias("count"),
                F.coalesce("last_seq", F.lit(state["last_seq"]).cast("long")).alias("last_seq"),
            ),
            batch_id,
        )

    return process


def chunk_batches(spark: SparkSession, root: str, output: str, size: int = 500, release=None):
    """``foreachBatch`` function: release whole-stream chunks of ``size`` rows by ``seq``.

    Complete chunks are written once per chunk id (a retry starts from the
    same chunk and replaces what it wrote), or handed to ``release(rows, batch_id)`` when given; the rows
    of the unfinished chunk are carried to the next batch and never released.
    """
    from orderstate.operators.ordering import chunk_rows
    from orderstate.sources.sinks import write_chunks

    progress = _progress(spark, root)
    held = CarriedState(spark, f"{root}/held", "seq BIGINT, letter STRING, number INT")

    def process(batch: DataFrame, batch_id: int) -> None:
        prev_id, state = _start(progress, batch_id, 0)
        rows = held.read(prev_id).unionByName(_new_rows(batch.select("seq", "letter", "number"), state))
        rows = bucketed(spark, rows, "seq")
        ranked = stage(chunk_rows(rows, ["seq"], BUCKET, size=size, dedup_key="seq"), spark, f"chunk-batch-{batch_id}")
        chunks_done = int(state["count"])
        out = ranked.where("complete").select(
            "seq", "letter", "number", (F.col("chunk_id") + F.lit(chunks_done)).alias("chunk_id")
        )
        if release is None:
            write_chunks(out, output, chunks_done)
        else:
            release(out, batch_id)
        held.save(ranked.where(~F.col("complete")), batch_id)
        totals = ranked.agg(
            F.max(F.when(F.col("complete"), F.col("chunk_id") + 1)).alias("full"), F.max("seq").alias("last_seq")
        ).first()
        full = int(totals["full"] or 0)
        last_seq = totals["last_seq"] if totals["last_seq"] is not None else state["last_seq"]
        progress.save(
            spark.createDataFrame([(chunks_done + full, last_seq)], PROGRESS), batch_id
        )

    return process


def flush_batches(spark: SparkSession, root: str, output: str, n: int = 1000):
    """``foreachBatch`` function: whole-stream reducing flush every ``n`` records, keyed by letter.

    Each batch ranks its new rows after the count carried so far, finds its
    triggers and every letter's segments with the parallel scan, and adds
    the open buffer carried for each letter (one row per letter) to that
    letter's first segment. What follows a letter's last trigger is carried on.
    """
    from orderstate.operators.scan import Rank, RunningSum, scan

    progress = _progress(spark, root)
    open_ = CarriedState(spark, f"{root}/open", "letter STRING, total BIGINT, nonnull BIGINT")

    def process(batch: DataFrame, batch_id: int) -> None:
        prev_id, state = _start(progress, batch_id, 0)
        rows = bucketed(spark, _new_rows(batch.select("seq", "letter", "number"), state), "seq")
        ranked = scan(rows, [], ["seq"], BUCKET, [Rank("rank")], dedup_key="seq")
        ranked = ranked.withColumn("pos", F.col("rank") + F.lit(int(state["count"]))).withColumn(
            "trig", (F.col("pos") % n) == 0
        )
        ranked = scan(ranked, ["letter"], ["pos"], BUCKET, [RunningSum("seg", F.col("trig").cast("int"), inclusive=False)])
        ranked = stage(ranked, spark, f"flush-batch-{batch_id}")
        body = ~F.col("trig")
        groups = ranked.groupBy("letter", "seg").agg(
            F.max(F.when(F.col("trig"), F.col("seq"))).alias("trigger_seq"),
            F.max(F.when(F.col("trig"), F.col("pos"))).alias("trigger_pos"),
            F.sum(F.when(body, F.col("number"))).cast("long").alias("total"),
            F.count(F.when(body, F.col("number"))).alias("nonnull"),
        )
        carried = open_.read(prev_id).select(
            F.col("letter").alias("c_letter"), F.col("total").alias("c_total"), F.col("nonnull").alias("c_nonnull")
        )
        first = F.col("seg") == 0
        with_carry = groups.join(carried, groups["letter"].eqNullSafe(carried["c_letter"]) & first, "left").select(
            "letter", "seg", "trigger_seq", "trigger_pos",
            (F.coalesce("total", F.lit(0)) + F.coalesce("c_total", F.lit(0))).alias("total"),
            (F.col("nonnull") + F.coalesce("c_nonnull", F.lit(0))).alias("nonnull"),
        )
        fired = with_carry.where(F.col("trigger_pos").isNotNull())
        fired.select(
            "letter", "trigger_seq", "trigger_pos", F.when(F.col("nonnull") > 0, F.col("total")).alias("total")
        ).write.mode("overwrite").parquet(batch_folder(output, batch_id))
        # Open buffers: each letter's segment without a trigger in this batch,
        # plus carried buffers of letters absent from the batch.
        tails = with_carry.where(F.col("trigger_pos").isNull()).select("letter", "total", "nonnull")
        seen = groups.select(F.col("letter").alias("s_letter")).distinct()
        untouched = carried.join(seen, carried["c_letter"].eqNullSafe(seen["s_letter"]), "left_anti").select(
            F.col("c_letter").alias("letter"), F.col("c_total").alias("total"), F.col("c_nonnull").alias("nonnull")
        )
        open_.save(tails.unionByName(untouched), batch_id)
        totals = ranked.agg(F.max("pos").alias("count"), F.max("seq").alias("last_seq")).first()
        count = totals["count"] if totals["count"] is not None else state["count"]
        last_seq = totals["last_seq"] if totals["last_seq"] is not None else state["last_seq"]
        progress.save(spark.createDataFrame([(int(count), last_seq)], PROGRESS), batch_id)

    return process


#: Folders that each batch's log is split into by lane; a late row opens those of its lane only.
LOG_PARTS = 16


class EventTimeBatches:
    """Release rows in event-time order across micro-batches, then fold them with batch operators.

    Carried per batch id: the clock (largest event time seen and the last
    processed position ``(time, record key)``) and the rows still waiting
    for the watermark (largest time minus ``lateness``). Each batch hands
    the released rows, already processed ones removed, to
    ``fold(ready, before, batch_id)``, which drops copies among them. ``before(table)``
    gives a carried table as it was before these rows; the fold writes its output and saves its
    tables under the batch id. ``final=True`` releases every waiting row (the
    end of a bounded replay).

    The allowance only delays output. ``lane`` names the columns that rows must
    share to influence each other. If a row arrives whose lane has been
    processed beyond it, that lane alone is taken back to its state before the
    row and its later rows, kept in a log, are folded again. What the lane had
    emitted since is void; ``results`` leaves it out. With ``from_start`` a lane
    goes back to its beginning, for folds whose saved states miss what has
    become known since.
    """

    def __init__(
        self, spark: SparkSession, root: str, columns: str, time: str, key: str, lateness: int, fold,
        lane: Sequence[str] = (), from_start: bool = False,
    ):
        self.spark, self.time, self.key, self.lateness, self.fold, self.lane = spark, time, key, lateness, fold, list(lane)
        schema = StructType.fromDDL(columns)
        self.columns, self.from_start = schema.names, from_start
        lanes = "".join(f"{c} {schema[c].dataType.simpleString()}, " for c in self.lane)
        self.clock = CarriedState(spark, f"{root}/clock", "max_t BIGINT, done_t BIGINT, done_key BIGINT")
        self.waiting = CarriedState(spark, f"{root}/waiting", columns)
        self.log = CarriedState(spark, f"{root}/log", f"{columns}, _part INT")
        # Lanes taken back in a batch, and the batch whose state they went back to.
        self.returns = CarriedState(spark, f"{root}/returns", f"{lanes}after_batch BIGINT")

    def _lane(self) -> Column:
        return F.struct(*self.lane) if self.lane else F.lit(0)

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(*self.lane), F.lit(LOG_PARTS)).cast("int") if self.lane else F.lit(0)

    def _returned(self, before: int) -> DataFrame:
        """Lanes taken back before batch ``before``: what they emitted between the two batches is void."""
        rows = self.returns.read_all().where(F.col("batch_id") < before)
        return rows.select(self._lane().alias("_lane"), "after_batch", F.col("batch_id").alias("at_batch"))

    def _late(self, rows: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame | None, DataFrame | None] | None:
        """Of ``rows`` behind the clock: those not processed yet, what their lanes fold again, and from which batch's state."""
        t, k = self.time, self.key
        parts = [r[0] for r in rows.select(self._part()).distinct().collect()]  # at most LOG_PARTS
        if not parts:
            return None
        log = self.log.read_all().where(F.col("_part").isin(parts) & (F.col("batch_id") < batch_id))
        missed = stage(rows.join(log.select(k), k, "left_anti").select(*self.columns), self.spark, f"late-{batch_id}")
        if missed.isEmpty():
            return None
        first = missed.groupBy(self._lane().alias("_lane")).agg(F.min(t).alias("_first"))
        reached = log.groupBy(self._lane().alias("_lane"), "batch_id").agg(F.max(t).alias("_last"))
        # Lanes that no batch has taken as far as the late rows just go on.
        after = first.join(reached, "_lane").where("_last >= _first").groupBy("_lane").agg((F.min("batch_id") - 1).alias("_after"))
        # A state from before an earlier return lacks the late rows folded in then.
        stale = (F.col("after_batch") < F.col("_after")) & (F.col("_after") < F.col("at_batch"))
        after = after.join(self._returned(batch_id), "_lane", "left").groupBy("_lane").agg(
            F.least(F.min("_after"), F.min(F.when(stale, F.col("after_batch")))).alias("after_batch")
        )
        if self.from_start:
            after = after.withColumn("after_batch", F.lit(-1).cast("long"))
        after = stage(after, self.spark, f"after-{batch_id}")
        if after.isEmpty():
            return missed, None, None
        again = log.withColumn("_lane", self._lane()).join(after, "_lane").where(F.col("batch_id") > F.col("after_batch")).select(*self.columns)
        return missed, again, after

    def _before(self, prev: int | None, after: DataFrame | None):
        """A function that reads a carried table as of ``prev``, but lanes taken back as of their own batch."""
        if after is None:
            return lambda table: table.read(prev)
        batches = [r[0] for r in after.select("after_batch").distinct().collect()]  # at most one per batch

        def read(table: CarriedState) -> DataFrame:
            kept = table.read(prev).withColumn("_lane", self._lane()).join(after, "_lane", "left_anti").drop("_lane")
            old = table.read_all().where(F.col("batch_id").isin(batches)).withColumn("_lane", self._lane()).join(after, "_lane")
            return kept.unionByName(old.where(F.col("batch_id") == F.col("after_batch")).select(*kept.columns))

        return read

    def __call__(self, batch: DataFrame, batch_id: int, final: bool = False) -> None:
        spark, t, k = self.spark, self.time, self.key
        prev = self.clock.last_before(batch_id)
        clk = scalar_state(self.clock.read(prev) if prev is not None else None, {"max_t": None, "done_t": None, "done_key": None})
        new = batch.select(*self.columns)
        rows = self.waiting.read(prev).unionByName(new)
        late = None
        if clk["done_t"] is not None:
            # Rows at or before the last processed position are copies, or late.
            fresh = (F.col(t) > F.lit(clk["done_t"])) | ((F.col(t) == F.lit(clk["done_t"])) & (F.col(k) > F.lit(clk["done_key"])))
            late = self._late(rows.where(~fresh), batch_id)
            rows = rows.where(fresh)
        seen = [v for v in (clk["max_t"], new.agg(F.max(t)).first()[0]) if v is not None]
        max_t = max(seen) if seen else None
        if final:
            ready, later = rows, rows.where(F.lit(False))
        elif max_t is None:
            ready, later = rows.where(F.lit(False)), rows
        else:
            mark = F.lit(max_t - self.lateness)
            ready, later = rows.where(F.col(t) <= mark), rows.where(F.col(t) > mark)
        self.waiting.save(later, batch_id)
        missed, again, after = late or (None, None, None)
        ready = ready if missed is None else ready.unionByName(missed)
        # The log of the batch is also what it folds, so the rows are written once.
        self.log.save(ready.withColumn("_part", self._part()), batch_id, "_part")
        ready = self.log.read(batch_id).select(*self.columns)
        self.fold(ready if again is None else ready.unionByName(again), self._before(prev, after), batch_id)
        if after is not None:
            self.returns.save(after.select(*[F.col(f"_lane.{c}").alias(c) for c in self.lane], "after_batch"), batch_id)
        done = [(clk["done_t"], clk["done_key"])] if clk["done_t"] is not None else []
        newest = ready.agg(F.max(F.struct(t, k)).alias("d")).first()["d"]
        done_t, done_key = max([*done, tuple(newest)]) if newest is not None else (clk["done_t"], clk["done_key"])
        self.clock.save(
            spark.createDataFrame([(max_t, done_t, done_key)], "max_t BIGINT, done_t BIGINT, done_key BIGINT"), batch_id
        )

    def results(self, output: str, schema: str) -> DataFrame:
        """What the batches have emitted under ``output``, without what late rows have made void."""
        rows = CarriedState(self.spark, output, schema).read_all()
        void = self._returned(2**62)
        if not void.isEmpty():
            rows = rows.withColumn("_lane", self._lane())
            since = (F.col("after_batch") < F.col("batch_id")) & (F.col("batch_id") < F.col("at_batch"))
            rows = rows.join(void, (rows["_lane"] == void["_lane"]) & since, "left_anti")
        return rows.select(*StructType.fromDDL(schema).names)

    def finish(self, output: str, schema: StructType) -> None:
        """Release every waiting row as one more batch after the last one written."""
        last = self.clock.last_before(2**62)
        self(self.spark.createDataFrame([], schema), (last if last is not None else -1) + 1, final=True)


ACTION_COLUMNS = "action_id BIGINT, behavior STRING, category_id INT, ts BIGINT"


def snapshot_batches(
    spark: SparkSession, root: str, output: str, ttl: int, n: int = 100, lateness: int = 259_200,
    release_by: str = "ts", text: bool = False,
) -> EventTimeBatches:
    """Per-behaviour click snapshots over a stream with late rows, one micro-batch at a time.

    Released rows are ranked in their behaviour lane after the carried
    position, counted after the carried per-category counters (each enters
    as one row weighing its count) and reported at every ``n``-th row, all
    with the parallel batch operators. Carried besides the clock: one
    position per behaviour and one counter per (behaviour, category).
    ``release_by="action_id"`` with no lateness releases rows in arrival
    order instead (for counters aged by the processing clock in ``ts``).
    With ``text`` each trigger is written as one text block.
    """
    from orderstate.operators.scan import Rank, scan
    from orderstate.functions.scalar import millis_text
    from orderstate.operators.snapshot import report_live, snapshot_report

    order = ["ts", "action_id"]
    lanes = CarriedState(spark, f"{root}/lanes", "behavior STRING, pos BIGINT")
    counters = CarriedState(
        spark, f"{root}/counters", "behavior STRING, category_id INT, count BIGINT, ts BIGINT, action_id BIGINT"
    )
    columns = ["action_id", "behavior", "category_id", "ts"]

    def fold(ready: DataFrame, before, batch_id: int) -> None:
        # Rows that are aged by the processing clock share its time with their whole batch.
        ready = bucketed(spark, ready, release_by, within=None if release_by == "ts" else "ts")
        start = before(lanes).withColumnRenamed("pos", "_start")
        ranked = scan(ready, ["behavior"], order, BUCKET, [Rank("_rank")], dedup_key="action_id")
        ranked = (
            ranked.join(start, "behavior", "left")
            .withColumn("_pos", F.col("_rank") + F.coalesce(F.col("_start"), F.lit(0)))
            .withColumn("_trig", (F.col("_pos") % n) == 0)
            .withColumn("_epoch", F.floor((F.col("_pos") - 1) / n).cast("long"))
        )
        ranked = stage(ranked.drop("_rank", "_start"), spark, f"snapshot-ranked-{batch_id}")

        counted = _continue_counters(spark, ranked, before(counters), start, n, ttl, order).where("_ends")
        counted = stage(counted, spark, f"snapshot-counted-{batch_id}")
        triggers = ranked.where("_trig").select(
            "behavior", "_epoch", F.col("_pos").alias("trigger_pos"), F.col("ts").alias("_trigger_time"),
            *[F.col(c).alias(f"trigger_{c}") for c in order],
        )
        report = report_live(counted, triggers, "behavior", "category_id", order, BUCKET, "ts", ttl)
        if text:
            report = snapshot_report(report, "behavior", "category_id", millis_text)
        else:
            report = report.select("behavior", "trigger_pos", "trigger_action_id", "trigger_ts", "category_id", "count")
        report.write.mode("overwrite").parquet(batch_folder(output, batch_id))
        counters.save(_last_counters(counted, order), batch_id)
        moved = ranked.groupBy("behavior").agg(F.max("_pos").alias("pos"))
        kept = before(lanes).join(moved.select("behavior"), "behavior", "left_anti")
        lanes.save(moved.unionByName(kept), batch_id)

    return EventTimeBatches(spark, root, ACTION_COLUMNS, release_by, "action_id", lateness, fold, ["behavior"])


def _continue_counters(spark, rows, carried, start, n, ttl, order, dedup_key=None):
    """Expiring (behaviour, category) counts of ``rows`` continuing from ``carried`` counters.

    A carried counter joins its pair's lane as one row (its last position,
    weighing its count) in the lowest range, before every new row. ``_ends``
    marks the rows among which the last one of every pair and epoch is.
    """
    from orderstate.operators.state import ttl_counts

    columns = ["action_id", "behavior", "category_id", "ts"]
    epoch = []
    if start is not None and "_epoch" in rows.columns:
        carried = carried.join(start, "behavior", "left")
        epoch = [F.floor((F.coalesce(F.col("_start"), F.lit(0)) - 1) / n).cast("long").alias("_epoch")]
    low = rows.agg(F.min(BUCKET)).first()[0]
    seeds = carried.select(
        *columns, F.col("count").alias("_weight"), *epoch, F.lit(low if low is not None else 0).cast("long").alias(BUCKET)
    )
    extra = ["_epoch"] if epoch else []
    new = rows.select(*columns, F.lit(1).cast("long").alias("_weight"), *extra, BUCKET)
    both = new.unionByName(seeds.select(*columns, "_weight", *extra, BUCKET))
    return ttl_counts(
        both, ["behavior", "category_id"], order, BUCKET, "ts", ttl, name="_count", weight="_weight", dedup_key=dedup_key,
        ends=extra,
    )


def _last_counters(counted: DataFrame, order: list[str]) -> DataFrame:
    last = F.max_by(F.struct(F.col("_count").alias("count"), "ts", "action_id"), F.struct(*order))
    return counted.where("_ends").groupBy("behavior", "category_id").agg(last.alias("_l")).select(
        "behavior", "category_id", F.col("_l.count").alias("count"), F.col("_l.ts").alias("ts"),
        F.col("_l.action_id").alias("action_id"),
    )


def ttl_count_batches(spark: SparkSession, root: str, output: str, ttl: int, lateness: int = 259_200) -> EventTimeBatches:
    """Expiring (behaviour, category) counters over a stream with late rows; each action's count once."""
    order = ["ts", "action_id"]
    counters = CarriedState(
        spark, f"{root}/counters", "behavior STRING, category_id INT, count BIGINT, ts BIGINT, action_id BIGINT"
    )

    def fold(ready: DataFrame, before, batch_id: int) -> None:
        ready = bucketed(spark, ready, "ts")
        # Carried counters have other action ids than the released rows, so
        # the counting pass can drop copies of released rows itself.
        counted = _continue_counters(
            spark, ready, before(counters), None, 1, ttl, order, dedup_key="action_id"
        )
        counted = stage(counted, spark, f"ttl-counted-{batch_id}")
        carried_ids = before(counters).select(F.col("action_id").alias("_seed_id"))
        counted.join(carried_ids, counted["action_id"] == carried_ids["_seed_id"], "left_anti").select(
            "action_id", "behavior", "category_id", "ts", F.col("_count").alias("count")
        ).write.mode("overwrite").parquet(batch_folder(output, batch_id))
        counters.save(_last_counters(counted, order), batch_id)

    return EventTimeBatches(spark, root, ACTION_COLUMNS, "ts", "action_id", lateness, fold, ["behavior", "category_id"])


def lookup_batches(spark: SparkSession, root: str, output: str, ttl: int, lateness: int = 259_200) -> EventTimeBatches:
    """Expiring last-purchase lookup at each page view over a stream with late rows.

    Released ``buy`` rows write their item and ``pv`` rows read it; the
    latest write of each user is carried to the next micro-batch and enters
    as a write before the released rows.
    """
    from orderstate.operators.state import ttl_lookup

    order = ["ts", "action_id"]
    writes = CarriedState(spark, f"{root}/writes", "user_id BIGINT, action_id BIGINT, item_id BIGINT, ts BIGINT")

    def fold(ready: DataFrame, before, batch_id: int) -> None:
        ready = bucketed(spark, ready, "ts")
        low = ready.agg(F.min(BUCKET)).first()[0]
        rows = ready.select(
            "action_id", "user_id", "item_id", "ts", BUCKET,
            (F.col("behavior") == "buy").alias("_write"), (F.col("behavior") == "pv").alias("_read"),
        )
        seeds = before(writes).select(
            "action_id", "user_id", "item_id", "ts", F.lit(low if low is not None else 0).cast("long").alias(BUCKET),
            F.lit(True).alias("_write"), F.lit(False).alias("_read"),
        )
        both = stage(rows.unionByName(seeds), spark, f"lookup-rows-{batch_id}")
        out = ttl_lookup(
            both, ["user_id"], order, BUCKET, "ts", "item_id", "_write", "_read", ttl,
            name="last_item", dedup_key="action_id",
        )
        out.select("action_id", "user_id", "ts", "last_item").write.mode("overwrite").parquet(batch_folder(output, batch_id))
        last = F.max_by(F.struct("action_id", "item_id", "ts"), F.struct(*order))
        writes.save(
            both.where("_write").groupBy("user_id").agg(last.alias("_l")).select(
                "user_id", F.col("_l.action_id").alias("action_id"), F.col("_l.item_id").alias("item_id"),
                F.col("_l.ts").alias("ts"),
            ),
            batch_id,
        )

    columns = "action_id BIGINT, user_id BIGINT, item_id BIGINT, behavior STRING, ts BIGINT"
    return EventTimeBatches(spark, root, columns, "ts", "action_id", lateness, fold, ["user_id"])


WAITING = (
    "rule_id INT, user_id BIGINT, action_id BIGINT, behavior STRING, ts BIGINT, "
    "first_symbol STRING, second_symbol STRING"
)


def match_batches(
    spark: SparkSession, root: str, output: str, rules, lateness: int = 259_200, added=None
) -> EventTimeBatches:
    """Behaviour-rule matching over a stream with late rows, one micro-batch at a time.

    ``rules()`` returns the rule table to use now (it may grow between
    restarts). Pending first-symbol rows are carried per (rule, user) as a
    table and meet the first released row with their second symbol; the carried table of the
    last batch is the readable pending state. ``added()``, when given, returns
    the rules that are new in this batch, which are matched with all rows
    released so far.
    """
    from orderstate.operators.patterns import match_rules
    order = ["ts", "action_id"]
    waiting = CarriedState(spark, f"{root}/pending", WAITING)

    def fold(ready: DataFrame, before, batch_id: int) -> None:
        ready = bucketed(spark, ready, "ts")
        m = match_rules(
            ready.select("action_id", "user_id", "behavior", "ts", BUCKET), rules(), "user_id", order, BUCKET,
            "behavior", "ts", dedup_key="action_id", waiting=before(waiting),
        )
        new = added() if added is not None else None
        first = new.agg(F.min("active_from")).first()[0] if new is not None else None
        if first is not None:
            past = job.log.read_all().where((F.col("batch_id") < batch_id) & (F.col("ts") >= first))
            seen = past.select("action_id", "user_id", "behavior", "ts").unionByName(ready.drop(BUCKET))
            m = m.unionByName(
                match_rules(bucketed(spark, seen, "ts"), new, "user_id", order, BUCKET, "behavior", "ts", dedup_key="action_id").select(*m.columns)
            )
        m = stage(m, spark, f"match-rows-{batch_id}")
        m.where(F.col("second").isNotNull()).select(
            "rule_id", "user_id", F.col("action_id").alias("first_action_id"), F.col("ts").alias("first_ts"),
            F.col("second.action_id").alias("second_action_id"), F.col("second.ts").alias("second_ts"),
        ).write.mode("overwrite").parquet(batch_folder(output, batch_id))
        waiting.save(m.where(F.col("second").isNull()), batch_id)

    columns = "action_id BIGINT, user_id BIGINT, behavior STRING, ts BIGINT"
    job = EventTimeBatches(spark, root, columns, "ts", "action_id", lateness, fold, ["user_id"], from_start=added is not None)
    return job


def read_pending_matches(spark: SparkSession, root: str) -> DataFrame:
    """The rows that a matching job with its state under ``root`` still waits to match; starts no stream."""
    clock = CarriedState(spark, f"{root}/clock", "max_t BIGINT, done_t BIGINT, done_key BIGINT")
    last = clock.last_before(2**62)  # a batch writes its clock last
    return CarriedState(spark, f"{root}/pending", WAITING).read(last).select(
        "rule_id", "user_id", F.col("action_id").alias("first_action_id"), F.col("ts").alias("first_ts")
    )


SHAPE_WAITING = "rule_id INT, color STRING, item_seq BIGINT, shape STRING, first_symbol STRING, second_symbol STRING"


def shape_match_batches(spark: SparkSession, root: str, output: str, rules) -> EventTimeBatches:
    """Shape rule matching keyed by colour, one micro-batch at a time.

    Items arrive in ``item_seq`` order, so every new item is ready at once
    (no lateness); pending first-shape items are carried per (rule, colour)
    and meet the first new item with their second shape, and the colour lanes are split into
    ranges by the batch scan instead of one task per colour.
    """
    from orderstate.functions.scalar import shape_match_text
    from orderstate.operators.patterns import match_rules
    waiting = CarriedState(spark, f"{root}/pending", SHAPE_WAITING)

    def fold(ready: DataFrame, before, batch_id: int) -> None:
        ready = bucketed(spark, ready, "item_seq")
        m = match_rules(
            ready.select("item_seq", "shape", "color", BUCKET), rules(), "color", ["item_seq"], BUCKET,
            "shape", "item_seq", dedup_key="item_seq", waiting=before(waiting),
        )
        m = stage(m, spark, f"shape-match-{batch_id}")
        m.where(F.col("second").isNotNull()).select(
            "rule_id", "color", F.col("item_seq").alias("first_seq"), F.col("second.item_seq").alias("second_seq"),
            shape_match_text(F.col("shape"), F.col("second.shape"), F.col("color")).alias("text"),
        ).write.mode("overwrite").parquet(batch_folder(output, batch_id))
        waiting.save(m.where(F.col("second").isNull()), batch_id)

    columns = "item_seq BIGINT, shape STRING, color STRING"
    return EventTimeBatches(spark, root, columns, "item_seq", "item_seq", 0, fold, ["color"])


def count_window_batches(spark: SparkSession, root: str, output: str, n: int = 2) -> EventTimeBatches:
    """Count windows of ``n`` records per counter, one micro-batch at a time.

    The rows of each counter's unfinished window are carried (fewer than
    ``n`` per counter) and re-enter before the new rows; complete windows
    are averaged by the batch operator.
    """
    from orderstate.operators.flush import count_window_avg
    from orderstate.operators.scan import LaneSize, Rank, scan

    held = CarriedState(spark, f"{root}/open", "seq BIGINT, counter INT, value INT")

    def fold(ready: DataFrame, before, batch_id: int) -> None:
        rows = before(held).unionByName(ready.select("seq", "counter", "value"))
        rows = stage(bucketed(spark, rows, "seq"), spark, f"count-window-{batch_id}")
        count_window_avg(rows, "counter", ["seq"], BUCKET, "value", n=n, dedup_key="seq").write.mode(
            "overwrite"
        ).parquet(batch_folder(output, batch_id))
        sized = scan(rows, ["counter"], ["seq"], BUCKET, [Rank("_pos"), LaneSize("_size")], dedup_key="seq")
        held.save(sized.where(F.col("_pos") > F.floor(F.col("_size") / n) * n), batch_id)

    columns = "seq BIGINT, counter INT, value INT"
    return EventTimeBatches(spark, root, columns, "seq", "seq", 0, fold, ["counter"])


def key_flush_batches(spark: SparkSession, root: str, output: str, n: int = 10) -> EventTimeBatches:
    """Per-letter reducing flush every ``n`` records of a letter, one micro-batch at a time.

    Each batch ranks its new rows within their letter after the letter's
    carried count; segments are ``(pos - 1) div n``, and the open buffer
    carried for a letter (one row per letter) joins that letter's first
    segment in the batch. Letters are compared null-safe (null is a letter).
    """
    from orderstate.operators.scan import Rank, scan

    counts = CarriedState(spark, f"{root}/counts", "letter STRING, count BIGINT")
    open_ = CarriedState(spark, f"{root}/open", "letter STRING, total BIGINT, nonnull BIGINT")

    def fold(ready: DataFrame, before, batch_id: int) -> None:
        rows = bucketed(spark, ready.select("seq", "letter", "number"), "seq")
        ranked = scan(rows, ["letter"], ["seq"], BUCKET, [Rank("rank")], dedup_key="seq", many_lanes=True)
        start = before(counts).select(F.col("letter").alias("c_letter"), F.col("count").alias("c_count"))
        ranked = (
            ranked.join(start, ranked["letter"].eqNullSafe(start["c_letter"]), "left")
            .withColumn("first_seg", F.floor(F.coalesce(F.col("c_count"), F.lit(0)) / n).cast("long"))
            .withColumn("pos", F.col("rank") + F.coalesce(F.col("c_count"), F.lit(0)))
            .withColumn("trig", (F.col("pos") % n) == 0)
            .withColumn("seg", F.floor((F.col("pos") - 1) / n).cast("long"))
            .drop("c_letter", "c_count", "rank")
        )
        ranked = stage(ranked, spark, f"key-flush-{batch_id}")
        body = ~F.col("trig")
        groups = ranked.groupBy("letter", "seg").agg(
            F.max(F.when(F.col("trig"), F.col("seq"))).alias("trigger_seq"),
            F.max(F.when(F.col("trig"), F.col("pos"))).alias("trigger_pos"),
            F.sum(F.when(body, F.col("number"))).cast("long").alias("total"),
            F.count(F.when(body, F.col("number"))).alias("nonnull"),
            F.max("first_seg").alias("first_seg"),
        )
        carried = before(open_).select(
            F.col("letter").alias("o_letter"), F.col("total").alias("o_total"), F.col("nonnull").alias("o_nonnull")
        )
        on_first = groups["letter"].eqNullSafe(carried["o_letter"]) & (groups["seg"] == groups["first_seg"])
        with_carry = groups.join(carried, on_first, "left").select(
            "letter", "seg", "trigger_seq", "trigger_pos",
            (F.coalesce("total", F.lit(0)) + F.coalesce("o_total", F.lit(0))).alias("total"),
            (F.col("nonnull") + F.coalesce("o_nonnull", F.lit(0))).alias("nonnull"),
        )
        with_carry.where(F.col("trigger_pos").isNotNull()).select(
            "letter", "trigger_seq", "trigger_pos", F.when(F.col("nonnull") > 0, F.col("total")).alias("total")
        ).write.mode("overwrite").parquet(batch_folder(output, batch_id))
        tails = with_carry.where(F.col("trigger_pos").isNull()).select("letter", "total", "nonnull")
        seen = groups.select(F.col("letter").alias("s_letter")).distinct()
        untouched = carried.join(seen, carried["o_letter"].eqNullSafe(seen["s_letter"]), "left_anti").select(
            F.col("o_letter").alias("letter"), F.col("o_total").alias("total"), F.col("o_nonnull").alias("nonnull")
        )
        open_.save(tails.unionByName(untouched), batch_id)
        moved = ranked.groupBy("letter").agg(F.max("pos").alias("count"))
        kept = start.join(moved, start["c_letter"].eqNullSafe(moved["letter"]), "left_anti").select(
            F.col("c_letter").alias("letter"), F.col("c_count").alias("count")
        )
        counts.save(moved.unionByName(kept), batch_id)

    return EventTimeBatches(spark, root, "seq BIGINT, letter STRING, number INT", "seq", "seq", 0, fold, ["letter"])


def count_batches(
    spark: SparkSession, root: str, output: str, columns: str, record_key: str, groups: list, count: str, prepare,
    rejects=None,
) -> EventTimeBatches:
    """Counts per group over a stream whose record key increases with arrival.

    A record at or below the largest key already counted is a redelivered
    copy and is dropped; copies inside a batch are dropped by key. The
    carried state is the count table itself (one row per group), so the
    state does not grow with the number of records. Each batch writes the
    full updated table (the result so far). ``rejects(rows)``, when given,
    selects the batch's rejected records, written to ``<root>/quarantine``.
    """
    table = CarriedState(spark, f"{root}/counts", ", ".join([*[f"{g} {t}" for g, t in groups], f"{count} BIGINT"]))
    names = [g for g, _ in groups]

    def fold(ready: DataFrame, before, batch_id: int) -> None:
        once = ready.dropDuplicates([record_key])
        if rejects is not None:
            rejects(once).write.mode("overwrite").parquet(batch_folder(f"{root}/quarantine", batch_id))
        fresh = prepare(once).groupBy(*names).agg(F.count(F.lit(1)).alias(count))
        merged = before(table).unionByName(fresh).groupBy(*names).agg(F.sum(count).cast("long").alias(count))
        merged.write.mode("overwrite").parquet(batch_folder(output, batch_id))
        table.save(spark.read.parquet(batch_folder(output, batch_id)), batch_id)

    return EventTimeBatches(spark, root, columns, record_key, record_key, 0, fold)


def previous_value_batches(spark: SparkSession, root: str, output: str, ttl_us: int, lateness_us: int = 60_000_000) -> EventTimeBatches:
    """What each record reads from one value that the record before it has written, if that is younger than ``ttl_us``.

    All records share the value, so the batch is cut into ranges of time and
    only the last record is carried on.
    """
    from orderstate.operators.scan import Prev, scan

    columns = "seq BIGINT, counter INT, value INT, at_us BIGINT"
    last = CarriedState(spark, f"{root}/last", columns)

    def fold(ready: DataFrame, before, batch_id: int) -> None:
        rows = ready.withColumn("_new", F.lit(True)).unionByName(before(last).withColumn("_new", F.lit(False)))
        rows = stage(rows, spark, f"previous-{batch_id}")
        written = F.struct("at_us", "counter", "value")
        out = scan(bucketed(spark, rows, "at_us"), [], ["at_us", "seq"], BUCKET, [Prev("_w", written)], dedup_key="seq")
        live = (F.col("at_us") - F.col("_w.at_us")) < F.lit(ttl_us)
        out.where("_new").select(
            "seq", F.when(live, F.col("_w.counter")).alias("state_counter"), F.when(live, F.col("_w.value")).alias("state_value")
        ).write.mode("overwrite").parquet(batch_folder(output, batch_id))
        newest = rows.groupBy().agg(F.max_by(F.struct(*last.schema.names), F.struct("at_us", "seq")).alias("_l")).where("_l is not null")
        last.save(newest.select("_l.*"), batch_id)

    return EventTimeBatches(spark, root, columns, "at_us", "seq", lateness_us, fold)


def keyed_fold_batches(
    spark: SparkSession, root: str, output: str, columns: str, key: str, time: str, record_key: str,
    fold: KeyedFold, schema: str, lateness: int = 0,
) -> EventTimeBatches:
    """User state per key over a stream: each micro-batch is folded in ranges from the states carried so far.

    ``schema`` names what the fold emits, its first column being ``key``.
    """
    dtype = StructType.fromDDL(columns)[key].dataType.simpleString()
    states = CarriedState(spark, f"{root}/states", f"{key} {dtype}, _state STRING")

    def step(ready: DataFrame, before, batch_id: int) -> None:
        rows = bucketed(spark, ready, time)
        out, after = fold_keys(rows, key, list(dict.fromkeys([time, record_key])), BUCKET, fold, schema, before(states))
        out.write.mode("overwrite").parquet(batch_folder(output, batch_id))
        same = F.struct(key)
        others = before(states).withColumn("_k", same).join(after.select(same.alias("_k")), "_k", "left_anti").drop("_k")
        states.save(after.unionByName(others), batch_id)

    return EventTimeBatches(spark, root, columns, time, record_key, lateness, step, [key])
