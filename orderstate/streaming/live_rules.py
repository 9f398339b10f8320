"""Matching against rules that arrive as a stream of their own while the job runs.

A micro-batch may bring actions, rules or both. Actions are matched with all
rules known by then. A new rule is matched once with the logged actions that it
may see, so it makes no difference which of the two arrives first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderstate.streaming.carry import CarriedState, EventTimeBatches, match_batches

RULES = "rule_id INT, first_symbol STRING, second_symbol STRING, active_from BIGINT"
ACTIONS = "action_id BIGINT, user_id BIGINT, behavior STRING, ts BIGINT"


class LiveRuleMatches:
    """``foreachBatch`` function over rows that are either an action or a rule; the other's columns are null.

    Results are those of matching all actions with all rules at once. A rule
    sees actions from ``active_from`` on.
    """

    def __init__(self, spark: SparkSession, root: str, output: str, lateness: int = 259_200):
        self.rules = CarriedState(spark, f"{root}/rules", RULES)
        self.known = self.added = spark.createDataFrame([], RULES)
        self.job: EventTimeBatches = match_batches(
            spark, root, output, lambda: self.known, lateness, added=lambda: self.added
        )

    def __call__(self, batch: DataFrame, batch_id: int, final: bool = False) -> None:
        self.known = self.rules.read(self.rules.last_before(batch_id))
        came = batch.where("rule_id is not null").select(*StructType.fromDDL(RULES).names).dropDuplicates(["rule_id"])
        self.added = came.join(self.known.select("rule_id"), "rule_id", "left_anti")
        self.rules.save(self.known.unionByName(self.added), batch_id)
        self.added = self.rules.read(batch_id).join(self.known.select("rule_id"), "rule_id", "left_anti")
        self.job(batch.where("action_id is not null").select(*StructType.fromDDL(ACTIONS).names), batch_id, final)

    def finish(self) -> None:
        """Match the actions that still wait for later ones, at the end of a bounded input."""
        spark = self.job.spark
        last = self.job.clock.last_before(2**62)
        self(spark.createDataFrame([], f"{ACTIONS}, {RULES}"), (-1 if last is None else last) + 1, final=True)

    def results(self, output: str, schema: str) -> DataFrame:
        return self.job.results(output, schema)
