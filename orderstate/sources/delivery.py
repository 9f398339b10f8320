"""Deliver rows to user code with Spark's Python data source writer: all rows of a batch or none.

Every task hands its rows to a target and gets a receipt. When all tasks are
done the receipts are committed together; if a task fails for good they are
aborted. A task that is run again delivers anew, and only the receipt of the
attempt that succeeded counts.
"""

from __future__ import annotations

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from orderstate.session import ship_package


class Target(ABC):
    """Where rows go. Subclasses are user code; they are pickled and used in tasks and for the commit.

    ``run`` names one attempt to deliver one batch.
    """

    def begin(self, run: str) -> None:
        """Prepare for the tasks of ``run``."""

    @abstractmethod
    def write(self, run: str, rows: Iterator[Row]) -> str | None:
        """Take one task's rows and return a receipt. Nothing may be visible before the commit."""

    @abstractmethod
    def commit(self, run: str, batch: int, receipts: list[str]) -> None:
        """Make everything behind ``receipts`` visible at once."""

    @abstractmethod
    def abort(self, run: str) -> None:
        """Take back whatever the tasks of ``run`` have written, finished or not."""

    def delivered(self, batch: int) -> bool:
        """Whether ``batch`` has been committed; it is not delivered again then."""
        return False


@dataclass
class _Receipt(WriterCommitMessage):
    text: str | None


class _Writer(DataSourceWriter):
    def __init__(self, target: Target, run: str, batch: int):
        self.target, self.run, self.batch = target, run, batch

    def write(self, iterator: Iterator[Row]) -> WriterCommitMessage:
        return _Receipt(self.target.write(self.run, iterator))

    def commit(self, messages: list) -> None:
        self.target.commit(self.run, self.batch, [m.text for m in messages if m is not None and m.text is not None])

    def abort(self, messages: list) -> None:
        self.target.abort(self.run)


def deliver(rows: DataFrame, target: Target, batch: int) -> None:
    """Hand ``rows`` to ``target`` as ``batch``, once, however often this is repeated."""
    if target.delivered(batch):
        return
    spark = rows.sparkSession
    ship_package(spark)
    run = uuid.uuid4().hex
    target.begin(run)

    class Delivery(DataSource):
        @classmethod
        def name(cls) -> str:
            return "orderstate_delivery"

        def writer(self, schema, overwrite: bool) -> DataSourceWriter:
            return _Writer(target, run, batch)

    spark.dataSource.register(Delivery)
    rows.write.format("orderstate_delivery").mode("append").save()


class JsonFolder(Target):
    """Rows as JSON lines in a folder of any file system that Arrow reaches by its URI.

    Each task writes a file of its own; a committed batch is a list of files.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _open(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.root)

    def begin(self, run: str) -> None:
        files, root = self._open()
        files.create_dir(f"{root}/rows/{run}")

    def write(self, run: str, rows: Iterator[Row]) -> str | None:
        first = next(rows, None)
        if first is None:
            return None
        files, root = self._open()
        name = f"{run}/{uuid.uuid4().hex}.json"
        with files.open_output_stream(f"{root}/rows/{name}") as out:
            out.write(self._line(first))
            for row in rows:
                out.write(self._line(row))
        return name

    def _line(self, row: Row) -> bytes:
        return json.dumps(row.asDict(recursive=True)).encode() + b"\n"

    def _list(self, batch: int) -> str:
        return f"batches/{batch:012d}.json"

    def commit(self, run: str, batch: int, receipts: list[str]) -> None:
        files, root = self._open()
        files.create_dir(f"{root}/batches")
        part = f"{root}/.{run}"
        with files.open_output_stream(part) as out:
            out.write("".join(json.dumps({"file": r}) + "\n" for r in receipts).encode())
        files.move(part, f"{root}/{self._list(batch)}")

    def abort(self, run: str) -> None:
        files, root = self._open()
        files.delete_dir(f"{root}/rows/{run}")

    def delivered(self, batch: int) -> bool:
        files, root = self._open()
        return files.get_file_info(f"{root}/{self._list(batch)}").type == fs.FileType.File

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """The rows of all committed batches."""
        try:
            listed = spark.read.schema("file STRING").json(f"{self.root}/batches").collect()  # one row per delivered file
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            listed = []
        if not listed:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).json([f"{self.root}/rows/{r['file']}" for r in listed])
