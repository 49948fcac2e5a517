"""Stored fact tables that loads rewrite partition by partition.

A fact is spread over ``parts`` partitions by the hash of its key. A load writes new files for the
partitions it touches and leaves the others alone. Its last step adds one row to the log, which names
the extract files applied and the partitions written. Readers follow the log, so a load that stops half way
leaves the fact as it was, and running it again is safe.

A single file can also be added without rewriting any partition: its rows are stored beside the fact, and readers merge
them in. Once such rows outnumber the fact, they are merged for good. So many small files cost
as much as their own rows, however large the fact is.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from palletwise.operators.aggregates import key_counts
from palletwise.operators.merge import AMBIGUOUS, HISTORY, changes_by_key, merge_changes
from palletwise.sources.tables import read_or_empty

LOG = "load int, folder string, files array<string>, parts array<int>, filled array<int>, stamp struct<now: timestamp_ntz, actor: string>"
#: The column that names the extract file of a row beside the fact.
FILE = "dl_file_name"


class FactStore:
    """The fact kept under ``root``: a folder of Parquet partitions per load, and the log.

    ``keys`` and ``parts`` must stay as they were when the store was created. Choose ``parts`` so that a
    partition holds a few hundred MB.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str], parts: int = 32):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.keys, self.parts = list(keys), parts

    @cached_property
    def _log(self) -> list[Row]:
        """One row per load, in order."""
        return sorted(read_or_empty(self.spark, f"{self.root}/log", LOG).collect())

    def exists(self) -> bool:
        return bool(self._log)

    def applied(self) -> list[str]:
        """The extract files applied so far, in the order of their loads."""
        return [file for entry in self._log for file in entry.files]

    def part(self) -> Column:
        """The partition that a row's key belongs to."""
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The partitions of the keys in ``rows``: at most ``parts`` numbers."""
        return [r[0] for r in rows.select(self.part()).distinct().collect()]

    def folders(self, parts: Iterable[int] | None = None) -> list[str]:
        """Where the current rows of the given partitions (or of all) lie; empty partitions have no folder."""
        newest: dict[int, str | None] = {}
        for entry in self._log:
            newest |= {part: entry.folder if part in entry.filled else None for part in entry.parts}
        wanted = sorted(newest if parts is None else newest.keys() & set(parts))
        return [f"{self.root}/{newest[part]}/part={part}" for part in wanted if newest[part]]

    def _beside(self) -> list[Row]:
        """The loads whose rows still lie beside the fact, all with the same stamp: those after the last rewrite."""
        last = max((k for k, entry in enumerate(self._log) if not entry.stamp), default=-1)
        return self._log[last + 1:]

    def _added(self) -> DataFrame:
        """The rows beside the fact."""
        schema = StructType([f for f in self.schema if f.name not in HISTORY]).add(FILE, "string")
        folders = [f"{self.root}/{entry.folder}" for entry in self._beside()]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def read(self, parts: Iterable[int] | None = None) -> DataFrame:
        """The current rows of the given partitions, or the whole fact."""
        rows, beside = self._written(parts), self._beside()
        if not beside:
            return rows
        added = self._added() if parts is None else self._added().where(self.part().isin(*parts))
        return merge_changes(rows, changes_by_key(added, self.keys, FILE), self.keys, *beside[0].stamp)

    def _written(self, parts: Iterable[int] | None = None) -> DataFrame:
        """What the partitions hold, without the rows beside them."""
        folders = self.folders(parts)
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, parts: Iterable[int] | None = None, files: Sequence[str] = ()) -> None:
        """Make ``rows`` the new content of the given partitions (or of all) and log ``files`` as applied.

        Rows beside the fact count as merged afterwards, so :meth:`settle` comes first where ``rows`` lack some.
        """
        folder = f"rows/{uuid.uuid4().hex}"
        placed = rows.select(*self.schema.names).withColumn("part", self.part())
        (placed.hint("rebalance", F.col("part")).sortWithinPartitions("part", *self.keys)
         .write.partitionBy("part").parquet(f"{self.root}/{folder}"))
        written = self.spark.read.schema(placed.schema).parquet(f"{self.root}/{folder}").inputFiles()
        filled = sorted({int(path.rsplit("part=", 1)[1].split("/")[0]) for path in written if "part=" in path})
        self._write_log(folder, files, list(range(self.parts) if parts is None else parts), filled)

    def _write_log(self, folder: str, files: Sequence[str], parts: list[int], filled: list[int],
                   stamp: tuple[dt.datetime, str] | None = None) -> None:
        entry = Row(load=len(self._log), folder=folder, files=list(files), parts=parts, filled=filled, stamp=stamp)
        self.spark.createDataFrame([entry], LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        self._log = [*self._log, entry]
        if not stamp:
            self.__dict__.pop("_size", None)
            self._size_beside = 0

    @cached_property
    def _size(self) -> int:
        return self._written().count()

    @cached_property
    def _size_beside(self) -> int:
        return self._added().count()

    def add(self, rows: DataFrame, file: str, now: dt.datetime, actor: str) -> None:
        """Apply one extract file whose name follows those of all applied ones.

        A file with two rows for one fact row is refused with an error, and the fact stays as it was.
        """
        if any(entry.stamp != (now, actor) for entry in self._beside()):
            self.settle()
        folder = f"added/{uuid.uuid4().hex}"
        names = [f.name for f in self.schema if f.name not in HISTORY]
        rows.select(*names, FILE).write.parquet(f"{self.root}/{folder}")
        new = self.spark.read.schema(rows.select(*names, FILE).schema).parquet(f"{self.root}/{folder}")
        twice = key_counts(new, self.keys).where("_key_rows > 1").select(*self.keys)
        parts = self.touched(twice)
        if parts:
            known = self._written(parts).select(*self.keys).unionByName(self._added().select(*self.keys))
            if not known.join(twice, self.keys, "left_semi").isEmpty():
                raise ValueError(f"{AMBIGUOUS}: {file}")
        beside = self._size_beside + new.count()
        self._write_log(folder, [file], [], [], (now, actor))
        self._size_beside = beside
        if beside > self._size:
            self.settle()

    def settle(self) -> None:
        """Merge the rows beside the fact into its partitions."""
        if self._beside():
            parts = self.touched(self._added())
            self.replace(self.read(parts), parts)
