"""Tables made of many small parts, and switched together.

A table is a list of parquet folders or files, kept by part: the hash buckets of a keyed
table, or named parts of one that is only added to. A change writes new folders
for the parts it touches and leaves the others as they are. A table that keeps the
latest record of each key may have several folders in a part: whoever reads it gets the
latest of them all. What is current
stands in one numbered commit file for all tables, so a reader sees every table
before a run or after it. A run that stops before its commit leaves nothing but
folders that no one reads, and can be repeated.

Layout below the root::

    _commits/00000007.json               parts and schemas of all tables
    <layer>/<table>/<folder>             rows of one part
    <layer>/<table>/<folder>/part=<p>    rows of several parts written together
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from strata.operators.latest import latest_per_key
from strata.plans.warehouse import _hadoop_path

ALL = "all"


class TableStore:
    """The tables below ``root``; one writer at a time, any number of readers.

    ``buckets`` is the number of hash buckets of keyed tables. It holds for the
    life of the store: choose it so that a bucket of the largest keyed table
    fits a task well.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark, self.root = spark, root.rstrip("/")
        self.made: set[str] = set()
        self.state = {"number": 0, "buckets": buckets, "tables": {}, "schemas": {}, "batches": {}, "marks": {}, "withdrawn": []}
        self.reload()

    # commits
    def _commit_file(self, number: int) -> str:
        return f"{self.root}/_commits/{number:08d}.json"

    def reload(self) -> None:
        """Take up the last commit; whatever was changed since and not committed is forgotten."""
        fs, folder = _hadoop_path(self.spark, f"{self.root}/_commits")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        numbers = [int(n[:-5]) for n in names if n.endswith(".json") and n[0] != "."]
        if not numbers:
            self.state |= {"number": 0, "tables": {}, "schemas": {}, "batches": {}, "marks": {}, "withdrawn": []}
            return
        stream = fs.open(_hadoop_path(self.spark, self._commit_file(max(numbers)))[1])
        try:
            self.state = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def commit(self) -> None:
        """Make all changes since the last commit visible at once.

        Fails if another writer has committed in between.
        """
        self.state["number"] += 1
        fs, made = _hadoop_path(self.spark, f"{self.root}/_commits/.{uuid.uuid4().hex}")
        target = _hadoop_path(self.spark, self._commit_file(self.state["number"]))[1]
        stream = fs.create(made, False)
        stream.write(bytearray(json.dumps(self.state).encode()))
        stream.close()
        if fs.exists(target) or not fs.rename(made, target):
            raise RuntimeError(f"another run has committed {target}; reload and repeat this one")

    # reading
    def parts(self, table: str) -> dict[str, list[str]]:
        """The folders and files of a table's parts, below the root."""
        return self.state["tables"].get(table, {})

    def declare(self, table: str, schema: T.StructType) -> None:
        """Give a table that has no rows yet its schema."""
        self.state["schemas"].setdefault(table, schema.json())

    def keep_latest(self, table: str, key: str, order: list[str]) -> None:
        """Let readers see only the last record of each ``key`` by the columns ``order``, so that newer ones need only be added."""
        self.state.setdefault("latest", {})[table] = [key, order]

    def read(self, table: str, parts: Iterable[str | int] | None = None) -> DataFrame:
        """A table, or only some of its parts."""
        folders = [self.parts(table).get(str(p), []) for p in (self.parts(table) if parts is None else parts)]
        rows = self.read_files(table, [f for part in folders for f in part])
        if table in self.state.get("latest", {}) and any(len(part) > 1 for part in folders):
            key, order = self.state["latest"][table]
            return latest_per_key(rows, [key], order, [c for c in rows.columns if c != key]).select(*rows.columns)
        return rows

    def read_files(self, table: str, folders: list[str]) -> DataFrame:
        """The rows of some folders and files of a table."""
        schema = T.StructType.fromJson(json.loads(self.state["schemas"][table]))
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{f}" for f in folders])

    # writing
    def bucket(self, key: str | Column) -> Column:
        """The hash bucket of a key."""
        return F.pmod(F.hash(key), F.lit(self.state["buckets"]))

    def buckets_of(self, rows: DataFrame, key: str) -> set[int]:
        """The buckets in which the keys of ``rows`` lie."""
        return {r[0] for r in rows.select(self.bucket(key)).distinct().collect()}

    def write(self, table: str, rows: DataFrame, part: Column | None = None) -> dict[str, str]:
        """Write ``rows`` without making them part of the table: the new folder for each value of ``part``."""
        folder = f"{table.replace('.', '/')}/{uuid.uuid4().hex}"
        self.state["schemas"][table] = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema]).json()
        if part is None:
            rows.write.parquet(f"{self.root}/{folder}")
            found = {ALL: folder}
        else:
            rows.withColumn("part", part).write.partitionBy("part").parquet(f"{self.root}/{folder}")
            fs, path = _hadoop_path(self.spark, f"{self.root}/{folder}")
            names = [s.getPath().getName() for s in fs.listStatus(path)]
            found = {n[5:]: f"{folder}/{n}" for n in names if n.startswith("part=")}
        self.made |= {*found.values()}
        return found

    def add(self, table: str, folders: dict[str, str], name: Callable[[str], str] = str) -> None:
        """Add written folders to the parts of a table."""
        parts = self.state["tables"].setdefault(table, {})
        for part, folder in folders.items():
            parts.setdefault(name(part), []).append(folder)

    def append(self, table: str, rows: DataFrame, part: str = ALL) -> None:
        """Add rows to one part of a table."""
        self.add(table, self.write(table, rows), lambda _: part)

    def replace_buckets(self, table: str, rows: DataFrame, key: str, buckets: Iterable[int]) -> None:
        """Put ``rows`` in place of everything in ``buckets``. Each bucket is written by one task."""
        folders = self.write(table, rows.repartition(self.bucket(key)), self.bucket(key))
        for bucket in buckets:
            self.state["tables"].setdefault(table, {}).pop(str(bucket), None)
        self.add(table, folders)

    def file_sizes(self, entry: str) -> dict[str, int]:
        """The data files of an entry, which is a folder or itself a file, with their bytes."""
        fs, path = _hadoop_path(self.spark, f"{self.root}/{entry}")
        if entry.endswith(".parquet"):
            return {entry: fs.getFileStatus(path).getLen()}
        return {f"{entry}/{n}": s.getLen() for s in fs.listStatus(path) if (n := s.getPath().getName()).endswith(".parquet")}

    def count_files(self, table: str) -> int:
        """The number of data files of a table."""
        return sum(len(self.file_sizes(entry)) for entries in self.parts(table).values() for entry in entries)

    def take_files(self, table: str, rows: Callable[[DataFrame], DataFrame]) -> dict[str, DataFrame]:
        """Take those data files out of a table that hold any of the rows that ``rows`` picks from it.

        Returns everything in them, by part. All other files stay as they are.
        """
        if not self.parts(table):
            return {}
        # The path below the root: layer, table and a unique number come first.
        file = F.regexp_extract("_file", r"/([^/]+/[^/]+/[0-9a-f]{32}/.+)$", 1)
        picked = rows(self.read(table).withColumn("_file", F.col("_metadata.file_path")))
        hit = {r[0] for r in picked.select(file).distinct().collect()}
        taken = {}
        for part, entries in self.parts(table).items():
            touched = [e for e in entries if any(f == e or f.startswith(e + "/") for f in hit)]
            if touched:
                files = [f for e in touched for f in self.file_sizes(e)]
                taken[part] = self.read_files(table, [f for f in files if f in hit])
                self.parts(table)[part] = [e for e in entries if e not in touched] + [f for f in files if f not in hit]
        return taken

    def rewrite(self, table: str, rows: Callable[[DataFrame], DataFrame],
                change: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``change`` to the data files that hold any of the rows that ``rows`` picks."""
        for part, taken in self.take_files(table, rows).items():
            self.append(table, change(taken), part)

    def remove_replaced(self) -> None:
        """Delete the data files that this object wrote and that are no longer part of a table.

        Call it after a commit. Files of earlier runs stay.
        """
        current = {e for parts in self.state["tables"].values() for entries in parts.values() for e in entries}
        for folder in self.made - current:
            for file in self.file_sizes(folder):
                if file not in current:
                    fs, path = _hadoop_path(self.spark, f"{self.root}/{file}")
                    fs.delete(path, False)


def count_tables(store: TableStore, tables: Iterable[str]) -> DataFrame:
    """One row per table: ``table_name`` and its number of ``rows``."""
    return reduce(DataFrame.union, [store.read(t).select(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("rows"))
                                    for t in tables])


def commit_batches(stream: DataFrame, store: TableStore, job: str, change: Callable[[TableStore, DataFrame], None],
                   checkpoint: str) -> DataStreamWriter:
    """Apply ``change`` to the store for each micro-batch and commit it together with the batch's
    number, so that a batch repeated after a failure changes nothing."""
    def apply(batch: DataFrame, number: int) -> None:
        store.reload()
        if number <= store.state["batches"].get(job, -1):
            return
        change(store, batch)
        store.state["batches"][job] = number
        store.commit()

    return stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
