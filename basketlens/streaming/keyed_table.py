"""Parquet tables with one row per key that merges bring up to date.

Rows lie in buckets by a hash of their key. A merge reads the buckets that hold
keys of the new rows, writes their new content to a folder of its own and then
notes in the table's log where every bucket lies. The log entry is what makes a
merge count: a reader sees all of it or nothing, and after a failure the earlier
buckets are still in place. Other buckets are neither read nor written.

Batches are numbered upwards. A batch that isn't above the last one merged is
taken as merged before and changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.session import remove_folder

LOG_SCHEMA = "batch long, folders array<string>"


class KeyedTable:
    """A table with the columns ``schema``, unique in ``key``.

    ``buckets`` counts for a new table only; choose it so that a bucket holds at
    most a few million rows. One writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, key: tuple[str, ...], schema: str, buckets: int = 16):
        self.spark, self.path, self.key, self.schema = spark, path.rstrip("/"), key, schema
        empty = spark.createDataFrame([(None, [None] * buckets)], LOG_SCHEMA)
        empty.coalesce(1).write.mode("ignore").parquet(f"{self.path}/log/new")
        log = spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", True).parquet(f"{self.path}/log")
        versions = log.orderBy(F.desc_nulls_last("batch")).limit(2).collect()
        #: the last versions, newest first: (batch, folder of each bucket)
        self._versions = [(row["batch"], row["folders"]) for row in versions]
        self._own_entries: list[str] = []  # log entries and buckets written by this object
        self._own_buckets: list[str] = []

    @property
    def last_batch(self) -> int | None:
        """The number of the last batch merged."""
        return self._versions[0][0]

    def has_merged(self, batch: int) -> bool:
        return self.last_batch is not None and self.last_batch >= batch

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(len(self._versions[0][1]))).cast("int")

    def buckets_of(self, rows: DataFrame) -> set[int]:
        """The buckets in which keys of ``rows`` lie."""
        return {row[0] for row in rows.select(self._bucket()).distinct().collect()}

    def read(self, buckets: set[int] | None = None, before: int | None = None) -> DataFrame:
        """The table, or only some buckets; with ``before``, as it was before
        that batch, which must not lie further back than the last one."""
        version = 1 if before is not None and self.has_merged(before) else 0
        folders = self._versions[version][1]
        paths = [f"{folder}/bucket={i}" for i, folder in enumerate(folders) if folder and (buckets is None or i in buckets)]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def merge(self, rows: DataFrame, batch: int, combine: dict[str, Column], touched: set[int] | None = None) -> None:
        """Add ``rows``, which have the table's columns. Rows with the same key
        become one, each column by its aggregate in ``combine``. ``touched`` is
        what :meth:`buckets_of` gives for the rows, if the caller has it."""
        if self.has_merged(batch):
            return
        touched = self.buckets_of(rows) if touched is None else touched
        merged = self.read(touched).unionByName(rows).groupBy(*self.key).agg(*[value.alias(name) for name, value in combine.items()])
        self._write(merged, batch, touched, set())

    def update(self, rows: DataFrame, batch: int) -> None:
        """Make ``rows`` the whole table: new keys come, missing ones go. Only
        buckets whose content differs are written."""
        if self.has_merged(batch):
            return
        columns = self.spark.createDataFrame([], self.schema).columns
        content = lambda table: {
            row["bucket"]: (row["rows"], row["hash"]) for row in table.groupBy(self._bucket().alias("bucket")).agg(
                F.count("*").alias("rows"), F.bit_xor(F.xxhash64(*columns)).alias("hash")).collect()}
        old, new = content(self.read()), content(rows)
        changed = {bucket for bucket in new if new[bucket] != old.get(bucket)}
        self._write(rows.select(*columns).where(self._bucket().isin(changed)), batch, changed, set(old) - set(new))

    def _write(self, rows: DataFrame, batch: int, filled: set[int], emptied: set[int]) -> None:
        folder = f"{self.path}/rows/{batch}-{uuid.uuid4().hex}"
        if filled:
            rows.withColumn("bucket", self._bucket()).repartition("bucket").write.partitionBy("bucket").parquet(folder)
        folders = [folder if i in filled else None if i in emptied else old for i, old in enumerate(self._versions[0][1])]
        entry = f"{self.path}/log/{batch}-{uuid.uuid4().hex}"
        self.spark.createDataFrame([(batch, folders)], LOG_SCHEMA).coalesce(1).write.parquet(entry)
        self._versions = [(batch, folders), self._versions[0]]
        self._own_entries.append(entry)
        self._own_buckets += [f"{folder}/bucket={i}" for i in filled]

    def remove_superseded(self) -> None:
        """Delete buckets and log entries that this object wrote and that neither
        of the last two versions uses. Tables read before then can't be read again."""
        used = {f"{folder}/bucket={i}" for _, folders in self._versions for i, folder in enumerate(folders) if folder}
        for path in self._own_entries[:-2] + [bucket for bucket in self._own_buckets if bucket not in used]:
            remove_folder(self.spark, path)
        self._own_entries = self._own_entries[-2:]
        self._own_buckets = [bucket for bucket in self._own_buckets if bucket in used]
