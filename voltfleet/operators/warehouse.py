"""Warehouse tables of plain Parquet that are loaded part by part.

A part is a day, a hash bucket or one load.  Every write puts the parts it
changes into a folder of its own and then logs them in one small file; readers
take the newest logged version of each part.  So a write that fails changes
nothing, readers never see a half-written or missing part, parts that a load
does not touch keep their files, and a part can be emptied by logging it
without rows.  One writer at a time; old versions stay until the folder is
archived.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .aggregates import latest_per_key
from .loads import conform, new_keys, read_or_empty

_PART, _VERSION = T.StructField("table_part", T.StringType()), T.StructField("table_version", T.LongType())
RUN_LOG = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType()),
                        T.StructField("newest", T.DateType()), T.StructField("error", T.StringType())])


class PartTable:
    """One table below ``path`` with the declared columns of ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType) -> None:
        self.spark, self.path, self.schema = spark, path, schema

    def _log(self, before: int | None = None) -> DataFrame:
        log = read_or_empty(self.spark, f"{self.path}/log", T.StructType([_PART, _VERSION]))
        return log if before is None else log.filter(F.col("table_version") < before)

    def read(self, before: int | None = None) -> DataFrame:
        """The table as it is, or as it was before a version was written."""
        newest = self._log(before).groupBy("table_part").agg(F.max("table_version").alias("table_version"))
        rows = read_or_empty(self.spark, f"{self.path}/rows", T.StructType([*self.schema, _PART, _VERSION]))
        return rows.join(newest, ["table_part", "table_version"], "left_semi").select(*self.schema.names)

    def newest_parts(self, *before: int) -> tuple[str | None, ...]:
        """For each given version, the greatest part name written before it; read from the log alone."""
        return tuple(self._log().agg(*[F.max(F.when(F.col("table_version") < v, F.col("table_part"))) for v in before]).first())

    def next_version(self) -> int:
        last = self._log().agg(F.max("table_version")).first()[0]
        return 0 if last is None else last + 1

    def write(self, rows: DataFrame, part: Column, version: int | None = None, emptied: DataFrame | None = None) -> None:
        """Replace the parts that ``rows`` belong to; parts in ``emptied`` (column table_part) without rows become empty.

        Writing a version again replaces it.
        """
        version = self.next_version() if version is None else version
        folder = f"{self.path}/rows/table_version={version}"
        placed = conform(rows.withColumn("table_part", F.coalesce(part.cast("string"), F.lit("none"))), T.StructType([*self.schema, _PART]))
        (placed.hint("rebalance", "table_part").write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("table_part").parquet(folder))
        changed = self.spark.read.schema(T.StructType([_PART])).parquet(folder)
        changed = changed if emptied is None else changed.unionByName(emptied.select("table_part"))
        changed.distinct().coalesce(1).write.mode("overwrite").parquet(f"{self.path}/log/table_version={version}")

    def replace(self, rows: DataFrame, part: Column | None = None) -> None:
        """Full refresh: parts without new rows become empty."""
        self.write(rows, F.lit("all") if part is None else part, emptied=self._log())

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Add rows as a part of their own."""
        version = self.next_version() if version is None else version
        self.write(rows, F.lit(f"load-{version}"), version)

    def append_new(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Add one row for every key that the table does not hold; loading the same rows again adds nothing."""
        version = self.next_version()
        self.append(new_keys(rows, self.read(), keys), version)

    def reload_days(self, source: DataFrame, day: Column, first: dt.date, last: dt.date) -> None:
        """Replace the days from ``first`` to ``last`` by the source's rows of those days (the table's parts are days).

        Days that the source no longer has become empty; all other days keep their files.
        """
        days = self.spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last)).cast("array<string>")).alias("table_part"))
        self.write(source.filter(day.between(F.lit(first), F.lit(last))), day, emptied=days)

    def merge_latest(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str], version: int | None = None, buckets: int = 64) -> None:
        """Keep the newest row per key, rewriting only the hash buckets that ``rows`` touch.

        Merging a version again gives the same table, since it starts from the versions before it.
        """
        version = self.next_version() if version is None else version
        bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("string")
        touched = rows.select(bucket.alias("_bucket")).distinct()
        stored = self.read(before=version).withColumn("_bucket", bucket).join(touched, "_bucket", "left_semi").drop("_bucket")
        self.write(latest_per_key(stored.unionByName(rows.select(*self.schema.names)), keys, order), bucket, version)


class AuditedLoad:
    """Counts rows and finds the newest date while a load is written, and adds one row to the run log.

    The figures come from the write itself, without a second scan.  A load
    that fails is logged with its error, and the error is raised again.

    >>> with AuditedLoad(run_log, "outages", F.to_date("DateCreated")) as audit:
    ...     table.replace(audit.watch(rows))
    """

    def __init__(self, run_log: PartTable, table: str, business_date: Column) -> None:
        self.run_log, self.table, self.business_date, self.seen = run_log, table, business_date, Observation()

    def __enter__(self) -> AuditedLoad:
        return self

    def watch(self, rows: DataFrame) -> DataFrame:
        return rows.observe(self.seen, F.count(F.lit(1)).alias("rows"), F.max(self.business_date).alias("newest"))

    def __exit__(self, kind, error, trace) -> None:
        found = (None, None, str(error).splitlines()[0] if str(error) else kind.__name__) if error else (
            self.seen.get["rows"], self.seen.get["newest"], None)
        self.run_log.append(self.run_log.spark.createDataFrame([(self.table, *found)], RUN_LOG))
