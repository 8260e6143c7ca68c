"""An index of the rows a stream has stored, so that repeats in later batches are recognised."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .loads import read_or_empty

_ENTRY = T.StructType([T.StructField("row_a", T.LongType()), T.StructField("row_b", T.LongType()), T.StructField("batch", T.LongType())])
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # the folder Spark gives rows without a day


def _leaves(schema: T.StructType, parent: Column | None = None) -> list[Column]:
    """Every field and whether it is null; a hash of the fields alone would skip nulls and mix up neighbouring columns."""
    out = []
    for field in schema:
        c = F.col(f"`{field.name}`") if parent is None else parent.getField(field.name)
        out.append(c.isNull())
        out += _leaves(field.dataType, c) if isinstance(field.dataType, T.StructType) else [c]
    return out


def _hashes(rows: DataFrame) -> list[Column]:
    return [F.xxhash64(F.lit(i), *_leaves(rows.schema)).alias(name) for i, name in enumerate(["row_a", "row_b"])]


class SeenRows:
    """Rows as 128-bit hashes, in one folder per day and batch below ``path``.

    A repeat must carry the same day as the row it repeats.  A batch reads the
    folders of its own days only, so its time does not grow with the table.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def unseen(self, rows: DataFrame, day: Column, batch_id: int) -> DataFrame:
        """The rows that no earlier batch has entered, each once.

        What this batch itself entered does not count, so a batch that is
        repeated after a failure gets the same rows again.
        """
        days = [r[0] or _NO_DAY for r in rows.select(day.cast("string")).distinct().collect()]
        own_days = f"{self.path}/day={{{','.join(days)}}}"
        known = read_or_empty(self.spark, own_days, _ENTRY, base=self.path).filter(F.col("batch") < batch_id)
        # dealt out by hash once, which serves both the distinct and the join
        once = rows.select(F.struct("*").alias("row"), *_hashes(rows)).repartition("row_a", "row_b").distinct()
        return once.join(known, ["row_a", "row_b"], "left_anti").select("row.*")

    def add(self, rows: DataFrame, day: Column, batch_id: int) -> None:
        """Enter the rows of a batch; entering a batch again replaces it."""
        entries = rows.select(*_hashes(rows), day.alias("day"), F.lit(batch_id).alias("batch"))
        (entries.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch").parquet(self.path))
