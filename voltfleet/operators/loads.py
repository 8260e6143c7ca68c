"""Load strategies and run checks for warehouse tables kept as Parquet folders.

Plain Parquet has no transactions, so a load that rewrites part of a table
writes the new version to a fresh folder and returns its path; readers switch
to it once the write has succeeded.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class CheckFailed(RuntimeError):
    """Raised when a pre-load check fails; nothing has been written."""


def read_or_empty(spark: SparkSession, path: str | None, schema: T.StructType, base: str | None = None) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` when there is none yet.

    ``base`` is the table's own folder where ``path`` names only some of its partitions.
    """
    if path:
        try:
            return spark.read.options(**{"basePath": base} if base else {}).schema(schema).parquet(path)
        except Exception as exc:  # a missing folder is an empty table
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
    return spark.createDataFrame([], schema)


def new_keys(df: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is not yet in ``target``, one row per key (null keys never match the target)."""
    return df.join(target.select(*keys).distinct(), list(keys), "left_anti").dropDuplicates(list(keys))


def append_new_keys(df: DataFrame, target: DataFrame, keys: Sequence[str], path: str) -> DataFrame:
    """Append only unseen keys to the table at ``path``; reruns add nothing."""
    fresh = new_keys(df, target, keys).checkpoint()  # still this run's rows after the write
    fresh.write.mode("append").parquet(path)
    return fresh


def replace_window(target: DataFrame, source: DataFrame, day: str, lo, hi) -> DataFrame:
    """Target rows outside ``[lo, hi]`` plus every source row inside it.

    Window days the source no longer has are emptied too, which a plain
    dynamic partition overwrite would miss.
    """
    inside = F.col(day).between(F.lit(lo), F.lit(hi))
    return target.filter(~inside).unionByName(source.filter(inside))


def null_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per required column: rows, nulls and whether it passed."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(columns)]
    counts = df.agg(*aggs)
    stack = ", ".join(f"'{c}', n_{i}" for i, c in enumerate(columns))
    return (counts.selectExpr("rows", f"stack({len(columns)}, {stack}) as (column_name, nulls)")
            .select("column_name", "rows", "nulls",
                    ((F.col("rows") > 0) & (F.col("nulls") == 0)).alias("passed")))


def require_complete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Raise ``CheckFailed`` unless every required column is filled and the feed
    is non-empty; return the collected report (one small row per column)."""
    report = null_report(df, columns)
    rows = report.collect()
    failed = [r.column_name for r in rows if not r.passed]
    if failed:
        raise CheckFailed(f"required columns failed: {failed}")
    return report


def conform(df: DataFrame, schema: T.StructType, defaults: dict | None = None) -> DataFrame:
    """Select ``schema``'s columns in order: missing ones as typed nulls (or a
    default expression), present ones cast with ``try_cast``."""
    defaults = defaults or {}
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            cols.append(defaults[f.name].cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def replace_table(df: DataFrame, path: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> None:
    """Full refresh with declared types; partitions without new rows disappear too."""
    w = conform(df, schema).write.mode("overwrite").option("partitionOverwriteMode", "static")
    (w.partitionBy(*partition_by) if partition_by else w).parquet(path)


def append_snapshot(df: DataFrame, path: str, stamp_col: str, stamp) -> None:
    """Append a periodic snapshot stamped with a literal (poll hour, day key)."""
    df.withColumn(stamp_col, F.lit(stamp)).write.mode("append").partitionBy(stamp_col).parquet(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """One folder per partition value, one file per folder per run (the rows
    of a value are brought together before the write)."""
    df.repartition(*by).write.mode("append").partitionBy(*by).parquet(path)


def export_csv(df: DataFrame, path: str, sep: str = ",", single_file: bool = False) -> None:
    """Flat-file copy for analysts (header, UTF-8)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).option("sep", sep).csv(path)


def truncate_reload(df: DataFrame, table: str) -> None:
    """Replace the rows of a catalog table while keeping its definition
    (columns are matched by position, types by the table)."""
    spark = df.sparkSession
    target = spark.table(table)
    conform(df.toDF(*target.columns), target.schema).write.insertInto(table, overwrite=True)
