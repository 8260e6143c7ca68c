"""Readers for landed exports: dated CSV snapshots, API JSON pages, UTF-16
meter exports, zipped daily CSV archives and download index pages, plus the
daily compaction of landed telemetry.

All parsing is done by Spark's own readers and column functions; Python runs
inside tasks only to unpack ZIP archives (one archive per row).
"""

from __future__ import annotations

import csv
import io
import itertools
import zipfile
from typing import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import parse_iso_utc

TS_FORMAT = "yyyy-MM-dd HH:mm:ss"


def latest_export_path(spark: SparkSession, folder: str, glob: str = "*.csv") -> str | None:
    """Path of the lexically last export in ``folder`` that has files matching ``glob``.

    An export is a file, or a folder of part files, directly under ``folder``;
    only names are listed.
    """
    base = folder.rstrip("/").rsplit("/", 1)[-1]
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True).load(folder)
    inner = F.substring_index("path", f"/{base}/", -1)
    row = files.select(F.max(F.substring_index(inner, "/", 1)).alias("name")).first()
    return f"{folder.rstrip('/')}/{row.name}" if row and row.name else None


def read_latest_snapshot(spark: SparkSession, folder: str, schema: T.StructType,
                         glob: str = "*.csv") -> DataFrame:
    """Read only the newest export of a folder of dated CSV snapshots."""
    path = latest_export_path(spark, folder, glob)
    if path is None:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("escape", '"').option("timestampNTZFormat", TS_FORMAT).csv(path))


def read_json_pages(spark: SparkSession, path: str, items_field: str, schema: T.StructType,
                    time_fields: Sequence[str] = ()) -> DataFrame:
    """Unwrap landed API pages ``{"page": n, items_field: [...]}`` into typed rows.

    Items are read with their fields as text where listed in ``time_fields``
    (ISO times with a trailing Z) and converted afterwards; omitted fields
    become null.
    """
    item_fields = [T.StructField(f.name, T.StringType() if f.name in time_fields else f.dataType, True)
                   for f in schema.fields]
    page = T.StructType([T.StructField("page", T.LongType()),
                         T.StructField(items_field, T.ArrayType(T.StructType(item_fields)))])
    pages = spark.read.schema(page).option("multiLine", True).json(path)
    items = pages.select(F.explode(items_field).alias("i")).select("i.*")
    return items.select(*[(parse_iso_utc(f.name) if f.name in time_fields else F.col(f.name)).alias(f.name)
                          for f in schema.fields])


def read_utf16_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";") -> DataFrame:
    """Headerless UTF-16LE exports (byte-order mark allowed); short rows padded with nulls."""
    return (spark.read.schema(schema).option("sep", sep).option("header", False)
            .option("encoding", "UTF-16LE").option("multiLine", True).option("mode", "PERMISSIVE")
            .option("timestampNTZFormat", TS_FORMAT).csv(path))


def _unzip_records(fields: Sequence[str], rows_per_frame: int = 20_000):
    """Task that streams the CSV members of ZIP archives as text columns, matched by header."""
    def unzip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as z:
                    for member in z.namelist():
                        with io.TextIOWrapper(z.open(member), encoding="utf-8-sig", newline="") as text:
                            records = csv.DictReader(text)
                            while block := list(itertools.islice(records, rows_per_frame)):
                                yield pd.DataFrame([[path, *(r.get(f) or None for f in fields)] for r in block],
                                                   columns=["_archive", *fields], dtype=object)
    return unzip


def read_zipped_csv(spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*.zip") -> DataFrame:
    """Rows of every CSV inside every ZIP archive, tagged with the archive's
    date (``yyyyMMdd`` prefix of its name) and feed (the rest of the name).

    Each task unpacks whole archives record by record, so quoted values may
    hold line breaks and columns may come in any order; Spark casts them to the
    declared types.  Columns missing from a header are null.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "content")
    fields = schema.fieldNames()
    records = archives.mapInPandas(_unzip_records(fields), ", ".join(f"`{f}` string" for f in ["_archive", *fields]))
    name = F.regexp_extract("_archive", r"([^/]+)\.zip$", 1)
    return records.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields],
                          F.try_to_date(F.substring(name, 1, 8), "yyyyMMdd").alias("archive_date"),
                         F.regexp_extract(name, r"^\d{8}_(.*)$", 1).alias("feed"))


def pending_links(pages: DataFrame, landed_days: DataFrame, suffix: str = ".zip",
                  html_col: str = "html") -> DataFrame:
    """Archive links in index pages whose ``yyyyMMdd`` token has not landed yet.

    ``landed_days`` has one ``day`` date column.  Returns link, day and feed
    (the text after the token's underscore, up to the suffix).
    """
    hrefs = pages.select(F.explode(F.regexp_extract_all(html_col, F.lit(r'href="([^"]+)"'), 1)).alias("link"))
    zips = hrefs.filter(F.lower("link").endswith(suffix.lower())).distinct()
    token = F.regexp_extract("link", r"(\d{8})", 1)
    tagged = zips.withColumn("day", F.try_to_date(token, "yyyyMMdd")).withColumn(
        "feed", F.regexp_extract("link", r"\d{8}_([^/]*?)\.(?i:" + suffix.lstrip(".") + r")$", 1))
    return tagged.join(landed_days.select("day").distinct(), "day", "left_anti").select("link", "day", "feed")


def compacted_days(spark: SparkSession, dst: str, day_col: str = "file_date") -> DataFrame:
    """Days already present in the compacted table (partition values only)."""
    try:
        return spark.read.parquet(dst).select(day_col).distinct()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], T.StructType([T.StructField(day_col, T.DateType())]))
        raise


def compact_daily(raw: DataFrame, dst: str, day: str = "file_date", feed_col: str = "feed") -> DataFrame:
    """Append every not yet compacted day of ``raw`` to ``dst`` as one file per day.

    Returns one summary row per newly written day (rows, distinct feeds),
    checkpointed before the write so it still describes this run afterwards.
    Rerunning writes nothing new because written days are skipped.
    """
    spark = raw.sparkSession
    todo = raw.join(compacted_days(spark, dst, day), day, "left_anti")
    summary = todo.groupBy(day).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(feed_col).alias("feeds"))
    summary = summary.checkpoint(eager=True)
    todo.drop(feed_col).repartition(day).write.mode("append").partitionBy(day).parquet(dst)
    return summary


def _leaves(schema: T.StructType, above: str = "") -> list[tuple[str, T.StructField]]:
    return [leaf for f in schema for leaf in (
        _leaves(f.dataType, f"{above}`{f.name}`.") if isinstance(f.dataType, T.StructType) else [(f"{above}`{f.name}`", f)])]


def _as_text(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, _as_text(f.dataType) if isinstance(f.dataType, T.StructType) else T.StringType())
                         for f in schema])


def read_xml_records(spark: SparkSession, path: str, row_tag: str, schema: T.StructType) -> DataFrame:
    """One row per ``<row_tag>`` element of the XML responses below ``path``, nested values as columns of their own.

    Values take the types that ``schema`` declares; blank ones are null.
    ``damaged`` marks records with a value that does not fit its type: that
    value is null, the others stay, and ``raw`` keeps the record as XML.  A
    response that is no valid XML gives a damaged row with its text.
    """
    names = [f.name for f in schema]
    records = (spark.read.format("xml").option("rowTag", row_tag).option("ignoreSurroundingSpaces", False)
               .option("columnNameOfCorruptRecord", "_unreadable")
               .schema(T.StructType([*_as_text(schema), T.StructField("_unreadable", T.StringType())])).load(path))
    typed, misfits = [], F.col("_unreadable").isNotNull()
    for name, field in _leaves(schema):
        text = F.when(F.trim(name) != "", F.col(name))
        value = text.try_cast(field.dataType)
        typed.append(value.alias(field.name))
        misfits |= text.isNotNull() & value.isNull()
    raw = F.coalesce("_unreadable", F.to_xml(F.struct(*names), {"rowTag": row_tag}))
    return records.select(*typed, misfits.alias("damaged"), F.when(misfits, raw).alias("raw"))
