"""Reshaping operators: header clean-up, empty columns, recodes, parent
inheritance, code hierarchies, id-remapped unions and date ranges."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_name(name: str) -> str:
    """'Fecha de Creación ' -> 'FechaDeCreacion': accents and punctuation
    removed, words PascalCased; a leading byte-order mark is dropped."""
    text = unicodedata.normalize("NFKD", name.replace("﻿", "")).encode("ascii", "ignore").decode()
    words = re.split(r"[^0-9A-Za-z]+", text)
    return "".join(w[:1].upper() + w[1:] for w in words if w)


def clean_names(df: DataFrame, renames: dict[str, str] | None = None,
                order: Sequence[str] | None = None) -> DataFrame:
    """PascalCase every header, apply explicit renames, optionally reorder."""
    renames = renames or {}
    mapping = {c: renames.get(c, clean_name(c)) for c in df.columns}
    out = df.withColumnsRenamed(mapping)
    return out.select(*order) if order else out


def empty_columns(df: DataFrame) -> list[str]:
    """Names of all-null columns, found with one aggregate pass."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    return [c for i, c in enumerate(df.columns) if counts[f"c{i}"] == 0]


def drop_empty_columns(df: DataFrame) -> DataFrame:
    return df.drop(*empty_columns(df))


def recode(c: str | Column, mapping: dict, default=None) -> Column:
    """Exact value map (codes, yes/no flags, per-source ids); unmapped values
    get ``default`` (null by default)."""
    m = F.create_map(*[F.lit(v) for kv in mapping.items() for v in kv])
    x = F.col(c) if isinstance(c, str) else c
    hit = F.try_element_at(m, x)
    return hit if default is None else F.coalesce(hit, F.lit(default))


def inherit_from_parent(df: DataFrame, id_col: str, parent_col: str, cols: Sequence[str],
                        zero_is_null: Sequence[str] = ()) -> DataFrame:
    """Children take the parent's non-null value of ``cols`` where their own is
    null (values in ``zero_is_null`` count as null when 0).  One self join."""
    def own(c: str) -> Column:
        return F.when(F.col(c) != 0, F.col(c)) if c in zero_is_null else F.col(c)
    parents = df.select(F.col(id_col).alias("_pid"), *[own(c).alias(f"_p_{c}") for c in cols])
    j = df.join(parents, F.col(parent_col) == F.col("_pid"), "left")
    for c in cols:
        j = j.withColumn(c, F.coalesce(own(c), F.col(f"_p_{c}")))
    return j.drop("_pid", *[f"_p_{c}" for c in cols])


def prefix_hierarchy(df: DataFrame, code: str, names: DataFrame, widths: Sequence[int],
                     names_code: str = "code", names_name: str = "name") -> DataFrame:
    """Name each level of a code by its first ``widths[i]`` characters (e.g.
    account classes 1, 2, 4 and 6 digits), looking names up in ``names``."""
    out = df
    for i, w in enumerate(widths, start=1):
        level = names.select(F.col(names_code).alias(f"level{i}_code"), F.col(names_name).alias(f"level{i}_name"))
        out = (out.withColumn(f"level{i}_code", F.when(F.length(code) >= w, F.substring(code, 1, w)))
               .join(level, f"level{i}_code", "left"))
    return out


def union_distinct(frames: Sequence[DataFrame], id_maps: Sequence[dict | None] = (),
                   id_col: str | None = None) -> DataFrame:
    """Distinct union by name; ``id_maps[i]`` remaps ``id_col`` of frame i
    (e.g. the second ledger's company ids) before the union."""
    out = None
    for i, f in enumerate(frames):
        m = id_maps[i] if i < len(id_maps) else None
        if m and id_col:
            f = f.withColumn(id_col, recode(id_col, m, None).cast(f.schema[id_col].dataType))
        out = f if out is None else out.unionByName(f, allowMissingColumns=True)
    return out.distinct()


def date_ranges(spark, start: dt.date, end: dt.date, step: str = "day") -> DataFrame:
    """Extraction ranges covering ``[start, end]``: one per day, year or two
    months; the last range is cut at ``end``."""
    unit = {"day": "INTERVAL 1 DAY", "year": "INTERVAL 1 YEAR", "two_months": "INTERVAL 2 MONTH"}[step]
    starts = F.when(F.lit(start) <= F.lit(end), F.sequence(F.lit(start), F.lit(end), F.expr(unit)))
    s = spark.range(1).select(F.explode(starts).alias("range_start"))
    nxt = F.date_add(F.add_months("range_start", {"day": 0, "year": 12, "two_months": 2}[step]),
                     1 if step == "day" else 0)
    return s.select("range_start", F.least(F.date_sub(nxt, 1), F.lit(end)).alias("range_end"))


def flatten_records(df: DataFrame, path: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Flatten nested arrays of structs level by level (e.g. unit > charger >
    connector), keeping the ``keep`` parent fields on every child row; a
    parent without children keeps one row with null child fields."""
    out = df.select(*keep, F.col(path[0]).alias("_node"))
    parents = list(keep)
    for level, field in enumerate(path[1:], start=1):
        node_fields = [f for f in out.schema["_node"].dataType.elementType.fieldNames() if f != field]
        out = out.select(*parents, F.explode_outer("_node").alias("_item"))
        prefix = path[level - 1]
        out = out.select(*parents, *[F.col(f"_item.{f}").alias(f"{prefix}_{f}") for f in node_fields],
                         F.col(f"_item.{field}").alias("_node"))
        parents += [f"{prefix}_{f}" for f in node_fields]
    last = path[-1]
    leaf = out.select(*parents, F.explode_outer("_node").alias("_item"))
    leaf_fields = leaf.schema["_item"].dataType.fieldNames()
    return leaf.select(*parents, *[F.col(f"_item.{f}").alias(f"{last}_{f}") for f in leaf_fields])


def enrich_from_cache(df: DataFrame, cache: DataFrame, key: str, fields: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Attach cached values (e.g. coordinates of a normalized address) and
    list the distinct keys the cache does not hold yet, to be looked up."""
    cached = cache.select(key, *fields).dropDuplicates([key])
    enriched = df.join(cached, key, "left")
    todo = df.select(key).filter(F.col(key).isNotNull()).distinct().join(cached.select(key), key, "left_anti")
    return enriched, todo


def transpose_series(report: DataFrame, label_col: str, month_cols: Sequence[str], month_format: str = "yyyy-MM",
                     value_name: str = "value") -> DataFrame:
    """A report with months across (one column per month) as a dated series:
    one row per label and month, the month parsed from the column header."""
    long = report.unpivot([label_col], list(month_cols), "_month", value_name)
    return long.select(label_col, F.try_to_date("_month", month_format).alias("month"), value_name)


def number_rows(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Sequence number, group size and a first / middle / last (or only) label."""
    from pyspark.sql import Window
    w = Window.partitionBy(*by).orderBy(*order)
    size = F.count(F.lit(1)).over(Window.partitionBy(*by))
    n = F.row_number().over(w)
    out = df.withColumn("seq", n).withColumn("group_size", size)
    label = (F.when(F.col("group_size") == 1, "only").when(F.col("seq") == 1, "first")
             .when(F.col("seq") == F.col("group_size"), "last").otherwise("middle"))
    return out.withColumn("position", label)
