"""Parsing and labelling expressions for codes, numbers, dates and free text."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import blank_to_null, col_, fold_text

# Spanish month names and abbreviations (folded, upper case) with their numbers.
SPANISH_MONTHS = {
    "ENERO": 1, "FEBRERO": 2, "MARZO": 3, "ABRIL": 4, "MAYO": 5, "JUNIO": 6, "JULIO": 7,
    "AGOSTO": 8, "SEPTIEMBRE": 9, "SETIEMBRE": 9, "OCTUBRE": 10, "NOVIEMBRE": 11, "DICIEMBRE": 12,
    "ENE": 1, "FEB": 2, "MAR": 3, "ABR": 4, "MAY": 5, "JUN": 6, "JUL": 7, "AGO": 8, "SEP": 9,
    "SET": 9, "OCT": 10, "NOV": 11, "DIC": 12,
}

# Street-type abbreviations of addresses and their expansions (whole words only).
STREET_TYPES = {"CL": "CALLE", "CLL": "CALLE", "KR": "CARRERA", "CRA": "CARRERA", "KRA": "CARRERA",
                "AV": "AVENIDA", "AK": "AVENIDA CARRERA", "AC": "AVENIDA CALLE", "DG": "DIAGONAL",
                "TV": "TRANSVERSAL"}


def split_code(c: str | Column, sep: str, index: int) -> Column:
    """The ``index``-th (1-based) ``sep``-separated token of a code; null if absent."""
    return blank_to_null(F.split_part(col_(c), F.lit(sep), F.lit(index)))


def canonicalize(c: str | Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Ordered (case-insensitive regex, label) rules; the first match gives the
    label, unmatched text passes through unchanged."""
    x = col_(c)
    out = None
    for pattern, label in rules:
        hit = x.rlike("(?i)" + pattern)
        out = F.when(hit, F.lit(label)) if out is None else out.when(hit, F.lit(label))
    return x if out is None else out.otherwise(x)


def normalize_address(c: str | Column, city: str | None = None,
                      abbreviations: dict[str, str] | None = None) -> Column:
    """Upper-case, cut at the first comma, drop '#', expand street types as
    whole words and append the city."""
    abbreviations = abbreviations or STREET_TYPES
    x = F.upper(fold_text(F.substring_index(col_(c), ",", 1)))
    x = F.regexp_replace(F.regexp_replace(x, "#", " "), r"\s+", " ")
    for short, full in abbreviations.items():
        x = F.regexp_replace(x, rf"\b{short}\b\.?", full)
    x = blank_to_null(F.trim(x))
    return F.when(x.isNotNull(), F.concat_ws(", ", x, F.lit(city)) if city else x)


def parse_number(c: str | Column, decimal_comma: bool = False) -> Column:
    """Number from text with stray units or ids: keeps digits, sign and the
    decimal mark (thousands separators dropped); null when nothing parses."""
    x = F.trim(col_(c).cast("string"))
    if decimal_comma:
        x = F.regexp_replace(F.regexp_replace(x, r"\.", ""), ",", ".")
    else:
        x = F.regexp_replace(x, ",", "")
    x = F.regexp_extract(x, r"(-?\d+(?:\.\d+)?)", 1)
    return blank_to_null(x).try_cast("double")


def concat_key(*cols: str | Column) -> Column:
    """Integer surrogate key from the digits of several columns joined without
    a separator (callers must check that the widths make it unique)."""
    return F.concat(*[col_(c).cast("string") for c in cols]).try_cast("long")


def fixed_width(c: str | Column, width: int) -> Column:
    """A whole number as text of exactly ``width`` digits; a longer one raises an error instead of being cut."""
    text = col_(c).cast("string")
    return F.when(F.length(text) > width, F.raise_error(F.concat(F.lit(f"more than {width} digits: "), text)).cast("string")).otherwise(
        F.lpad(text, width, "0"))


def spreadsheet_date(c: str | Column) -> Column:
    """Date from a spreadsheet serial day number (day 1 = 1900-01-01, with the
    1900 leap-year quirk: serials from 61 on are counted from 1899-12-30)."""
    n = col_(c).try_cast("int")
    return F.when(n >= 61, F.date_add(F.lit("1899-12-30").cast("date"), n)).when(
        n >= 1, F.date_add(F.lit("1899-12-31").cast("date"), n))


def parse_date_any(c: str | Column, formats: Sequence[str] = ("dd/MM/yyyy", "yyyy-MM-dd", "d/MM/yyyy", "yyyyMMdd",
                                                                "yyyyMM")) -> Column:
    """First format that parses (day-first, ISO, ``yyyyMMdd``, ``yyyyMM``), else a
    spreadsheet serial number."""
    x = F.trim(col_(c).cast("string"))
    tries = [F.try_to_date(x, fmt) for fmt in formats]
    serial = F.when(x.rlike(r"^\d{1,5}$"), spreadsheet_date(x))
    return F.coalesce(*tries, serial)


def parse_spanish_datetime(c: str | Column) -> Column:
    """'15 de marzo de 2024 3:05 p. m.'-style text to ``timestamp_ntz``."""
    x = fold_text(c)
    day = F.regexp_extract(x, r"^(\d{1,2})", 1).try_cast("int")
    month_name = F.regexp_extract(x, r"^\d{1,2}\s*(?:DE\s+)?([A-Z]+)", 1)
    months = F.create_map(*[F.lit(v) for kv in SPANISH_MONTHS.items() for v in kv])
    month = F.try_element_at(months, month_name)
    year = F.regexp_extract(x, r"(\d{4})", 1).try_cast("int")
    hour = F.regexp_extract(x, r"(\d{1,2}):(\d{2})", 1).try_cast("int")
    minute = F.regexp_extract(x, r"(\d{1,2}):(\d{2})", 2).try_cast("int")
    pm = x.rlike(r"P\.?\s*M\.?")
    am = x.rlike(r"A\.?\s*M\.?")
    h = F.coalesce(hour, F.lit(0))
    h24 = F.when(pm & (h < 12), h + 12).when(am & (h == 12), 0).otherwise(h)
    return F.try_make_timestamp_ntz(year, month, day, h24, F.coalesce(minute, F.lit(0)), F.lit(0))


def band(c: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label by ascending lower edges: value >= edges[i] (and below the next
    edge) gets labels[i]; below the first edge or null gives null."""
    if len(edges) != len(labels):
        raise ValueError("one label per edge")
    x = col_(c)
    out = None
    for edge, label in sorted(zip(edges, labels), reverse=True):
        cond = x >= F.lit(edge)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def int_list(c: str | Column) -> Column:
    """Comma-separated integers as ``array<int>`` (blank items dropped)."""
    items = F.split(F.coalesce(col_(c), F.lit("")), ",")
    return F.filter(F.transform(items, lambda s: F.trim(s).try_cast("int")), lambda v: v.isNotNull())


def nested_field(json_text: str | Column, path: str) -> Column:
    """A scalar at a JSON path (``$.a.b`` or ``$.a[0]``) as text; blank is null."""
    return blank_to_null(F.get_json_object(col_(json_text), path))
