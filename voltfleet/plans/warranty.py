"""Warranty claims from claim-form workbooks, dated by the file name when the
form's own date is missing or implausible."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import parse_date_any, parse_number
from ..functions.text import blank_to_null
from ..sources.tables import Tables, feed
from ..sources.workbooks import form_cells

# Cells of the warranty request form: field -> (row, column), 1-based.
CLAIM_FORM = {"form_date": (10, 5), "vehicle": (7, 5), "odometer": (10, 3), "system": (12, 3),
              "description": (16, 1), "request": (18, 1)}
MAX_FORM_LAG_DAYS = 5


def warranty_claims(forms: DataFrame, max_lag_days: int = MAX_FORM_LAG_DAYS) -> DataFrame:
    """One claim per form.  ``forms``: path plus the ``CLAIM_FORM`` fields as text.

    The claim date is the form date unless it is missing, later than the file
    date, or more than ``max_lag_days`` earlier; then the file-name date is used.
    """
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    file_date = F.try_to_date(F.regexp_extract("path", r"(\d{8})", 1), "yyyyMMdd")
    form_date = parse_date_any("form_date")
    lag = F.datediff(file_date, F.coalesce(form_date, file_date))
    claim_date = F.when(form_date.isNull() | (lag < 0) | (lag > max_lag_days), file_date).otherwise(form_date)
    vehicle = F.regexp_extract(F.regexp_replace("vehicle", "-", ""), r"(\d+)", 1)
    ot = F.regexp_extract(F.regexp_extract(name, r"_([^.]+)_", 1), r"(\d+)", 1)
    return forms.select(
        blank_to_null(ot).alias("work_order"), file_date.alias("file_date"), form_date.alias("form_date"),
        claim_date.alias("claim_date"), blank_to_null(vehicle).alias("vehicle_number"),
        F.col("system"), parse_number("odometer").alias("odometer"), "description", "request")


def warranty_claims_from_folder(spark: SparkSession, folder: str, sheet: str = "Warranty Request") -> DataFrame:
    return warranty_claims(form_cells(spark, folder, CLAIM_FORM, sheet=sheet))


def claim_forms(cells: DataFrame) -> DataFrame:
    """Claim forms from single workbook cells (file, row, column letter, value): one row per file with the form's fields."""
    fields = [F.max(F.when((F.col("Fila") == row) & (F.col("Columna") == chr(64 + column)), F.col("Valor"))).alias(name)
              for name, (row, column) in CLAIM_FORM.items()]
    return cells.groupBy(F.col("Archivo").alias("path")).agg(*fields)


def warranty_claims_job(spark: SparkSession, root: str) -> DataFrame:
    return warranty_claims(claim_forms(feed(Tables(spark, root).feed_records, "warranty_forms")))
