"""Electricity bills and what they make per bus."""

import pytest
from pyspark.sql import functions as F

from voltfleet.plans import costs, warranty
from voltfleet.plans.reference_sql import reference_sql
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("name, job", [("monthly_energy_bill", costs.monthly_energy_bill_job), ("bus_energy_cost", costs.bus_energy_cost_job)])
def test_matches_reference_sql(spark, root, name, job):
    assert_same(job(spark, root), duck(root), reference_sql(name))


def test_one_claim_per_form(spark, root):
    forms = spark.read.parquet(f"{root}/feed_records.parquet").filter("Fuente = 'warranty_forms'").select("warranty_forms.Archivo").distinct()
    claims = warranty.warranty_claims_job(spark, root)
    assert claims.count() == forms.count() == claims.filter("work_order is not null and claim_date is not null").count()
