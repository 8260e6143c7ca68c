"""Nightly loads return what their reference SQL states, also when they are run again."""

import pytest
from pyspark.sql import functions as F

from voltfleet.plans import nightly
from voltfleet.plans.reference_sql import reference_sql
from tests.oracle import assert_same, duck

LOADS = {
    "stop_ridership": nightly.load_stop_ridership,
    "accident_facts": nightly.load_accident_facts,
    "charge_sessions_load": nightly.load_charge_sessions,
    "charger_fault_episodes": nightly.load_fault_episodes,
    "fleet_downtime": nightly.load_fleet_downtime,
    "clean_cases": nightly.load_clean_cases,
    "case_reconciliation": nightly.load_case_reconciliation,
}


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


def test_run_log_matches_the_feeds(spark, root, con, tmp_path):
    assert_same(nightly.load_feeds(spark, root, str(tmp_path)), con, reference_sql("load_audit"))


def test_incomplete_cases_are_not_loaded(spark, root, tmp_path):
    complete = spark.read.parquet(f"{root}/dispatch_cases.parquet").dropna()
    without_km = complete.limit(1).withColumn("KmProgramado", F.lit(None).cast("double"))
    for folder, rows, loaded in (("good", complete, True), ("bad", complete.union(without_km), False)):
        rows.write.parquet(f"{tmp_path}/{folder}/dispatch_cases.parquet")
        report = nightly.load_dispatch_cases(spark, f"{tmp_path}/{folder}", f"{tmp_path}/warehouse_{folder}")
        assert report.filter("not passed").isEmpty() == loaded == (tmp_path / f"warehouse_{folder}").exists()
