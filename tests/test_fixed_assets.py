"""Depreciation plans, book values and budgets."""

import datetime as dt
from decimal import Decimal

from voltfleet.plans import fixed_assets

ASSETS = "company_id int, asset string, acquired date, cost double, salvage double, life_months int"
MOVES = "company_id int, asset string, movement_id long, posted date, amount double"


def _book(spark):
    assets = spark.createDataFrame([(1, "bus", dt.date(2023, 1, 31), 100.0, 0.0, 3), (1, "new", dt.date(2023, 6, 2), 50.0, None, 12),
                                    (1, "later", dt.date(2024, 1, 1), 9.0, 0.0, 5), (2, "odd", None, 10.0, 0.0, 5)], ASSETS)
    moves = [(1, "bus", 1, dt.date(2023, 2, 28), -33.33), (1, "bus", 1, dt.date(2023, 2, 28), -33.33), (1, "bus", 2, dt.date(2023, 4, 1), -60.0),
             (1, "bus", 3, dt.date(2022, 12, 1), 5.0), (1, "none", 4, dt.date(2023, 2, 1), -7.0), (1, "bus", 5, dt.date(2023, 9, 1), -1.0)]
    return fixed_assets.asset_book(fixed_assets.depreciation_schedule(assets, dt.date(2023, 6, 15)), spark.createDataFrame(moves, MOVES))


def test_every_month_closes_with_opening_plus_movements(spark):
    rows = sorted(_book(spark).collect())
    bus = [r for r in rows if r.asset == "bus"]
    assert [float(r.planned_value) for r in bus] == [100, 66.67, 33.33, 0, 0, 0]
    assert [float(r.closing_value) for r in bus] == [105, 71.67, 71.67, 11.67, 11.67, 11.67]
    assert [r.asset for r in rows if r.asset != "bus"] == ["new"]
    before = Decimal(0)
    for r in bus:
        assert r.opening_value == before and r.opening_value + r.bought + r.posted == r.closing_value
        assert r.off_plan == r.closing_value - r.planned_value
        before = r.closing_value


def test_budgets_stand_beside_the_assets(spark):
    budgets = [(1, dt.date(2023, 6, 9), "fleet_km", 10.0), (1, dt.date(2023, 6, 1), "fleet_km", 5.0), (2, dt.date(2023, 6, 1), "cash_flow", 7.0)]
    facts = fixed_assets.asset_and_budget_facts(_book(spark), spark.createDataFrame(budgets, "company_id int, month date, kind string, amount double"))
    got = {(r.company_id, r.month.month): r for r in facts.collect()}
    assert len(got) == 7 and got[2, 6].assets is None and got[2, 6].cash_flow_budget == 7
    assert (got[1, 6].assets, got[1, 6].closing_value, got[1, 6].fleet_km_budget) == (2, Decimal("61.67"), 15)
