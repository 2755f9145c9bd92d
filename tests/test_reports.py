"""Reports and audits over the star tables, checked against their SQL statements."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from compare import assert_same_rows
from conftest import sf_dir

from orderstar.plans import jobs, reports, statements

FLOAT_COLUMNS = ("average_order_value", "average_price", "retention", "lift", "forecast_units")

CHECKED = [
    "monthly_sales",
    "monthly_sales_current",
    "monthly_sales_all_months",
    "top_repeat_customers",
    "product_sales_stats",
    "multi_region_customers",
    "star_join_orders",
    "sales_by_period",
    "sales_rollup_periods",
    "holiday_calendar",
    "sales_by_day_type",
    "calendar_top_up",
    "key_violations",
    "orphan_facts",
    "star_integrity_audit",
    "fact_change_feed",
    "duplicate_messages",
    "customer_cohort_retention",
    "products_bought_together",
    "repair_reloaded_facts",
    "demand_forecast",
]


def test_rollup_counts_orders_once_per_period_without_expanding_them(spark):
    day = lambda text: dt.date.fromisoformat(text)
    sold = [("a", "2024-01-31"), ("a", "2024-02-01"), ("a", "2024-01-31"), ("a", "2025-01-31"), ("b", "2024-02-01"), (None, "2024-02-01")]
    facts = spark.createDataFrame([(o, day(d), 1, Decimal("2.50")) for o, d in sold],
                                  "order_id string, date_id date, quantity long, total_amount decimal(10,2)")
    dates = facts.select("date_id").distinct()
    report = reports.sales_rollup_periods(facts, dates)
    got = {(r.grain, str(r.period_start)): (r.total_orders, r.total_quantity) for r in report.collect()}
    assert got == {
        ("all", "None"): (2, 6), ("year", "2024-01-01"): (2, 5), ("year", "2025-01-01"): (1, 1),
        ("quarter", "2024-01-01"): (2, 5), ("quarter", "2025-01-01"): (1, 1), ("month", "2024-01-01"): (1, 2),
        ("month", "2024-02-01"): (2, 3), ("month", "2025-01-01"): (1, 1), ("day", "2024-01-31"): (1, 2),
        ("day", "2024-02-01"): (2, 3), ("day", "2025-01-31"): (1, 1),
    }
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    expanded = plan[plan.index("Expand"):].splitlines()[0]
    assert "order_id" not in expanded  # only one row per day is expanded


def test_calendar_top_up_counts(spark):
    out = jobs.calendar_top_up(spark, sf_dir("sf0.01"))
    assert out.count() == 1363
    again = jobs.calendar.calendar_top_up(spark, out, jobs.DEFAULT_TOP_START, 365)
    assert again.count() == 1363


def test_monthly_sales_sorted(spark):
    rows = jobs.monthly_sales(spark, sf_dir("sf0.01")).collect()
    keys = [(r.category is None, r.category, r.customer_region is None, r.customer_region) for r in rows]
    assert keys == sorted(keys)


@pytest.mark.parametrize("grain", ["year", "quarter", "day"])
def test_sales_by_period_other_grains(spark, grain):
    path = sf_dir("sf0.01")
    sql = statements.statement("sales_by_period").replace("'month'", f"'{grain}'")
    if grain == "day":
        sql = sql.replace("CAST(date_trunc('month', f.date_id) AS DATE)", "f.date_id")
    else:
        sql = sql.replace("date_trunc('month'", f"date_trunc('{grain}'")
    assert_same_rows(jobs.sales_by_period(spark, path, grain), path, sql, FLOAT_COLUMNS)


def test_sales_by_period_rejects_unknown_grain(spark):
    with pytest.raises(ValueError):
        jobs.sales_by_period(spark, sf_dir("sf0.001"), "week")
