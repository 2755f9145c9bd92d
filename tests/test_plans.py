"""Plan checks: every batch job stays in the JVM and partitions its work."""

from __future__ import annotations

import json
import re

import pytest
from conftest import sf_dir

from orderstar.plans import history_jobs, jobs

PLANNED = {
    **{n: getattr(jobs, n) for n in [
        "monthly_sales", "monthly_sales_current", "monthly_sales_all_months", "monthly_sales_approx",
        "top_repeat_customers", "product_sales_stats", "multi_region_customers", "star_join_orders",
        "sales_by_period", "sales_rollup_periods", "holiday_calendar", "sales_by_day_type",
        "key_violations", "orphan_facts", "star_integrity_audit", "fact_change_feed",
        "decode_orders", "rejected_orders", "duplicate_messages", "unique_orders", "encode_orders",
    ]},
    **{n: getattr(history_jobs, n) for n in [
        "scd2_customer_history", "scd2_product_history", "scd3_product_price", "hybrid_customer_dimension",
        "hybrid_product_dimension", "customer_changes", "product_changes", "orders_as_of_history",
        "order_lines_product_as_of", "customers_as_of", "multi_region_at_order_time",
        "monthly_sales_at_order_time", "facts_at_order_time",
    ]},
}

PYTHON_OPERATORS = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")
PAIR_JOINS = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin")


def _plan_nodes(df):
    """Physical operators of ``df`` (before adaptive re-planning) as JSON objects."""
    return json.loads(df._jdf.queryExecution().sparkPlan().toJSON())


def _unpartitioned_windows(df):
    return [n for n in _plan_nodes(df) if n["class"].endswith("WindowExec") and not n.get("partitionSpec")]


def _node_classes(df):
    return " ".join(n["class"] for n in _plan_nodes(df))


@pytest.mark.parametrize("name", sorted(PLANNED))
def test_plan_is_jvm_side_and_partitioned(spark, name):
    df = PLANNED[name](spark, sf_dir("sf0.001"))
    classes = _node_classes(df)
    assert not PYTHON_OPERATORS.search(classes), name
    assert not PAIR_JOINS.search(classes), name
    assert not _unpartitioned_windows(df), name


def test_report_scan_reads_only_needed_columns(spark):
    df = jobs.monthly_sales(spark, sf_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    fact_scan = [line for line in plan.splitlines() if "fact_orders" in line and "ReadSchema" in line]
    assert fact_scan and all("created_at" not in line for line in fact_scan)
    assert any("GreaterThanOrEqual(date_id" in line for line in fact_scan)


def test_checks_detect_what_they_look_for(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    frame = spark.range(10)
    unpartitioned = frame.withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert _unpartitioned_windows(unpartitioned)
    pairs = frame.crossJoin(frame.withColumnRenamed("id", "other"))
    assert PAIR_JOINS.search(_node_classes(pairs))
    udf = frame.select(F.udf(lambda x: x, "bigint")("id"))
    assert PYTHON_OPERATORS.search(_node_classes(udf))
