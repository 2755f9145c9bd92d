"""A seven-message order log loaded end to end, with every result worked out by hand.

The log is made up for the test: one repeated order, one timestamp with a
zone offset after the report time, one late arrival that still wins the
customer dimension, and one order on the exact lower bound of the trailing
window and before the calendar starts.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from orderstar import schemas as S
from orderstar.operators import audits, calendar, history, messages
from orderstar.plans import reports
from orderstar.plans.load import load_batch
from orderstar.sources.warehouse import StarWarehouse

LOG = [
    (1, "O1", "2025-04-05T10:00:00.250000Z", "C1", "Ada", "North", "P1", "Lamp", "Home", 10.00, 1),
    (2, "O2", "2025-04-06T11:00:00Z", "C2", "Bo", "South", "P2", "Pen", "Office", 2.50, 4),
    (3, "O3", "2025-04-20T09:00:00Z", "C1", "Ada", "East", "P1", "Lamp", "Home", 20.00, 3),
    (4, "O3", "2025-04-20T09:00:00Z", "C1", "Ada", "East", "P1", "Lamp", "Home", 20.00, 3),
    (5, "O4", "2025-04-30T23:30:00-05:00", "C2", "Bo", "South", "P2", "Pen", "Office", 2.50, 2),
    (6, "O5", "2025-04-10T08:00:00Z", "C1", "Ada L", "West", "P2", "Pen", "Office", 3.00, 1),
    (7, "O6", "2025-03-31T12:00:00Z", "C3", "Cy", "North", "P1", "Lamp", "Home", 20.00, 1),
]
AS_OF = dt.datetime(2025, 4, 30, 12, 0)
LOAD_TS = dt.datetime(2025, 5, 1)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    rows = []
    for seq, *fields in LOG:
        msg = dict(zip(S.MESSAGE_KEYS, fields))
        rows.append((seq, dt.datetime(2025, 5, 1, 0, 0, seq), json.dumps(msg).encode()))
    log = spark.createDataFrame(rows, S.MESSAGE_LOG)
    wh = StarWarehouse(spark, str(tmp_path_factory.mktemp("golden")))
    load_batch(wh, log, 1, LOAD_TS)
    cal = calendar.calendar_build(spark, dt.date(2025, 4, 1), 365)
    return log, wh, cal


def _round(rows, ndigits=6):
    return [tuple(round(x, ndigits) if isinstance(x, float) else x for x in r) for r in rows]


def test_dimensions(loaded):
    _, wh, _ = loaded
    assert sorted(tuple(r) for r in wh.customers().select("customer_id", "customer_name", "customer_region").collect()) == [
        ("C1", "Ada L", "West"), ("C2", "Bo", "South"), ("C3", "Cy", "North")
    ]
    assert sorted(tuple(r) for r in wh.products().select("product_id", "product_name", "category", "price").collect()) == [
        ("P1", "Lamp", "Home", Decimal("20.00")), ("P2", "Pen", "Office", Decimal("3.00"))
    ]


def test_amounts(loaded):
    _, wh, _ = loaded
    amounts = [r["total_amount"] for r in wh.loaded_facts(1).orderBy("seq").collect()]
    assert amounts == [Decimal(x) for x in ("10.00", "10.00", "60.00", "60.00", "5.00", "3.00", "20.00")]


def test_monthly_sales(loaded):
    _, wh, cal = loaded
    april = reports.monthly_sales(wh.facts(), cal, wh.products(), wh.customers(), 2025, 4)
    assert _round(tuple(r)[2:] for r in april.collect()) == [
        ("Home", "West", 2, 7, Decimal("130.00"), 43.333333),
        ("Office", "South", 2, 6, Decimal("15.00"), 7.5),
        ("Office", "West", 1, 1, Decimal("3.00"), 3.0),
    ]
    assert reports.monthly_sales(wh.facts(), cal, wh.products(), wh.customers(), 2025, 3).count() == 0


def test_top_repeat_customers(loaded):
    _, wh, _ = loaded
    top = reports.top_repeat_customers(wh.facts(), wh.customers(), AS_OF, 30, 5)
    assert _round(tuple(r) for r in top.collect()) == [
        ("C1", "Ada L", "West", 3, Decimal("133.00"), 33.25),
        ("C2", "Bo", "South", 2, Decimal("15.00"), 7.5),
        ("C3", "Cy", "North", 1, Decimal("20.00"), 20.0),
    ]


def test_product_sales_stats(loaded):
    _, wh, _ = loaded
    stats = reports.product_sales_stats(wh.facts(), wh.products())
    assert _round(tuple(r) for r in stats.collect()) == [
        ("P1", "Lamp", "Home", 8, 17.5),
        ("P2", "Pen", "Office", 7, 2.666667),
    ]


def test_multi_region(loaded):
    log, wh, _ = loaded
    assert reports.multi_region_customers(wh.facts(), wh.customers()).count() == 0
    lines = history.orders_as_of_history(messages.decode_orders(log))
    regions = {r["customer_region"] for r in lines.where("customer_id = 'C1'").collect()}
    assert regions == {"North", "West", "East"}


def test_region_history(loaded):
    log, _, _ = loaded
    regions = history.scd2_history(
        history.customer_events(messages.decode_orders(log)).where("customer_id = 'C1'"),
        "customer_id",
        ["customer_region"],
    )
    got = [(r["customer_region"], r["effective_date"].date(), r["end_date"]) for r in regions.orderBy("version").collect()]
    assert [(g[0], g[1]) for g in got] == [
        ("North", dt.date(2025, 4, 5)), ("West", dt.date(2025, 4, 10)), ("East", dt.date(2025, 4, 20))
    ]
    assert got[-1][2] is None


def test_key_violations(loaded, spark):
    _, wh, cal = loaded
    violations = audits.key_violations(
        {"fact_orders": wh.facts(), "dim_customer": wh.customers(), "dim_product": wh.products(), "dim_date": cal}
    )
    assert [tuple(r) for r in violations.collect()] == [("fact_orders", "O3", 2)]
