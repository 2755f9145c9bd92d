"""Buying reports against plain loops over all rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, groupby

from conftest import data_root

from orderstar.operators import messages
from orderstar.plans import buying, jobs
from orderstar.sources import tables


def test_a_price_period_is_a_run_of_equal_prices(spark):
    folder = f"{data_root()}/odd"
    decoded = messages.decode_orders(tables.read_messages(spark, folder)).collect()
    lines = defaultdict(list)
    for r in decoded:
        if r.failed_stage is None:
            lines[r.product_id].append(r)
    wanted = {}
    for product, rows in lines.items():
        rows.sort(key=lambda r: (r.order_timestamp, r.seq))
        cents = lambda r: int(r.price * 100 + (1 if r.price >= 0 else -1) * type(r.price)("0.5"))
        runs = [list(run) for _, run in groupby(rows, key=cents)]
        for i, run in enumerate(runs):
            end = runs[i + 1][0].order_timestamp if i + 1 < len(runs) else None
            units = sum(r.quantity for r in run)
            days = (end - run[0].order_timestamp).total_seconds() / 86400 if end else 0
            wanted[product, i + 1] = (
                cents(run[0]), run[0].order_timestamp, end, len(run), units,
                sum(r.total_amount for r in run), round(units / days, 9) if days else None,
            )
    found = {
        (r.product_id, r.period): (
            int(r.price * 100), r.start_at, r.end_at, r.line_count, r.units, r.sales,
            None if r.units_per_day is None else round(r.units_per_day, 9),
        )
        for r in jobs.sales_by_price_period(spark, folder).collect()
    }
    assert found == wanted
    assert any(period > 1 for _, period in found)


def test_large_orders_are_paired_in_slices(spark):
    held = {"big": range(40), "small": (1, 2), "single": (3,), "again": (2, 1, 39)}
    rows = [(o, f"p{p:02}") for o, products in held.items() for p in products] * 2 + [("small", None)]
    facts = spark.createDataFrame(rows, "order_id string, product_id string")
    together = Counter(pair for products in held.values() for pair in combinations(sorted(f"p{p:02}" for p in products), 2))
    alone = Counter(f"p{p:02}" for products in held.values() for p in products)
    for paired in (3, buying.PAIRED_PRODUCTS):
        found = buying.products_bought_together(facts, paired).collect()
        assert {(r.product_a, r.product_b): r.orders_together for r in found} == together
        assert len(found) == len(together)
        for r in found:
            assert (r.orders_a, r.orders_b) == (alone[r.product_a], alone[r.product_b])
            assert abs(r.lift - r.orders_together * 4 / (r.orders_a * r.orders_b)) < 1e-12


def test_pairs_are_found_in_one_read_of_the_facts(spark):
    found = buying.products_bought_together(tables.read_facts(spark, f"{data_root()}/odd"))
    found.collect()
    final_plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1


def test_cohort_laws(spark):
    found = buying.customer_cohort_retention(tables.read_facts(spark, f"{data_root()}/odd")).collect()
    used = tables.read_facts(spark, f"{data_root()}/odd").where("customer_id is not null and order_timestamp is not null")
    starts = [r for r in found if r.months_since == 0]
    assert {r.cohort_month for r in starts} == {r.cohort_month for r in found}
    assert all(r.retention == 1 for r in starts)
    assert sum(r.cohort_customers for r in starts) == used.select("customer_id").distinct().count()
