"""Repaired facts, recovered sales, standard labels, anonymous customers, assembled orders and forecasts."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from conftest import data_root, sf_dir

from orderstar import schemas as S
from orderstar.operators import dimensions, messages, repairs
from orderstar.plans import buying, jobs, reports
from orderstar.sources import tables
from orderstar.sources.warehouse import StarWarehouse
from orderstar.streaming import jobs as stream_jobs


def odd() -> str:
    return f"{data_root()}/odd"


@pytest.fixture(scope="module")
def decoded(spark):
    """Every message of the small log with unusual rows, decoded."""
    return messages.classify_messages(tables.read_messages(spark, odd())).collect()


def test_reloaded_lines_go_and_equal_lines_of_one_order_stay(spark, scratch_dir):
    day = dt.datetime(2025, 1, 1)
    loads = {
        "pair": [0, 3],  # two equal lines of one order
        "reload": [0, 3, 60, 90_000, 90_000],
        "copies": [5, 5, 5],
        "undated": [None, None, 7],
        "single": [0],
    }
    rows = [
        (order, None, "c", None, None, 1, None, None if s is None else day + dt.timedelta(seconds=s))
        for order, seconds in loads.items()
        for s in seconds
    ]
    wh = StarWarehouse(spark, scratch_dir)
    wh.write_facts(spark.createDataFrame(rows, S.FACT_ORDERS).selectExpr("*", "null AS seq"), 1)
    found = {r.order_id: (r.first_loaded_at, r.kept_rows, r.removed_rows) for r in jobs.remove_reloaded_facts(wh, 2).collect()}
    seven = day + dt.timedelta(seconds=7)
    assert found == {"reload": (day, 2, 3), "copies": (day + dt.timedelta(seconds=5), 1, 2), "undated": (seven, 2, 1)}
    assert Counter(r.order_id for r in wh.facts().collect()) == {"pair": 2, "reload": 2, "copies": 1, "undated": 2, "single": 1}
    assert wh.read("removed_facts").count() == 6
    assert jobs.remove_reloaded_facts(wh, 3).count() == 0
    wh.write_facts(wh.facts().limit(1).selectExpr("*", "null AS seq"), 4)  # later loads add to the repaired table
    assert wh.facts().count() == 9


def test_reloads_are_found_in_one_read_of_the_facts(spark):
    found = repairs.find_reloads(tables.read_facts(spark, odd()))
    found.collect()
    final_plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1


def test_every_copy_of_a_row_is_written_out(spark):
    copies = {"one": 1, "a run": repairs.COPIES_AT_ONCE, "more": repairs.COPIES_AT_ONCE + 1, "many": 2_500, None: 2}
    rows = spark.createDataFrame(list(copies.items()), "order_id string, copies bigint")
    assert Counter(r.order_id for r in repairs.each_copy(rows).collect()) == copies


def test_a_repair_replaces_facts_that_the_star_extends(spark, scratch_dir):
    wh = StarWarehouse(spark, scratch_dir, odd())
    before = wh.facts().count()
    removed = sum(r.removed_rows for r in jobs.remove_reloaded_facts(wh, 1).collect())
    assert removed > 0 and wh.facts().count() == before - removed


def test_labels_take_their_most_frequent_spelling(spark):
    regions = ["North", "north ", "North", "\u00a0NORTH", "South\u2003 East", "south east", "\u00c9st", "\u00e9st", "Est", None, ""]
    customers = spark.createDataFrame([(r, i) for i, r in enumerate(regions)], "customer_region string, row int")
    products = spark.createDataFrame([("north",), ("North",)], "category string")
    spellings = repairs.label_spellings(customers, products)
    found = {(r.attribute, r.spelling): (r.standard, r.dimension_rows) for r in spellings.collect()}
    standard = {
        "North": "North", "north ": "North", "\u00a0NORTH": "North", "South\u2003 East": "South\u2003 East",
        "south east": "South\u2003 East", "\u00c9st": "\u00c9st", "\u00e9st": "\u00c9st", "Est": "Est", "": "",
    }
    wanted = {("customer_region", s): (to, regions.count(s)) for s, to in standard.items()}
    assert found == wanted | {("category", "north"): ("North", 1), ("category", "North"): ("North", 1)}
    changed = repairs.with_standard_labels(customers, "customer_region", spellings)
    assert {r.row: r.customer_region for r in changed.collect()} == {i: standard.get(r) for i, r in enumerate(regions)}
    assert changed.columns == customers.columns


def test_stored_labels_have_one_spelling_each(spark, scratch_dir):
    wh = StarWarehouse(spark, scratch_dir)
    wh.import_star(odd(), only=(tables.CUSTOMERS, tables.PRODUCTS))
    log = messages.decode_orders(tables.read_messages(spark, odd()))
    merged = dimensions.customer_upsert(wh.customers(with_arrival=True), log, jobs.DEFAULT_LOAD_TS)
    wh.write(tables.CUSTOMERS, merged, 1)
    rows = wh.customers().count()
    first = jobs.standardise_stored_labels(wh, 2).collect()
    assert any(r.spelling != r.standard for r in first)
    again = jobs.standardise_stored_labels(wh, 3).collect()
    assert again and all(r.spelling == r.standard for r in again)
    assert wh.customers().count() == rows


def test_recovered_sales_equal_a_search_through_all_messages(spark, scratch_dir, decoded):
    shown = defaultdict(list)
    for r in decoded:
        if r.failed_stage is None:
            shown[r.product_id].append((r.order_timestamp, r.seq, r.price))
    wanted = {}
    for r in decoded:
        ids = (r.order_id, r.customer_id, r.product_id)
        if r.failed_stage not in ("customer", "product", "fact") or None in (*ids, r.order_timestamp, r.quantity):
            continue
        earlier = [s for s in shown[r.product_id] if s[0] <= r.order_timestamp]
        price = r.price if r.price is not None else max(earlier)[2] if earlier else None
        if max(map(len, ids)) <= 50 and price is not None:
            amount = (price * r.quantity).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if abs(amount) < 10**8:
                wanted[r.seq] = (price, "own" if r.price is not None else "earlier", amount)
    wh = StarWarehouse(spark, scratch_dir)
    classified = messages.classify_messages(tables.read_messages(spark, odd()))
    wh.write("quarantine", messages.rejected_orders(classified), 1)
    recovered = jobs.recover_into(wh, classified, 2, dt.datetime(2026, 7, 1)).collect()
    assert {r.seq: (r.price, r.price_source, r.total_amount) for r in recovered} == wanted
    assert {source for _, source, _ in wanted.values()} == {"own", "earlier"}
    assert {r.seq for r in wh.loaded_facts(2).collect()} == set(wanted)
    rejected = {r.seq for r in decoded if r.failed_stage is not None}
    assert {r.seq for r in wh.quarantine().collect()} == rejected - set(wanted)


def test_reports_do_not_change_when_dormant_customers_lose_their_identity(spark, scratch_dir, decoded):
    star = jobs.star(spark, odd())
    log = messages.decode_orders(tables.read_messages(spark, odd()))
    before = dt.datetime(2025, 6, 1)
    wh = StarWarehouse(spark, scratch_dir)
    found = jobs.anonymise_into(wh, star[tables.FACTS], star[tables.CUSTOMERS], log, before).collect()

    last, held = {}, Counter()
    for r in star[tables.FACTS].collect():
        held[r.customer_id] += 1
        if r.order_timestamp is not None:
            last[r.customer_id] = max(last.get(r.customer_id, r.order_timestamp), r.order_timestamp)
    heard = {r.customer_id for r in decoded}
    in_dimension = Counter(r.customer_id for r in star[tables.CUSTOMERS].collect())
    wanted = {
        (c, at, held[c], in_dimension[c]) for c, at in last.items() if c is not None and at < before and c not in heard
    }
    assert wanted and {tuple(r) for r in found} == wanted and len(found) == len(wanted)

    gone = {r.customer_id for r in found}
    facts, customers = wh.facts().collect(), wh.customers().collect()
    assert not gone & {r.customer_id for r in [*facts, *customers]}
    new = {r.customer_id for r in facts} - set(held)
    assert len(new) == len(gone)
    assert all(r.customer_name is None for r in customers if r.customer_id in new)

    def report(facts, customers):
        rows = reports.monthly_sales_all_months(facts, star[tables.DATES], star[tables.PRODUCTS], customers).collect()
        return Counter(map(tuple, rows))

    assert report(wh.facts(), wh.customers()) == report(star[tables.FACTS], star[tables.CUSTOMERS])


@pytest.mark.parametrize("batches", [None, 3])
def test_orders_hold_all_their_lines_however_they_arrive(spark, decoded, batches):
    lines = defaultdict(list)
    for r in sorted((r for r in decoded if r.failed_stage is None), key=lambda r: r.seq):
        lines[r.order_id, r.customer_id].append(r)
    found = stream_jobs.stream_order_assembly(spark, odd(), batches).collect()
    assert len(found) == len(lines)
    for r in found:
        held = lines[r.order_id, r.customer_id]
        assert [tuple(x) for x in r.lines] == [(x.seq, x.product_id, x.quantity, x.total_amount) for x in held]
        assert (r.ordered_at, r.line_count) == (min(x.order_timestamp for x in held), len(held))
        assert r.repeated_lines == len(held) - len({bytes(x.value) for x in held})
        assert (r.total_quantity, r.order_value) == (sum(x.quantity for x in held), sum(x.total_amount for x in held))


@pytest.mark.parametrize("as_of", [dt.datetime(2025, 4, 1), dt.datetime(2025, 9, 1)])
def test_forecasts_beat_the_last_period(spark, as_of):
    facts = tables.read_facts(spark, sf_dir("sf0.1")).cache()
    end = as_of + dt.timedelta(days=30)
    sold = facts.where(f"order_timestamp >= timestamp_ntz'{as_of}' AND order_timestamp < timestamp_ntz'{end}'")
    real = {r[0]: r[1] for r in sold.groupBy("product_id").sum("quantity").collect()}
    found = buying.demand_forecast(facts, as_of).collect()
    total = sum(real.get(r.product_id, 0) for r in found)
    missed = sum(abs(r.forecast_units - real.get(r.product_id, 0)) for r in found)
    assert missed <= 0.9 * sum(abs(r.recent_units - real.get(r.product_id, 0)) for r in found)
    assert abs(sum(r.forecast_units for r in found) - total) <= 0.25 * total
    known = facts.where(f"order_timestamp < timestamp_ntz'{as_of}'")
    assert {r.product_id: r.recent_units for r in buying.demand_forecast(known, as_of).collect()} == {
        r.product_id: r.recent_units for r in found
    }


def test_forecast_periods_start_at_the_given_time_of_day(spark):
    noon = dt.datetime(2025, 3, 31, 12)
    ages = [(0, 1), (1, 2), (30 * 86_400, 4), (30 * 86_400 + 1, 8), (-1, 16)]
    rows = [("p", noon - dt.timedelta(seconds=s), q) for s, q in ages] + [("back", dt.datetime(2025, 3, 2), -5)]
    facts = spark.createDataFrame(rows, "product_id string, order_timestamp timestamp_ntz, quantity bigint")
    found = {r.product_id: r for r in buying.demand_forecast(facts, noon).collect()}
    assert found["p"].recent_units == 6
    assert found["p"].forecast_units == pytest.approx((6 + 0.7 * 8) / 1.7)
    assert (found["back"].recent_units, found["back"].forecast_units) == (-5, 0.0)
