"""Dimension history checked against a brute-force, per-key Python build."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from conftest import data_root, sf_dir
from brute_force_decoder import decode

from orderstar.operators import history, messages
from orderstar.plans import history_jobs
from orderstar.sources import tables

FOLDERS = ["sf0.01", "odd"]


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _path(folder):
    return f"{data_root()}/odd" if folder == "odd" else sf_dir(folder)


def _decoded_rows(spark, folder):
    log = tables.read_messages(spark, _path(folder)).select("seq", "value").collect()
    out = []
    for r in log:
        d = decode(r["value"])
        d["seq"] = r["seq"]
        out.append(d)
    return out


def _brute_versions(rows, key, tracked, stages):
    events = defaultdict(list)
    for d in rows:
        if d["failed_stage"] in stages and d["order_timestamp"] is not None:
            vals = tuple(d[c] if c != "price" or d[c] is None else round_cents(d[c]) for c in tracked)
            events[d[key]].append((d["order_timestamp"], d["seq"], vals))
    out = {}
    for k, evs in events.items():
        evs.sort()
        versions = []
        for ts, seq, vals in evs:
            if not versions or versions[-1][1] != vals:
                versions.append([ts, vals, seq])
        rows_k = []
        for i, (ts, vals, seq) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            rows_k.append((k, *vals, i + 1, ts, end))
        out[k] = rows_k
    return out


def round_cents(d):
    from decimal import ROUND_HALF_UP, Decimal

    return d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


CUSTOMER_STAGES = (None, "product", "fact")
PRODUCT_STAGES = (None, "fact")


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    folder = request.param
    rows = _decoded_rows(spark, folder)
    return folder, rows, messages.decode_orders(tables.read_messages(spark, _path(folder)))


def test_customer_history(case):
    _, rows, decoded = case
    want = _sorted(r for v in _brute_versions(rows, "customer_id", ["customer_name", "customer_region"], CUSTOMER_STAGES).values() for r in v)
    got = _sorted(tuple(r) for r in history.customer_history(decoded).collect())
    assert got == want


def test_product_history(case):
    _, rows, decoded = case
    want = _sorted(r for v in _brute_versions(rows, "product_id", ["product_name", "category", "price"], PRODUCT_STAGES).values() for r in v)
    got = _sorted(tuple(r) for r in history.product_history(decoded).collect())
    assert got == want


def test_scd3_price(case):
    _, rows, decoded = case
    want = []
    for k, vs in _brute_versions(rows, "product_id", ["price"], PRODUCT_STAGES).items():
        cur = vs[-1]
        prev = vs[-2] if len(vs) > 1 else None
        want.append((k, cur[1], prev[1] if prev else None, cur[3] if prev else None))
    got = _sorted(tuple(r) for r in history.product_price_scd3(decoded).collect())
    assert got == _sorted(want)


def test_customer_changes(case):
    _, rows, decoded = case
    events = defaultdict(list)
    for d in rows:
        if d["failed_stage"] in CUSTOMER_STAGES and d["order_timestamp"] is not None:
            events[d["customer_id"]].append((d["order_timestamp"], d["seq"], d["customer_name"], d["customer_region"]))
    want = []
    for k, evs in events.items():
        evs.sort()
        for prev, cur in zip(evs, evs[1:]):
            for i, attr in ((2, "customer_name"), (3, "customer_region")):
                if prev[i] != cur[i]:
                    want.append((k, attr, cur[1], prev[i], cur[i], cur[0]))
    got = _sorted(tuple(r) for r in history.customer_changes(decoded).collect())
    assert got == _sorted(want)


def test_orders_as_of_history(case):
    _, rows, decoded = case
    versions = _brute_versions(rows, "customer_id", ["customer_name", "customer_region"], CUSTOMER_STAGES)
    want = []
    for d in rows:
        if d["failed_stage"] is None:
            t = d["order_timestamp"]
            match = [v for v in versions[d["customer_id"]] if v[4] <= t and (v[5] is None or t < v[5])]
            assert len(match) == 1
            v = match[0]
            want.append((d["seq"], d["order_id"], t, d["customer_id"], v[3], v[1], v[2]))
    got = _sorted(tuple(r) for r in history.orders_as_of_history(decoded).collect())
    assert got == _sorted(want)


def test_product_as_of(case):
    _, rows, decoded = case
    versions = _brute_versions(rows, "product_id", ["product_name", "category", "price"], PRODUCT_STAGES)
    want = []
    for d in rows:
        if d["failed_stage"] is None:
            t = d["order_timestamp"]
            match = [v for v in versions[d["product_id"]] if v[5] <= t and (v[6] is None or t < v[6])]
            assert len(match) == 1
            v = match[0]
            want.append((d["seq"], d["order_id"], t, d["product_id"], v[4], v[1], v[2], v[3]))
    got = _sorted(tuple(r) for r in history.order_lines_product_as_of(decoded).collect())
    assert got == _sorted(want)


def test_incremental_apply_equals_full(spark):
    path = sf_dir("sf0.01")
    full = _sorted(tuple(r) for r in history_jobs.scd2_customer_history(spark, path).collect())
    inc = _sorted(tuple(r) for r in history_jobs.scd2_incremental_apply(spark, path).collect())
    assert inc == full


def test_lower_median(spark):
    df = spark.range(1, 11).withColumnRenamed("id", "x")
    assert history_jobs.lower_median(df, "x") == 5
    assert history_jobs.lower_median(spark.range(1, 12).withColumnRenamed("id", "x"), "x") == 6


def test_customers_as_of(spark):
    hist = history.customer_history(messages.decode_orders(tables.read_messages(spark, sf_dir("sf0.01"))))
    t = dt.datetime(2026, 4, 1)
    got = history.customers_as_of(hist, t)
    assert got.count() == got.select("customer_id").distinct().count()
    for r in got.collect():
        assert r["version"] >= 1


def test_product_changes(case):
    _, rows, decoded = case
    events = defaultdict(list)
    for d in rows:
        if d["failed_stage"] in PRODUCT_STAGES and d["order_timestamp"] is not None:
            price = round_cents(d["price"]) if d["price"] is not None else None
            events[d["product_id"]].append((d["order_timestamp"], d["seq"], d["product_name"], d["category"], price))
    want = []
    for k, evs in events.items():
        evs.sort()
        for prev, cur in zip(evs, evs[1:]):
            for i, attr in ((2, "product_name"), (3, "category"), (4, "price")):
                if prev[i] != cur[i]:
                    old = None if prev[i] is None else str(prev[i])
                    new = None if cur[i] is None else str(cur[i])
                    want.append((k, attr, cur[1], old, new, cur[0]))
    got = _sorted(tuple(r) for r in history.product_changes(decoded).collect())
    assert got == _sorted(want)


def test_hybrid_customer_dimension(case):
    _, rows, decoded = case
    names = {}
    for d in sorted(rows, key=lambda d: d["seq"]):
        if d["failed_stage"] in CUSTOMER_STAGES:
            names[d["customer_id"]] = d["customer_name"]
    regions = _brute_versions(rows, "customer_id", ["customer_region"], CUSTOMER_STAGES)
    want = [(k, names[k], *v[1:]) for k, vs in regions.items() for v in vs]
    got = _sorted(tuple(r) for r in history.hybrid_customer_dimension(decoded).collect())
    assert got == _sorted(want)


def test_hybrid_product_dimension(case):
    _, rows, decoded = case
    latest = {}
    for d in sorted(rows, key=lambda d: d["seq"]):
        if d["failed_stage"] in PRODUCT_STAGES:
            latest[d["product_id"]] = (d["product_name"], d["category"])
    want = []
    for k, vs in _brute_versions(rows, "product_id", ["price"], PRODUCT_STAGES).items():
        cur, prev = vs[-1], (vs[-2] if len(vs) > 1 else None)
        want.append((k, *latest[k], cur[1], prev[1] if prev else None, cur[3] if prev else None))
    got = _sorted(tuple(r) for r in history.hybrid_product_dimension(decoded).collect())
    assert got == _sorted(want)


def test_join_as_of_matches_line_lookup(case):
    from orderstar.operators.ordered_scan import join_as_of

    _, _, decoded = case
    lines = messages.loadable(decoded).select("seq", "order_id", "order_timestamp", "customer_id")
    joined = join_as_of(
        lines, history.customer_history(decoded), "customer_id", "order_timestamp", "effective_date", "version",
        ["version", "customer_name", "customer_region"],
    )
    got = _sorted(tuple(r) for r in joined.collect())
    want = _sorted(tuple(r) for r in history.orders_as_of_history(decoded).collect())
    assert got == want


def test_join_as_of_brute_force(spark):
    from orderstar.operators.ordered_scan import join_as_of

    # Small made-up rows: a version opening before, at and after left rows,
    # two versions at one instant, a key without versions and a null key.
    t = lambda d, h=0: dt.datetime(2025, 1, d, h)
    right = spark.createDataFrame(
        [("a", t(1), 1, "x"), ("a", t(3), 2, "y"), ("a", t(3), 3, "z"), ("a", t(9, 5), 4, "w"), ("b", t(5), 1, "p")],
        "k string, eff timestamp_ntz, v int, val string",
    )
    left = spark.createDataFrame(
        [(1, "a", t(1)), (2, "a", t(2)), (3, "a", t(3)), (4, "a", t(9, 4)), (5, "a", t(20)),
         (6, "b", t(4)), (7, "b", t(5)), (8, "c", t(5)), (9, None, t(5)), (10, "a", None)],
        "id int, k string, ts timestamp_ntz",
    )
    got = {r["id"]: (r["v"], r["val"]) for r in join_as_of(left, right, "k", "ts", "eff", "v", ["v", "val"]).collect()}
    rights = [tuple(r) for r in right.collect()]
    for r in left.collect():
        cands = [x for x in rights if r["k"] is not None and r["ts"] is not None and x[0] == r["k"] and x[1] <= r["ts"]]
        best = max(cands, key=lambda x: (x[1], x[2])) if cands else None
        assert got[r["id"]] == ((best[2], best[3]) if best else (None, None)), r["id"]
    assert len(got) == left.count()


def test_one_customer_with_very_many_events_in_a_day(spark):
    from orderstar.operators.ordered_scan import mark_changes

    start = F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")
    events = spark.range(40_000).select(
        F.lit("C1").alias("customer_id"),
        (start + F.make_dt_interval(secs=F.col("id") * 2)).alias("order_timestamp"),
        F.col("id").alias("seq"),
        (F.col("id") / 10).cast("int").alias("region"),
    )
    marked = mark_changes(events, "customer_id", ["region"])
    assert "unboundedfollowing" not in marked._jdf.queryExecution().executedPlan().toString().lower()
    changes = marked.where("is_change").select("seq", "version", "order_timestamp", "next_change_at").orderBy("seq").collect()
    assert [(r.seq, r.version) for r in changes] == [(10 * i, i + 1) for i in range(4_000)]
    assert [r.next_change_at for r in changes] == [r.order_timestamp for r in changes[1:]] + [None]
