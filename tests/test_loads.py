"""Batch and streaming loads: staged writes, upserts, replays and their laws."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from conftest import data_root, sf_dir
from brute_force_decoder import decode

from orderstar import schemas as S
from orderstar.operators import facts, messages
from orderstar.plans import history_jobs, jobs, reports
from orderstar.plans.load import load_batch
from orderstar.sources import tables, topic
from orderstar.sources.warehouse import StarWarehouse
from orderstar.streaming import jobs as stream_jobs
from orderstar.streaming import loader

LOAD_TS = dt.datetime(2026, 7, 1)
ODD = "odd"


def _path(folder):
    return f"{data_root()}/odd" if folder == ODD else sf_dir(folder)


def _rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def batch_load(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("batch"))
    wh = StarWarehouse(spark, root)
    wh.import_star(_path(ODD))
    load_batch(wh, tables.read_messages(spark, _path(ODD)), 1, LOAD_TS)
    return wh


@pytest.fixture(scope="module")
def stream_load(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stream"))
    folder = os.path.join(root, "topic")
    topic.write_topic_folder(tables.read_messages(spark, _path(ODD)), folder, 3)
    wh = StarWarehouse(spark, os.path.join(root, "star"))
    wh.import_star(_path(ODD))
    stream_jobs.run_stream(spark, folder, loader.StarLoadHandler(wh), os.path.join(root, "cp"), "load_test", 1)
    return wh


def test_customer_upsert_brute_force(spark):
    path = _path(ODD)
    got = _rows(jobs.customer_upsert(spark, path, LOAD_TS))
    winners = {}
    for r in sorted(tables.read_messages(spark, path).collect(), key=lambda r: r["seq"]):
        d = decode(r["value"])
        if d["failed_stage"] in (None, "product", "fact"):
            winners[d["customer_id"]] = (d["customer_name"], d["customer_region"])
    want = []
    stored = set()
    for r in tables.read_customers(spark, path).collect():
        stored.add(r["customer_id"])
        if r["customer_id"] in winners:
            name, region = winners[r["customer_id"]]
            want.append((r["customer_id"], name, region, r["created_at"], LOAD_TS))
        else:
            want.append(tuple(r))
    for cid, (name, region) in winners.items():
        if cid not in stored:
            want.append((cid, name, region, LOAD_TS, LOAD_TS))
    assert got == sorted(want, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_batch_load_tables(spark, batch_load):
    path = _path(ODD)
    decoded = messages.decode_orders(tables.read_messages(spark, path))
    loaded = batch_load.loaded_facts(1)
    assert _rows(loaded) == _rows(facts.fact_rows(decoded, LOAD_TS))
    assert _rows(batch_load.customers()) == _rows(jobs.customer_upsert(spark, path, LOAD_TS))
    assert _rows(batch_load.products()) == _rows(jobs.product_upsert(spark, path, LOAD_TS))
    assert batch_load.facts().count() == tables.read_facts(spark, path).count() + loaded.count()
    assert _rows(batch_load.quarantine()) == _rows(jobs.rejected_orders(spark, path))
    dates = batch_load.dates()
    assert dates.count() == dates.select("date_id").distinct().count()
    assert loaded.join(dates, "date_id", "left_anti").count() == 0
    outcome = batch_load.outcomes().collect()[0]
    assert outcome["messages"] == sum(outcome[c] for c in ["loaded"] + [f"rejected_{s}" for s in S.STAGES])


def test_fact_month_read_is_exact(spark, batch_load):
    month = batch_load.read(tables.FACTS).where("order_month = '2026-04'")
    assert month.where("date_format(date_id, 'yyyy-MM') <> '2026-04'").count() == 0
    everything = batch_load.facts().where("date_format(date_id, 'yyyy-MM') = '2026-04'")
    assert month.count() == everything.count()


def test_stream_equals_batch(batch_load, stream_load):
    stamps = ("created_at", "updated_at")
    assert _rows(stream_load.facts(), stamps) == _rows(batch_load.facts(), stamps)
    assert _rows(stream_load.customers(), stamps) == _rows(batch_load.customers(), stamps)
    assert _rows(stream_load.products(), stamps) == _rows(batch_load.products(), stamps)
    assert _rows(stream_load.dates()) == _rows(batch_load.dates())
    assert _rows(stream_load.quarantine()) == _rows(batch_load.quarantine())
    batches = stream_load.outcomes()
    assert batches.count() == 3
    total = batches.groupBy().sum("messages", "loaded").collect()[0]
    assert total[0] == batch_load.outcomes().collect()[0]["messages"]


def test_replayed_batch_adds_nothing(spark, tmp_path):
    path = _path("sf0.001")
    wh = StarWarehouse(spark, str(tmp_path / "star"))
    wh.import_star(path)
    log = tables.read_messages(spark, path)
    load_batch(wh, log, 1, LOAD_TS)
    first = _rows(wh.facts())
    load_batch(wh, log, 1, LOAD_TS)
    assert _rows(wh.facts()) == first


def test_resume_after_stop_matches_batch(spark):
    path = _path("sf0.001")
    resumed = stream_jobs.stream_resume_after_stop(spark, path, batches=3, stop_in_batch=1)
    batch = jobs.star_load_batch(spark, path)
    assert _rows(resumed, ("created_at",)) == _rows(batch, ("created_at",))


def test_stream_quarantine_and_unique_orders(spark):
    path = _path("sf0.001")
    assert _rows(stream_jobs.stream_reject_quarantine(spark, path, batches=3)) == _rows(jobs.rejected_orders(spark, path))
    assert _rows(stream_jobs.stream_unique_orders(spark, path, batches=3)) == _rows(jobs.unique_orders(spark, path))


def test_stream_customer_history(spark):
    path = _path("sf0.001")
    got = _rows(stream_jobs.stream_customer_history(spark, path, batches=3))
    assert got == _rows(history_jobs.scd2_customer_history(spark, path))


def test_stream_monthly_sales_equals_report_over_loaded_star(spark, tmp_path):
    path = _path("sf0.001")
    got = _rows(stream_jobs.stream_monthly_sales(spark, path, batches=3))
    wh = StarWarehouse(spark, str(tmp_path / "star"))
    wh.import_star(path)
    load_batch(wh, tables.read_messages(spark, path), 1, LOAD_TS)
    want = _rows(reports.monthly_sales(wh.facts(), wh.dates(), wh.products(), wh.customers(), 2026, 4))
    assert got == want


def test_unique_orders_brute_force(spark):
    path = _path(ODD)
    known = {r["order_id"] for r in tables.read_facts(spark, path).select("order_id").collect()}
    first = {}
    for r in sorted(tables.read_messages(spark, path).collect(), key=lambda r: r["seq"]):
        d = decode(r["value"])
        if d["failed_stage"] is None and d["order_id"] not in known and d["order_id"] not in first:
            first[d["order_id"]] = (d["order_id"], r["seq"], d["order_timestamp"], d["customer_id"], d["product_id"],
                                    d["date_id"], d["quantity"], d["total_amount"])
    got = _rows(jobs.unique_orders(spark, path))
    assert got == sorted(first.values(), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_log_to_monthly_sales_uses_loaded_dates_only(spark):
    out = jobs.log_to_monthly_sales(spark, _path("sf0.01"))
    assert out.count() > 0
    assert {(r.year, r.month) for r in out.collect()} == {(2026, 4)}


def test_load_outcomes_sum_to_stage_counts(spark):
    path = _path("sf0.001")
    outcomes = stream_jobs.load_outcomes(spark, path, batches=3).collect()
    assert [r["batch_id"] for r in outcomes] == [0, 1, 2]
    for r in outcomes:
        assert r["messages"] == r["loaded"] + sum(r[f"rejected_{s}"] for s in S.STAGES)
    stages = {r["failed_stage"]: r["count"] for r in jobs.decode_orders(spark, path).groupBy("failed_stage").count().collect()}
    assert sum(r["loaded"] for r in outcomes) == stages.get(None, 0)
    for s in S.STAGES:
        assert sum(r[f"rejected_{s}"] for r in outcomes) == stages.get(s, 0)


def test_fact_changes_follow_load_ids(spark, batch_load):
    changes = batch_load.fact_changes(after_load=0)
    assert changes.count() == batch_load.loaded_facts(1).count()
    assert {r["change_type"] for r in changes.collect()} == {"INSERT"}
    assert batch_load.fact_changes(after_load=1).count() == 0


def test_views_answer_sql(spark, batch_load):
    names = batch_load.register_views(prefix="loaded_")
    assert "loaded_fact_orders" in names
    by_sql = spark.sql(
        """
        SELECT d.year, d.month, p.category, c.customer_region,
               COUNT(DISTINCT f.order_id) AS total_orders, SUM(f.quantity) AS total_quantity,
               SUM(f.total_amount) AS total_sales
        FROM loaded_fact_orders f
        JOIN loaded_dim_date d ON f.date_id = d.date_id
        JOIN loaded_dim_product p ON f.product_id = p.product_id
        JOIN loaded_dim_customer c ON f.customer_id = c.customer_id
        WHERE d.year = 2026 AND d.month = 4
        GROUP BY d.year, d.month, p.category, c.customer_region
        """
    )
    report = reports.monthly_sales(
        batch_load.facts(), batch_load.dates(), batch_load.products(), batch_load.customers(), 2026, 4
    ).drop("average_order_value")
    assert _rows(by_sql) == _rows(report)


def test_unique_orders_do_not_depend_on_batch_order(spark, scratch_dir):
    from orderstar.operators import facts
    from orderstar.sources.warehouse import StarWarehouse
    from orderstar.streaming import loader

    path = _path(ODD)
    log = tables.read_messages(spark, path)
    middle = log.agg({"seq": "avg"}).first()[0]
    handler = loader.UniqueOrdersHandler(StarWarehouse(spark, scratch_dir + "/star"))
    handler(log.where(log.seq > middle), 0)  # the later half first
    handler(log.where(log.seq <= middle), 1)
    got = facts.admitted(loader.final_rows(handler.warehouse, "admitted_orders"), tables.read_facts(spark, path))
    assert _rows(got) == _rows(jobs.unique_orders(spark, path))


def test_fact_append_keeps_stored_rows_and_adds_every_loadable_line(spark):
    path = _path(ODD)
    got = jobs.fact_append(spark, path)
    stored = tables.read_facts(spark, path)
    lines = messages.loadable(messages.decode_orders(tables.read_messages(spark, path)))
    columns = ["order_id", "order_timestamp", "customer_id", "product_id", "date_id", "quantity", "total_amount"]
    want = stored.select(*columns).unionByName(lines.select(*columns))
    assert _rows(got.select(*columns)) == _rows(want)
    assert stored.exceptAll(got).isEmpty()
