"""Named tables, repaired keys, daily outcomes and topics with several partitions."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import Counter, defaultdict

from conftest import data_root

from orderstar import schemas as S
from orderstar.operators import messages
from orderstar.plans import jobs
from orderstar.sources import catalog, tables, topic
from orderstar.sources.warehouse import StarWarehouse
from orderstar.streaming import jobs as stream_jobs
from orderstar.streaming import loader


def odd() -> str:
    return f"{data_root()}/odd"


def rows_of(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns or df.columns).collect())


def test_star_tables_are_created_once_and_read_by_name(spark):
    namespace = f"star_{uuid.uuid4().hex[:8]}"
    assert catalog.create_star(spark, odd(), namespace) == list(catalog.STAR_TABLES)
    spark.sql(f"DROP TABLE {namespace}.dim_date")
    before = spark.table(f"{namespace}.fact_orders").inputFiles()
    assert catalog.create_star(spark, odd(), namespace) == ["dim_date"]
    assert catalog.create_star(spark, odd(), namespace) == []
    other = spark.newSession()
    assert other.table(f"{namespace}.fact_orders").inputFiles() == before
    for name in catalog.STAR_TABLES:
        assert rows_of(other.table(f"{namespace}.{name}")) == rows_of(tables.read_table(spark, odd(), name))
    described = {(r.table_name, r.column_name): r for r in jobs.star_schema_setup(spark, odd(), namespace).collect()}
    assert len(described) == 26
    assert described["dim_product", "price"].data_type == "decimal(10,2)"
    assert described["fact_orders", "created_at"].position == 8
    assert described["dim_date", "date_id"].table_rows == tables.read_dates(spark, odd()).count()


def test_repair_keeps_the_last_loaded_row_of_each_id(spark, scratch_dir):
    wh = StarWarehouse(spark, scratch_dir)
    wh.import_star(odd(), only=(tables.CUSTOMERS, tables.PRODUCTS))
    found = jobs.repair_stored_keys(wh, 1).collect()
    for name, key, kind in ((tables.CUSTOMERS, "customer_id", "customer"), (tables.PRODUCTS, "product_id", "product")):
        given = tables.read_table(spark, odd(), name).collect()
        groups = defaultdict(list)
        for row in given:
            groups[row[key]].append(row)
        oldest = dt.datetime.min
        kept = {row[key]: row for row in wh.read(name).select(*given[0].__fields__).collect()}
        assert kept.keys() == groups.keys() and wh.read(name).count() == len(groups)
        for i, row in kept.items():
            age = lambda r: (r.updated_at or oldest, r.created_at or oldest)
            assert row in groups[i] and age(row) == max(map(age, groups[i]))
        removed = rows_of(wh.read(f"removed_{kind}s"), *given[0].__fields__)
        assert removed + Counter(map(tuple, kept.values())) == Counter(map(tuple, given))
        assert {r.id: r.copies for r in found if r.dimension == kind} == {i: len(g) for i, g in groups.items()}
        assert removed.total() > 0
    assert {r.copies for r in jobs.repair_stored_keys(wh, 2).collect()} == {1}
    assert wh.read_load("removed_customers", 2).isEmpty() and wh.read_load("removed_products", 2).isEmpty()


def test_daily_outcomes_ignore_batches_and_restarts(spark, scratch_dir):
    log = tables.read_messages(spark, odd())
    wanted = defaultdict(Counter)
    for r in messages.classify_messages(log).selectExpr("unix_seconds(arrival_ts) div 86400 day", "failed_stage").collect():
        wanted[dt.date(1970, 1, 1) + dt.timedelta(r.day)].update(["messages", r.failed_stage or "loaded"])
    names = ["messages", "loaded", *S.STAGES]

    def check(found):
        assert {r[0]: tuple(r)[1:] for r in found} == {day: tuple(c[n] for n in names) for day, c in wanted.items()}

    check(stream_jobs.stream_load_outcomes_fixed_batches(spark, odd()).collect())
    folder, wh = f"{scratch_dir}/topic", StarWarehouse(spark, f"{scratch_dir}/star")
    halves = log.randomSplit([0.5, 0.5], seed=1)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        for half in halves:  # the second run goes on from the first one's progress
            half.write.mode("append").parquet(folder)
            stream_jobs.count_daily_outcomes(topic.stream_topic_folder(spark, folder, 1), wh, f"{scratch_dir}/progress")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    check(wh.read("daily_outcomes").collect())


def test_last_arrival_wins_across_partitions(spark, scratch_dir):
    """Offsets repeat and times tie; one partition is read wholly before the others."""
    log = tables.read_messages(spark, odd()).selectExpr(
        "date_trunc('hour', arrival_ts) timestamp", "cast(seq % 3 as int) partition", "seq div 3 offset", "value"
    )
    last = {}
    for r in messages.decode_orders(topic.in_arrival_order(log)).collect():
        if r.failed_stage in (None, "product", "fact"):
            last[r.customer_id] = max(last.get(r.customer_id, ()), (tuple(r.seq), r.customer_name, r.customer_region))[:3]
    wh = StarWarehouse(spark, f"{scratch_dir}/star", position=S.RECORD_POSITION)
    wh.import_star(odd())
    folder = f"{scratch_dir}/topic"
    for partitions in ("partition = 2", "partition < 2"):
        log.where(partitions).coalesce(1).write.mode("append").parquet(folder)
        records = topic.stream_topic_folder(spark, folder, 1, S.TOPIC_RECORD)
        stream_jobs.process(topic.in_arrival_order(records), loader.StarLoadHandler(wh), f"{scratch_dir}/progress", "records")
    found = stream_jobs.customers_by_last_record(wh).collect()
    assert {r.customer_id: (tuple(r)[3:], r.customer_name, r.customer_region) for r in found} == last
    assert len(found) == len(last)
    loaded = loader.final_rows(wh, tables.FACTS)
    assert loaded.count() == messages.loadable(messages.decode_orders(topic.in_arrival_order(log))).count()
    assert loaded.select("seq").distinct().count() == loaded.count()
