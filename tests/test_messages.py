"""Message decoding, quarantine and duplicate audit."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from conftest import data_root, sf_dir
from pyspark.sql import functions as F
from brute_force_decoder import decode

from orderstar import schemas as S
from orderstar.operators import messages
from orderstar.sources import tables

FIELDS = [c for c in S.DECODED_COLUMNS if c != "seq"]

# A well-formed order line, made up for the tests.
BASE = {
    "order_id": "O1",
    "order_timestamp": "2025-04-05T10:00:00.250000Z",
    "customer_id": "C1",
    "customer_name": "Ada",
    "customer_region": "North",
    "product_id": "P1",
    "product_name": "Lamp",
    "category": "Home",
    "price": 10.00,
    "quantity": 1,
}


def _variant(**changes):
    msg = dict(BASE)
    for k, v in changes.items():
        if v is _DROP:
            msg.pop(k)
        else:
            msg[k] = v
    return json.dumps(msg).encode()


_DROP = object()

# (case name, message bytes, expected failed_stage); the inputs are invented
# to cover each rule of the decoder.
EDGE_CASES = [
    ("ok", _variant(), None),
    ("null value", None, "decode"),
    ("empty", b"", "decode"),
    ("bad utf8", b'{"order_id": "\xff"}', "decode"),
    ("truncated", _variant()[:40], "decode"),
    ("single quotes", _variant().replace(b'"', b"'"), "decode"),
    ("array", b"[" + _variant() + b"]", "decode"),
    ("two objects", _variant() + _variant(), "decode"),
    ("trailing junk", _variant() + b" x", "decode"),
    ("scalar", b'"text"', "decode"),
    ("region missing", _variant(customer_region=_DROP), "customer"),
    ("customer id null", _variant(customer_id=None), "customer"),
    ("name 101 chars", _variant(customer_name="n" * 101), "customer"),
    ("name 100 chars", _variant(customer_name="n" * 100), None),
    ("category missing", _variant(category=_DROP), "product"),
    ("price abc", _variant(price="abc"), "product"),
    ("price n/a", _variant(price="n/a"), "product"),
    ("price boolean", _variant(price=True), "product"),
    ("price missing", _variant(price=_DROP), "product"),
    ("price too big", _variant(price=100000000), "product"),
    ("quantity missing", _variant(quantity=_DROP), "fact"),
    ("quantity fraction", _variant(quantity=2.5), "fact"),
    ("quantity text", _variant(quantity="3"), "fact"),
    ("price null", _variant(price=None), "fact"),
    ("timestamp junk", _variant(order_timestamp="junk"), "fact"),
    ("timestamp bare year", _variant(order_timestamp="2025"), "fact"),
    ("amount overflow", _variant(price=99999999.99, quantity=2), "fact"),
    ("order id 51 chars", _variant(order_id="o" * 51), "fact"),
    ("region explicit null", _variant(customer_region=None), None),
    ("extra key", _variant(channel="web"), None),
    ("quantity zero", _variant(quantity=0), None),
    ("quantity negative", _variant(quantity=-1), None),
    ("price half cent", _variant(price=1.005, quantity=3), None),
    ("price as text", _variant(price="25", quantity=2), None),
    ("zone offset", _variant(order_timestamp="2025-04-30T23:30:00-05:00"), None),
    ("closed and open", _variant() + b"]", "decode"),
    ("closed, open, more", _variant() + b"] junk", "decode"),
    ("two wrapped objects", _variant() + b"],[" + _variant(), "decode"),
    ("repeated extra key", _variant()[:-1] + b', "x": 1, "x": {"y": 1, "y": 2}}', None),
    ("repeated order key", _variant()[:-1] + b', "customer_id": "C2"}', None),
    ("quantity nearly whole", _variant().replace(b'"quantity": 1', b'"quantity": 2.0000000001'), "fact"),
    ("quantity whole decimal", _variant(quantity=2.0), None),
    ("timestamp then junk", _variant(order_timestamp="2025-04-05junk"), "fact"),
    ("unreadable time", _variant(order_timestamp="2025-04-05T9:30:00Z"), "fact"),
    ("date alone", _variant(order_timestamp="2025-04-05"), None),
    ("key case differs", _variant(customer_id=_DROP, Customer_ID="C1"), "customer"),
]


@pytest.fixture(scope="module")
def edge_decoded(spark):
    rows = [(i, dt.datetime(2025, 1, 1), v) for i, (_, v, _) in enumerate(EDGE_CASES)]
    log = spark.createDataFrame(rows, S.MESSAGE_LOG)
    return {r["seq"]: r.asDict() for r in messages.decode_orders(log).collect()}


@pytest.mark.parametrize("idx", range(len(EDGE_CASES)), ids=[c[0] for c in EDGE_CASES])
def test_edge_case_stage(edge_decoded, idx):
    name, value, stage = EDGE_CASES[idx]
    assert edge_decoded[idx]["failed_stage"] == stage, name


def test_edge_case_values(edge_decoded):
    by_name = {c[0]: edge_decoded[i] for i, c in enumerate(EDGE_CASES)}
    assert by_name["ok"]["order_timestamp"] == dt.datetime(2025, 4, 5, 10, 0, 0, 250000)
    assert by_name["ok"]["total_amount"] == Decimal("10.00")
    assert by_name["quantity zero"]["total_amount"] == Decimal("0.00")
    assert by_name["quantity negative"]["total_amount"] == Decimal("-10.00")
    assert by_name["price half cent"]["total_amount"] == Decimal("3.02")
    assert by_name["price as text"]["total_amount"] == Decimal("50.00")
    assert by_name["repeated order key"]["customer_id"] == "C2"
    assert by_name["quantity whole decimal"]["quantity"] == 2
    zoned = by_name["zone offset"]
    assert zoned["order_timestamp"] == dt.datetime(2025, 4, 30, 23, 30)
    assert zoned["date_id"] == dt.date(2025, 4, 30)
    assert by_name["region explicit null"]["customer_region"] is None
    for k in FIELDS[:-1]:
        assert by_name["array"][k] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decoder_matches_brute_force(spark, folder):
    path = sf_dir(folder) if folder != "odd" else f"{data_root()}/odd"
    log = tables.read_messages(spark, path)
    got = {r["seq"]: r.asDict() for r in messages.decode_orders(log).collect()}
    raw = log.select("seq", "value").collect()
    assert len(got) == len(raw)
    mismatches = []
    for r in raw:
        want = decode(r["value"])
        have = got[r["seq"]]
        for k in FIELDS:
            if want[k] != have[k]:
                mismatches.append((r["seq"], k, want[k], have[k]))
    assert not mismatches, mismatches[:10]


def test_rejected_and_loaded_split_the_log(spark):
    log = tables.read_messages(spark, sf_dir("sf0.01"))
    classified = messages.classify_messages(log)
    rejected = messages.rejected_orders(classified)
    loaded = messages.loadable(classified)
    total = log.count()
    assert rejected.count() + loaded.count() == total
    assert rejected.join(loaded, "seq").count() == 0
    # bytes are kept exactly as received
    joined = rejected.join(log.withColumnRenamed("value", "orig"), "seq")
    assert joined.where(~F.col("value").eqNullSafe(F.col("orig"))).count() == 0


def test_duplicate_messages_brute_force(spark):
    log = tables.read_messages(spark, f"{data_root()}/odd")
    got = sorted(tuple(r) for r in messages.duplicate_messages(log).collect())
    groups: dict[bytes, list[int]] = {}
    for r in log.collect():
        if r["value"] is not None:
            groups.setdefault(bytes(r["value"]), []).append(r["seq"])
    want = sorted((min(s), max(s), len(s)) for s in groups.values() if len(s) > 1)
    assert got == want


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_encode_decode_round_trip(spark, zone):
    usual = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        _round_trip(spark)
    finally:
        spark.conf.set("spark.sql.session.timeZone", usual)


def _round_trip(spark):
    skipped = _variant(order_timestamp="2025-03-09T02:30:00Z")  # an hour that New York's clocks skip
    more = spark.createDataFrame([(-1, dt.datetime(2025, 3, 9), skipped)], S.MESSAGE_LOG)
    log = tables.read_messages(spark, f"{data_root()}/odd").unionByName(more)
    decoded = messages.decode_orders(log)
    encoded = messages.encode_orders(decoded)
    back = messages.decode_orders(
        encoded.join(log.select("seq", "arrival_ts"), "seq").select("seq", "arrival_ts", F.encode("value", "UTF-8").alias("value"))
    )
    loaded = messages.loadable(decoded)
    assert back.where(F.col("failed_stage").isNotNull()).count() == 0
    assert loaded.exceptAll(back).count() == 0 and back.exceptAll(loaded).count() == 0


def test_encoded_layout(spark):
    rows = [(1, dt.datetime(2025, 1, 1), _variant()), (2, dt.datetime(2025, 1, 1), _variant(customer_region=None))]
    encoded = {r["seq"]: json.loads(r["value"]) for r in messages.encode_orders(
        messages.decode_orders(spark.createDataFrame(rows, S.MESSAGE_LOG))).collect()}
    assert set(encoded[1]) == set(BASE)
    assert encoded[1]["order_timestamp"] == "2025-04-05T10:00:00.250000Z"
    assert encoded[2]["customer_region"] is None and "customer_region" in encoded[2]
    assert isinstance(encoded[1]["quantity"], int)


def test_publish_orders_in_seq_order(spark):
    from orderstar.plans import jobs

    published = jobs.publish_orders(spark, sf_dir("sf0.001"), files=3)
    seqs = [r["seq"] for r in published.collect()]
    assert len(seqs) == len(set(seqs))
    loadable_count = messages.loadable(messages.decode_orders(tables.read_messages(spark, sf_dir("sf0.001")))).count()
    assert len(seqs) == loadable_count
    files = published.select(F.input_file_name().alias("f"), "seq").groupBy("f").agg(F.min("seq"), F.max("seq")).collect()
    spans = sorted((r[1], r[2]) for r in files)
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
