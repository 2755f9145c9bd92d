"""Property: any split of the log into consecutive batches loads the same tables."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import sf_dir
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderstar.plans.load import load_batch
from orderstar.sources import tables
from orderstar.sources.warehouse import StarWarehouse

STAMPS = ("created_at", "updated_at")


def _rows(df):
    cols = [c for c in df.columns if c not in STAMPS]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def _state(wh):
    return {
        "facts": _rows(wh.facts()),
        "customers": _rows(wh.customers()),
        "products": _rows(wh.products()),
        "dates": _rows(wh.dates()),
        "quarantine": _rows(wh.quarantine()),
    }


@pytest.fixture(scope="module")
def log_and_whole(spark, tmp_path_factory):
    path = sf_dir("sf0.001")
    log = tables.read_messages(spark, path)
    whole = StarWarehouse(spark, str(tmp_path_factory.mktemp("whole")))
    whole.import_star(path)
    load_batch(whole, log, 1, dt.datetime(2026, 7, 1))
    seqs = [r["seq"] for r in log.select("seq").orderBy("seq").collect()]
    return path, log, seqs, _state(whole)


@settings(max_examples=3, deadline=None)
@given(cuts=st.lists(st.floats(min_value=0.05, max_value=0.95), min_size=1, max_size=3, unique=True))
def test_consecutive_batches_equal_one_batch(spark, tmp_path_factory, log_and_whole, cuts):
    path, log, seqs, whole = log_and_whole
    bounds = sorted({seqs[int(c * (len(seqs) - 1))] for c in cuts})
    wh = StarWarehouse(spark, str(tmp_path_factory.mktemp("split")))
    wh.import_star(path)
    lower = None
    for load_id, upper in enumerate([*bounds, None], start=1):
        part = log
        if lower is not None:
            part = part.where(F.col("seq") > lower)
        if upper is not None:
            part = part.where(F.col("seq") <= upper)
        load_batch(wh, part, load_id, dt.datetime(2026, 7, 1, 0, load_id))
        lower = upper
    assert _state(wh) == whole
