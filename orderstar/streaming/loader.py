"""Micro-batch handlers for ``writeStream.foreachBatch``.

Structured Streaming saves progress in the query's checkpoint and replays a
batch whose handler did not finish (at-least-once).  Every handler here
writes only new attempt folders under its own batch's load id, and readers
take the newest committed attempt of each load, so a replay supersedes the
interrupted attempt: the tables end up as if each batch ran exactly once,
and nothing is overwritten or deleted.  Batch ``b`` is load id ``b + 1``; load id 0 is the imported
star schema.

The stream itself keeps no state: dimension values, admitted order ids and
history live in the stored tables, and each batch reads the state the
batches before it left behind.  Nothing is dropped for lateness, so no
watermark is used.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators import facts, messages
from orderstar.plans import reports
from orderstar.plans.load import StageHook, load_batch
from orderstar.sources.history_store import HistoryStore
from orderstar.sources.warehouse import StarWarehouse


def load_id_of(batch_id: int) -> int:
    return batch_id + 1


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class StarLoadHandler:
    """Loads each micro-batch into the star warehouse (decode, quarantine, upserts, calendar, facts)."""

    def __init__(
        self,
        warehouse: StarWarehouse,
        clock: Callable[[], dt.datetime] = utc_now,
        on_step: StageHook | None = None,
        after_batch: Callable[[int], None] | None = None,
    ):
        self.warehouse = warehouse
        self.clock = clock
        self.on_step = on_step
        self.after_batch = after_batch

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        load_id = load_id_of(batch_id)
        load_batch(self.warehouse, batch, load_id, self.clock(), batch_id=batch_id, on_step=self.on_step)
        if self.after_batch is not None:
            self.after_batch(load_id)


class QuarantineHandler:
    """Writes each micro-batch's rejected messages to the quarantine, nothing else."""

    def __init__(self, warehouse: StarWarehouse):
        self.warehouse = warehouse

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rejected = messages.rejected_orders(messages.classify_messages(batch))
        self.warehouse.write("quarantine", rejected, load_id_of(batch_id))


class UniqueOrdersHandler:
    """Keeps each micro-batch's first arrival per order id.

    Which of them is admitted is decided when they are read (``facts.admitted``),
    so batches may come in any order and none reads what others wrote.
    """

    def __init__(self, warehouse: StarWarehouse):
        self.warehouse = warehouse

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        candidates = facts.first_arrivals(messages.decode_orders(batch))
        self.warehouse.write("admitted_orders", candidates, load_id_of(batch_id))


class CustomerHistoryHandler:
    """Keeps the type 2 customer history current batch by batch."""

    def __init__(self, store: HistoryStore):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.store.apply(messages.decode_orders(batch), load_id_of(batch_id))


def monthly_report_refresher(warehouse: StarWarehouse, year: int, month: int) -> Callable[[int], None]:
    """A callback publishing ``monthly_sales(year, month)`` after each load as a new snapshot."""

    def refresh(load_id: int) -> None:
        report = reports.monthly_sales(
            warehouse.facts(with_month=True), warehouse.dates(), warehouse.products(), warehouse.customers(), year, month
        )
        warehouse.write("monthly_sales_report", report, load_id)

    return refresh


def final_rows(warehouse: StarWarehouse, table: str) -> DataFrame:
    """Rows the streaming batches wrote to an append-only table (load ids from 1)."""
    return warehouse.read_with_batch(table).where(F.col("batch") >= 1).drop("batch")
