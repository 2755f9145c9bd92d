"""Batch star load: one batch of order messages into the stored star schema.

A load with id ``N`` runs these steps, each writing only load ``N``'s own
folders as a new attempt (see ``StarWarehouse``), so a repeated load
supersedes its earlier attempt and never adds a second copy:

1. decode every message once and keep the decoded batch (``decoded``); the
   later steps read that written table instead of decoding again, which
   also cuts the lineage back to the source;
2. quarantine the messages that fail a stage, bytes as received;
3. upsert customers from messages passing the customer stage;
4. upsert products from messages passing the product stage;
5. add to the calendar the order dates it lacks;
6. append the loadable messages as facts (written last: a finished fact
   folder marks a finished load);
7. record the batch's loaded and rejected counts.

A message failing ``product`` has still updated customers, one failing
``fact`` both dimensions, as the stages apply in order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators import calendar, dimensions, facts, messages
from orderstar.sources.warehouse import StarWarehouse

StageHook = Callable[[str, int], None]

STEPS = ("decoded", "quarantine", "customers", "products", "calendar", "facts", "outcomes")


def load_batch(
    warehouse: StarWarehouse,
    log: DataFrame,
    load_id: int,
    load_ts: dt.datetime,
    batch_id: int | None = None,
    on_step: StageHook | None = None,
) -> None:
    """Load the messages of ``log`` (seq, arrival_ts, value) as load ``load_id``.

    ``on_step(step, load_id)`` is called after each step has been written;
    it lets a caller observe progress (or stop the load between steps).
    """

    def done(step: str) -> None:
        if on_step is not None:
            on_step(step, load_id)

    warehouse.write("decoded", messages.classify_messages(log), load_id)
    staged = warehouse.read_load("decoded", load_id)
    done("decoded")

    warehouse.write("quarantine", messages.rejected_orders(staged), load_id)
    done("quarantine")

    customers = dimensions.customer_upsert(warehouse.customers(before=load_id, with_arrival=True), staged, load_ts)
    warehouse.write("dim_customer", customers, load_id)
    done("customers")

    products = dimensions.product_upsert(warehouse.products(before=load_id, with_arrival=True), staged, load_ts)
    warehouse.write("dim_product", products, load_id)
    done("products")

    new_days = calendar.missing_dates(
        warehouse.dates(before=load_id), calendar.calendar_rows(messages.loadable(staged))
    )
    warehouse.write("dim_date", new_days, load_id)
    done("calendar")

    warehouse.write_facts(facts.fact_rows(staged, load_ts), load_id)
    done("facts")

    counts = messages.stage_counts(staged).select(
        F.lit(batch_id if batch_id is not None else load_id).cast("bigint").alias("batch_id"), "*"
    )
    warehouse.write("load_outcomes", counts, load_id)
    done("outcomes")
