"""Stored type 2 customer history and the events retained to rework it.

Layout under ``root``::

    customer_events/batch=N/       customer attribute events of batch N
    customer_history/snapshot=N/   the whole history after batch N

A late event can fall between earlier events of its customer and split,
merge or renumber versions, so applying a batch rebuilds the history of
exactly the customers the batch touches from all their retained events, and
keeps every other customer's rows as stored.  Each batch writes new attempt
folders under its own load id, so repeating a batch supersedes its earlier
attempt without deleting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.operators import history
from orderstar.sources.warehouse import StarWarehouse

CUSTOMER_EVENTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_timestamp", T.TimestampNTZType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_region", T.StringType()),
        T.StructField("is_line", T.BooleanType()),
    ]
)

CUSTOMER_HISTORY = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_region", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("effective_date", T.TimestampNTZType()),
        T.StructField("end_date", T.TimestampNTZType()),
    ]
)


class HistoryStore(StarWarehouse):
    """Customer history kept current batch by batch."""

    schemas = {"customer_events": CUSTOMER_EVENTS, "customer_history": CUSTOMER_HISTORY}
    versioned = ("customer_history",)

    def events(self, before: int | None = None) -> DataFrame:
        return self.read("customer_events", before)

    def history(self, before: int | None = None) -> DataFrame:
        return self.read("customer_history", before)

    def apply(self, decoded: DataFrame, load_id: int) -> None:
        """Apply one batch of decoded messages as load ``load_id``."""
        self.write("customer_events", history.customer_events(decoded), load_id)
        batch_events = self.read_load("customer_events", load_id)
        touched = batch_events.select("customer_id").distinct()
        retained = self.events(before=load_id + 1).join(touched, "customer_id", "left_semi")
        rebuilt = history.scd2_history(retained, "customer_id", history.CUSTOMER_TRACKED)
        kept = self.history(before=load_id).join(touched, "customer_id", "left_anti")
        self.write("customer_history", kept.unionByName(rebuilt), load_id)
