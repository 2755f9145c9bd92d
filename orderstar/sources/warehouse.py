"""The star schema as stored by the loaders: parquet folders under one root.

Layout under ``root``::

    dim_customer/snapshot=N/       type 1 dimension, one full snapshot per load
    dim_product/snapshot=N/
    dim_date/batch=N/              calendar rows first added by load N
    fact_orders/batch=N/           facts appended by load N, by order_month=yyyy-MM
    quarantine/batch=N/            rejected messages of load N
    decoded/batch=N/               every decoded message of load N (retained events)
    load_outcomes/batch=N/         loaded and rejected counts of load N
    admitted_orders/batch=N/       order ids first admitted by load N (opt-in unique rule)
    monthly_sales_report/snapshot=N/  a report refreshed after load N
    daily_outcomes/snapshot=N/     loaded and rejected counts per arrival day, up to load N
    removed_customers/batch=N/     rows that repair N took out of dim_customer
    removed_products/batch=N/      rows that repair N took out of dim_product
    removed_facts/batch=N/         rows that repair N took out of fact_orders
    assembled_orders/batch=N/      whole orders that batch N added to or changed

Every write goes to a new attempt folder inside its load's folder
(``batch=N/attempt=<time>-<id>/``, facts then split by ``order_month``) and nothing is ever overwritten or
deleted.  An attempt counts only once Spark's committer has written its
``_SUCCESS`` marker, and readers use the newest committed attempt of each
load, so repeating a load (a replayed micro-batch) supersedes what it wrote
before instead of adding a second copy.  Load N reads the newest finished
dimension version below N and writes version N, so it never reads what it
is writing.

A repair can replace an append-only table as a whole: its attempt is marked
``-whole``, and readers leave out everything that earlier loads wrote.

Parquet has no ``MERGE``, so each load rewrites the dimensions it upserts;
facts, calendar and quarantine are append-only and never rewritten.  Facts
are partitioned by order month, so a month's report reads only that month's
folders.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar import schemas as S
from orderstar.sources import tables as TB

VERSIONED = (TB.CUSTOMERS, TB.PRODUCTS, "monthly_sales_report", "daily_outcomes")

QUARANTINE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("failed_stage", T.StringType()),
    ]
)

OUTCOMES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("messages", T.LongType()),
        T.StructField("loaded", T.LongType()),
        *[T.StructField(f"rejected_{s}", T.LongType()) for s in S.STAGES],
    ]
)

DAILY_OUTCOMES = T.StructType([T.StructField("batch_date", T.DateType())] + OUTCOMES.fields[1:])

STORED_FACT = T.StructType(
    [T.StructField("seq", T.LongType())] + S.FACT_ORDERS.fields + [T.StructField("order_month", T.StringType())]
)

_DECODED_STORED = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
    + [f for f in S.DECODED_ORDER.fields if f.name != "seq"]
)

_ARRIVAL = T.StructField("last_seq", T.LongType())

ADMITTED_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("order_timestamp", T.TimestampNTZType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("date_id", T.DateType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("total_amount", T.DecimalType(10, 2)),
    ]
)

_SCHEMAS = {
    TB.CUSTOMERS: T.StructType(S.DIM_CUSTOMER.fields + [_ARRIVAL]),
    TB.PRODUCTS: T.StructType(S.DIM_PRODUCT.fields + [_ARRIVAL]),
    TB.DATES: S.DIM_DATE,
    TB.FACTS: STORED_FACT,
    "quarantine": QUARANTINE,
    "decoded": _DECODED_STORED,
    "load_outcomes": OUTCOMES,
    "admitted_orders": ADMITTED_ORDERS,
    "monthly_sales_report": S.SALES_REPORT,
    "daily_outcomes": DAILY_OUTCOMES,
}
_SCHEMAS["assembled_orders"] = S.ASSEMBLED_ORDER
_SCHEMAS["removed_facts"] = S.FACT_ORDERS
_SCHEMAS["removed_customers"] = _SCHEMAS[TB.CUSTOMERS]
_SCHEMAS["removed_products"] = _SCHEMAS[TB.PRODUCTS]

_PART = re.compile(r"^(snapshot|batch)=(\d+)$")
_ATTEMPT = re.compile(r"^attempt=\d{13}-[0-9a-f]{8}(-whole)?$")


def order_month(date_id: F.Column) -> F.Column:
    """Partition value of a fact row: its order month as yyyy-MM."""
    return F.date_format(date_id, "yyyy-MM")


def _positioned(schema: T.StructType, position: T.DataType) -> T.StructType:
    """``schema`` with arrival positions of another type."""
    kinds = {"seq": position, "last_seq": position}
    return T.StructType([T.StructField(f.name, kinds.get(f.name, f.dataType)) for f in schema.fields])


class StarWarehouse:
    """Reads and writes the star tables stored under ``root``."""

    schemas: dict[str, T.StructType] = _SCHEMAS
    versioned: tuple[str, ...] = VERSIONED

    def __init__(self, spark: SparkSession, root: str, extends: str | None = None, position: T.DataType | None = None):
        """``extends`` names a folder whose fact table this star adds to; its rows stay where they are.

        ``position`` is the type of a message's ``seq`` where that is not a number
        (``schemas.RECORD_POSITION`` for a topic with several partitions).
        """
        if position is not None:
            self.schemas = {name: _positioned(schema, position) for name, schema in self.schemas.items()}
        self.spark = spark
        self.extends = extends
        self.root = root.rstrip("/")

    # -- file system -----------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _committed(self, table: str) -> dict[int, str]:
        """Per load id of ``table``, the folder of its newest committed attempt."""
        fs, p = self._fs_path(self.table_dir(table))
        if not fs.exists(p):
            return {}
        chosen: dict[int, str] = {}
        for load_status in fs.listStatus(p):
            m = _PART.match(load_status.getPath().getName())
            if not m:
                continue
            attempts = sorted(
                a.getPath().getName()
                for a in fs.listStatus(load_status.getPath())
                if _ATTEMPT.match(a.getPath().getName())
                and fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS"))
            )
            if attempts:
                chosen[int(m.group(2))] = f"{self._part_dir(table, int(m.group(2)))}/{attempts[-1]}"
        return dict(sorted(chosen.items()))

    def _current(self, table: str, before: int | None = None) -> dict[int, str]:
        """The committed attempts that make up an append-only ``table``, from its last replacement on."""
        committed = {i: p for i, p in self._committed(table).items() if before is None or i < before}
        start = max((i for i, p in committed.items() if p.endswith("-whole")), default=0)
        return {i: p for i, p in committed.items() if i >= start}

    def _finished(self, table: str) -> list[int]:
        """Load ids of ``table`` with at least one committed attempt."""
        return list(self._committed(table))

    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def schema(self, table: str) -> T.StructType:
        return self.schemas[table]

    def _part_dir(self, table: str, load_id: int) -> str:
        kind = "snapshot" if table in self.versioned else "batch"
        return f"{self.root}/{table}/{kind}={load_id}"

    def _empty(self, table: str) -> DataFrame:
        return self.spark.createDataFrame([], self.schemas[table])

    def _read_paths(self, table: str, paths: list[str]) -> DataFrame:
        schema = self.schemas[table]
        reader = self.spark.read.schema(schema).option("basePath", self.table_dir(table))
        return reader.parquet(*paths)

    # -- reads -----------------------------------------------------------
    def read_load(self, table: str, load_id: int) -> DataFrame:
        """The rows one load wrote to ``table`` (its newest committed attempt)."""
        path = self._committed(table).get(load_id)
        if path is None:
            return self._empty(table)
        return self._read_paths(table, [path]).select(*self.schemas[table].fieldNames())

    def read(self, table: str, before: int | None = None) -> DataFrame:
        """The stored table as of the loads below ``before`` (all finished loads by default)."""
        schema = self.schemas[table]
        committed = self._current(table, before)
        if not committed:
            return self._empty(table)
        if table in self.versioned:
            paths = [committed[max(committed)]]
        else:
            paths = list(committed.values())
        return self._read_paths(table, paths).select(*schema.fieldNames())

    def read_with_batch(self, table: str) -> DataFrame:
        """An append-only table with the load id of each row as ``batch``."""
        committed = self._current(table)
        fields = self.schemas[table].fieldNames()
        if not committed:
            return self._empty(table).withColumn("batch", F.lit(None).cast("bigint"))
        return self._read_paths(table, list(committed.values())).select(*fields, F.col("batch").cast("bigint"))

    def customers(self, before: int | None = None, with_arrival: bool = False) -> DataFrame:
        """The customer dimension; ``with_arrival`` adds ``last_seq``, the arrival that set each row."""
        df = self.read(TB.CUSTOMERS, before)
        return df if with_arrival else df.select(*S.DIM_CUSTOMER_COLUMNS)

    def products(self, before: int | None = None, with_arrival: bool = False) -> DataFrame:
        """The product dimension; ``with_arrival`` adds ``last_seq``."""
        df = self.read(TB.PRODUCTS, before)
        return df if with_arrival else df.select(*S.DIM_PRODUCT_COLUMNS)

    def dates(self, before: int | None = None) -> DataFrame:
        return self.read(TB.DATES, before)

    def facts(self, before: int | None = None, with_month: bool = False) -> DataFrame:
        """The fact table's eight columns; ``with_month`` adds the ``order_month`` partition column."""
        cols = [*S.FACT_COLUMNS, "order_month"] if with_month else S.FACT_COLUMNS
        loaded = self.read(TB.FACTS, before).select(*cols)
        replaced = any(p.endswith("-whole") for p in self._current(TB.FACTS, before).values())
        if self.extends is None or replaced:
            return loaded
        earlier = TB.read_facts(self.spark, self.extends).withColumn("order_month", order_month(F.col("date_id")))
        return earlier.select(*cols).unionByName(loaded)

    def fact_changes(self, after_load: int) -> DataFrame:
        """Fact rows added by finished loads after ``after_load``, each reported as an insert.

        The fact table only receives inserts, and each load's rows sit in its
        own folder, so the feed lists folders instead of comparing rows.
        Following load ids rather than file names keeps a replayed load,
        whose attempt folder is new, from being reported twice.
        """
        loads = self._committed(TB.FACTS).items()
        committed = {i: p for i, p in loads if i > after_load and not p.endswith("-whole")}
        if not committed:
            return self._empty(TB.FACTS).select(*S.FACT_COLUMNS, F.lit("INSERT").alias("change_type"))
        rows = self._read_paths(TB.FACTS, list(committed.values()))
        return rows.select(*S.FACT_COLUMNS, F.lit("INSERT").alias("change_type"))

    def loaded_facts(self, load_id: int) -> DataFrame:
        """Fact rows written by one load, with the ``seq`` of their message."""
        return self.read_load(TB.FACTS, load_id).select("seq", *S.FACT_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self.read("quarantine")

    def decoded(self, before: int | None = None) -> DataFrame:
        return self.read("decoded", before)

    def outcomes(self) -> DataFrame:
        return self.read("load_outcomes")

    def register_views(self, prefix: str = "") -> list[str]:
        """Expose the current star tables and the quarantine as temporary views.

        The views read the newest committed data at the time of the call, so
        SQL users can query ``fact_orders``, ``dim_customer``, ``dim_product``,
        ``dim_date`` and ``quarantine`` with ``spark.sql``.  Returns the view
        names.
        """
        views = {
            TB.FACTS: self.facts(),
            TB.CUSTOMERS: self.customers(),
            TB.PRODUCTS: self.products(),
            TB.DATES: self.dates(),
            "quarantine": self.quarantine(),
        }
        names = []
        for name, df in views.items():
            df.createOrReplaceTempView(prefix + name)
            names.append(prefix + name)
        return names

    # -- writes ----------------------------------------------------------
    def write(self, table: str, df: DataFrame, load_id: int, whole: bool = False) -> None:
        """Write ``df`` as a new attempt of load ``load_id`` of ``table``, or as the ``whole`` table from then on.

        Attempts are written once and never overwritten or removed; readers
        use the newest committed attempt of each load, so repeating a load
        supersedes its earlier attempt without deleting anything.
        """
        schema = self.schemas[table]
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        writer = out.write.mode("errorifexists")
        if table == TB.FACTS:
            writer = writer.partitionBy("order_month")
        attempt = f"attempt={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}{'-whole' if whole else ''}"
        writer.parquet(f"{self._part_dir(table, load_id)}/{attempt}")

    def write_facts(self, rows: DataFrame, load_id: int, whole: bool = False) -> None:
        """Append fact rows (with ``seq``) as load ``load_id``, partitioned by order month.

        Rows of a month are brought together first, so that each month gets few files.
        """
        monthly = rows.withColumn("order_month", order_month(F.col("date_id")))
        self.write(TB.FACTS, monthly.hint("rebalance", "order_month"), load_id, whole)

    def import_star(self, tables_dir: str, load_id: int = 0, only: tuple[str, ...] | None = None) -> None:
        """Store the star tables found in ``tables_dir`` as load ``load_id``.

        This brings an existing star schema (parquet exports) under the
        loader's layout; later loads only add folders next to it.  ``only``
        restricts the import to some of the four tables.  Facts that this star
        extends are not copied.
        """
        wanted = only or (TB.CUSTOMERS, TB.PRODUCTS, TB.DATES, TB.FACTS)
        no_arrival = F.lit(None).alias("last_seq")
        if TB.CUSTOMERS in wanted:
            self.write(TB.CUSTOMERS, TB.read_customers(self.spark, tables_dir).select("*", no_arrival), load_id)
        if TB.PRODUCTS in wanted:
            self.write(TB.PRODUCTS, TB.read_products(self.spark, tables_dir).select("*", no_arrival), load_id)
        if TB.DATES in wanted:
            self.write(TB.DATES, TB.read_dates(self.spark, tables_dir), load_id)
        if TB.FACTS in wanted and self.extends is None:
            facts = TB.read_facts(self.spark, tables_dir).withColumn("seq", F.lit(None))
            self.write_facts(facts, load_id)
