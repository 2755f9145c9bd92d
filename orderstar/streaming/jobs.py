"""Streaming jobs: (spark, tables_dir) -> DataFrame.

Each job streams the stored message log of ``tables_dir`` in place, with an ``availableNow`` trigger, and returns the tables the
stream wrote.  Given a number of ``batches``, it first publishes the log to a
topic folder of so many files.  The
star schema of ``tables_dir`` is imported first as the existing state.
Progress (the query checkpoint) and all tables live in a fresh run folder
under the shared root, so a restart with the same folder resumes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar import schemas as S
from orderstar.operators import facts, messages
from orderstar.plans import reports
from orderstar.session import new_run_dir
from orderstar.sources import tables, topic
from orderstar.sources.history_store import HistoryStore
from orderstar.sources.warehouse import StarWarehouse
from orderstar.streaming import loader


class StopRequested(RuntimeError):
    """Raised by a step hook to stop a streaming load inside a batch."""


def _prepare(spark: SparkSession, label: str, tables_dir: str, batches: int | None, import_star: bool = True):
    run = new_run_dir(spark, label)
    if batches:
        folder = f"{run}/topic"
        topic.write_topic_folder(tables.read_messages(spark, tables_dir), folder, batches)
    else:
        folder = topic.stored_log(tables.table_path(tables_dir, tables.MESSAGES))
    wh = StarWarehouse(spark, f"{run}/star", tables_dir if import_star else None)
    if import_star:
        wh.import_star(tables_dir)
    return run, folder, wh


def run_stream(
    spark: SparkSession, folder: str, handler, checkpoint: str, name: str, files_per_batch: int | None = None
) -> None:
    """Stream the topic folder through ``handler`` until every file is processed."""
    process(topic.stream_topic_folder(spark, folder, files_per_batch), handler, checkpoint, name)


def process(log: DataFrame, handler, checkpoint: str, name: str) -> None:
    """Run the stream ``log`` through ``handler``, batch by batch, until all that is there is processed."""
    query = (
        log.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .queryName(f"{name}_{uuid.uuid4().hex[:8]}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _loaded_facts(wh: StarWarehouse) -> DataFrame:
    return loader.final_rows(wh, tables.FACTS).select("seq", *S.FACT_COLUMNS)


def stream_star_load(spark: SparkSession, tables_dir: str, batches: int | None = None) -> DataFrame:
    """Stream the message log into the stored star schema; return the loaded fact rows."""
    run, folder, wh = _prepare(spark, "stream_star_load", tables_dir, batches)
    run_stream(spark, folder, loader.StarLoadHandler(wh), f"{run}/checkpoint", "stream_star_load", batches and 1)
    return _loaded_facts(wh)


def stream_resume_after_stop(
    spark: SparkSession, tables_dir: str, batches: int | None = None, stop_in_batch: int = 0,
    stop_after_step: str = "products",
) -> DataFrame:
    """Stop the streaming load inside a batch, restart from saved progress, finish.

    The first run stops batch ``stop_in_batch`` right after ``stop_after_step``
    (by default after both dimension writes, before the facts).  The restart
    replays that batch from the checkpoint; readers then take its new attempt,
    so no fact or quarantine row counts twice.
    """
    run, folder, wh = _prepare(spark, "stream_resume_after_stop", tables_dir, batches)
    target = loader.load_id_of(stop_in_batch)

    def stop(step: str, load_id: int) -> None:
        if load_id == target and step == stop_after_step:
            raise StopRequested(f"stopped after {step} of batch {stop_in_batch}")

    try:
        run_stream(spark, folder, loader.StarLoadHandler(wh, on_step=stop), f"{run}/checkpoint", "load_first_run", batches and 1)
    except Exception as err:
        if "stopped after" not in str(err):
            raise
    run_stream(spark, folder, loader.StarLoadHandler(wh), f"{run}/checkpoint", "load_restarted", batches and 1)
    return _loaded_facts(wh)


def stream_reject_quarantine(spark: SparkSession, tables_dir: str, batches: int | None = None) -> DataFrame:
    """Quarantine failing messages as they stream in; return the quarantine."""
    run, folder, wh = _prepare(spark, "stream_reject_quarantine", tables_dir, batches, import_star=False)
    run_stream(spark, folder, loader.QuarantineHandler(wh), f"{run}/checkpoint", "stream_reject_quarantine", batches and 1)
    return loader.final_rows(wh, "quarantine")


def stream_monthly_sales(
    spark: SparkSession, tables_dir: str, year: int = 2026, month: int = 4, batches: int | None = None
) -> DataFrame:
    """Keep one month's sales report current while the stream loads the star schema."""
    run, folder, wh = _prepare(spark, "stream_monthly_sales", tables_dir, batches)
    handler = loader.StarLoadHandler(wh, after_batch=loader.monthly_report_refresher(wh, year, month))
    run_stream(spark, folder, handler, f"{run}/checkpoint", "stream_monthly_sales", batches and 1)
    latest = wh.read("monthly_sales_report")
    return latest.orderBy(*[F.col(c).asc_nulls_last() for c in reports.REPORT_KEYS])


def stream_unique_orders(spark: SparkSession, tables_dir: str, batches: int | None = None) -> DataFrame:
    """Streaming load admitting each order id once; return the admitted rows."""
    run, folder, wh = _prepare(spark, "stream_unique_orders", tables_dir, batches, import_star=False)
    handler = loader.UniqueOrdersHandler(wh)
    run_stream(spark, folder, handler, f"{run}/checkpoint", "stream_unique_orders", batches and 1)
    return facts.admitted(loader.final_rows(wh, "admitted_orders"), tables.read_facts(spark, tables_dir))


def stream_customer_history(spark: SparkSession, tables_dir: str, batches: int | None = None) -> DataFrame:
    """Maintain type 2 customer history batch by batch; return the final history."""
    run, folder, _ = _prepare(spark, "stream_customer_history", tables_dir, batches, import_star=False)
    store = HistoryStore(spark, f"{run}/history")
    run_stream(spark, folder, loader.CustomerHistoryHandler(store), f"{run}/checkpoint", "stream_customer_history", batches and 1)
    return store.history()


def load_outcomes(spark: SparkSession, tables_dir: str, batches: int | None = None) -> DataFrame:
    """Run the streaming star load and return one outcome row per batch."""
    run, folder, wh = _prepare(spark, "load_outcomes", tables_dir, batches)
    run_stream(spark, folder, loader.StarLoadHandler(wh), f"{run}/checkpoint", "load_outcomes", batches and 1)
    return loader.final_rows(wh, "load_outcomes").orderBy("batch_id")


def stream_load_outcomes_fixed_batches(spark: SparkSession, tables_dir: str, batches: int | None = None) -> DataFrame:
    """Count loaded and rejected messages per UTC day of arrival as they stream in.

    The counts are state of the stream, one row per day, so neither the cut into
    micro-batches nor a restart changes them, and no message comes too late.
    """
    run, folder, wh = _prepare(spark, "daily_outcomes", tables_dir, batches, import_star=False)
    count_daily_outcomes(topic.stream_topic_folder(spark, folder, batches and 1), wh, f"{run}/checkpoint")
    return wh.read("daily_outcomes")


def count_daily_outcomes(log: DataFrame, warehouse: StarWarehouse, checkpoint: str) -> None:
    """Keep ``daily_outcomes`` of ``warehouse`` current until the stream ``log`` is processed."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("arrival_ts") / 86_400).cast("int"))
    classified = messages.classify_messages(log).select(day.alias("batch_date"), "failed_stage")
    counts = messages.stage_counts(classified, ["batch_date"])

    def publish(rows: DataFrame, batch_id: int) -> None:
        warehouse.write("daily_outcomes", rows, loader.load_id_of(batch_id))

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .queryName(f"daily_outcomes_{uuid.uuid4().hex[:8]}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def load_partitioned_topic(
    spark: SparkSession, tables_dir: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Load the star schema from a topic with several partitions; the last arrival across all of them wins.

    ``folder`` holds the topic's records (``schemas.TOPIC_RECORD``), of any
    partition in any file.  Returns each customer that a record touched, with the
    values and the position of its last record.
    """
    run = new_run_dir(spark, "partitioned_topic")
    wh = StarWarehouse(spark, f"{run}/star", tables_dir, position=S.RECORD_POSITION)
    wh.import_star(tables_dir)
    records = topic.stream_topic_folder(spark, folder, files_per_batch, S.TOPIC_RECORD)
    process(topic.in_arrival_order(records), loader.StarLoadHandler(wh), f"{run}/checkpoint", "partitioned_topic")
    return customers_by_last_record(wh)


def customers_by_last_record(warehouse: StarWarehouse) -> DataFrame:
    """One row per customer that a record of a partitioned topic touched, with that record's position."""
    touched = warehouse.customers(with_arrival=True).where(F.col("last_seq").isNotNull())
    # Stored copies of an id all took the values of the same record.
    return touched.select(
        "customer_id",
        "customer_name",
        "customer_region",
        F.col("last_seq.timestamp").alias("record_ts"),
        F.col("last_seq.partition").alias("record_partition"),
        F.col("last_seq.offset").alias("record_offset"),
    ).distinct()


def stream_order_assembly(spark: SparkSession, tables_dir: str, batches: int | None = None) -> DataFrame:
    """Assemble whole orders from their separately delivered lines; return each order as it stands in the end."""
    run, folder, wh = _prepare(spark, "order_assembly", tables_dir, batches, import_star=False)
    assemble_orders(topic.stream_topic_folder(spark, folder, batches and 1), wh, f"{run}/checkpoint")
    return latest_orders(wh)


def assemble_orders(log: DataFrame, warehouse: StarWarehouse, checkpoint: str) -> None:
    """Write every order that a batch of the stream ``log`` adds to or changes, with all its lines so far.

    The lines of each order are state of the stream, so a line joins its order however
    late it comes.  The state grows with the number of orders: on a cluster, keep it
    on disk with Spark's RocksDB state store.
    """
    line = F.struct("seq", "product_id", "quantity", "total_amount", F.sha2("value", 256).alias("digest"))
    orders = (
        messages.loadable(messages.classify_messages(log))
        .groupBy("order_id", "customer_id")
        .agg(
            F.min("order_timestamp").alias("ordered_at"),
            F.count(F.lit(1)).alias("line_count"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("total_amount").alias("order_value"),
            F.collect_list(line).alias("lines"),
        )
    )

    def publish(changed: DataFrame, batch_id: int) -> None:
        different = F.size(F.array_distinct(F.col("lines.digest")))
        lines = F.transform(F.array_sort("lines"), lambda x: x.dropFields("digest"))
        rows = changed.withColumn("repeated_lines", F.col("line_count") - different).withColumn("lines", lines)
        warehouse.write("assembled_orders", rows, loader.load_id_of(batch_id))

    query = (
        orders.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .queryName(f"order_assembly_{uuid.uuid4().hex[:8]}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_orders(warehouse: StarWarehouse) -> DataFrame:
    """Each assembled order as the last batch that changed it left it."""
    row = F.struct(*S.ASSEMBLED_ORDER.fieldNames())
    written = warehouse.read_with_batch("assembled_orders")
    return written.groupBy("order_id", "customer_id").agg(F.max_by(row, "batch").alias("_order")).select("_order.*")
