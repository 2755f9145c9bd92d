"""Ready-to-run jobs: each takes a SparkSession and the folder of the tables.

A job reads the tables it needs from ``tables_dir`` (``{tables_dir}/{name}.parquet``),
runs one report, audit, history or load, and returns the result DataFrame.
Parameters default to the values a scheduled run would use; every clock
(``as_of``, ``load_ts``) is a parameter so that reruns are reproducible.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.clock import wall_clock
from orderstar.operators import audits, calendar, dimensions, facts, messages, privacy, recovery, repairs
from orderstar.plans import buying, reports
from orderstar.plans.load import load_batch
from orderstar.session import new_run_dir, stage
from orderstar.sources import catalog, tables, topic
from orderstar.sources.warehouse import StarWarehouse

DEFAULT_REPORT_YEAR = 2025
DEFAULT_REPORT_MONTH = 4
DEFAULT_CURRENT_AS_OF = dt.date(2025, 9, 15)
DEFAULT_TOP_AS_OF = dt.datetime(2025, 10, 1)
DEFAULT_TOP_START = dt.date(2026, 1, 1)
DEFAULT_FEED_SINCE = dt.datetime(2025, 9, 1)
DEFAULT_LOAD_TS = dt.datetime(2026, 7, 1)
DEFAULT_FORECAST_AS_OF = dt.datetime(2025, 9, 1)
DEFAULT_DORMANT_BEFORE = dt.datetime(2024, 7, 1)


def star(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four star tables of ``tables_dir`` by name."""
    return {
        tables.FACTS: tables.read_facts(spark, tables_dir),
        tables.CUSTOMERS: tables.read_customers(spark, tables_dir),
        tables.PRODUCTS: tables.read_products(spark, tables_dir),
        tables.DATES: tables.read_dates(spark, tables_dir),
    }


def monthly_sales(
    spark: SparkSession, tables_dir: str, year: int = DEFAULT_REPORT_YEAR, month: int = DEFAULT_REPORT_MONTH
) -> DataFrame:
    t = star(spark, tables_dir)
    return reports.monthly_sales(t[tables.FACTS], t[tables.DATES], t[tables.PRODUCTS], t[tables.CUSTOMERS], year, month)


def monthly_sales_current(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = DEFAULT_CURRENT_AS_OF,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    t = star(spark, tables_dir)
    return reports.monthly_sales_current(
        t[tables.FACTS], t[tables.DATES], t[tables.PRODUCTS], t[tables.CUSTOMERS], as_of, year, month
    )


def monthly_sales_all_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = star(spark, tables_dir)
    return reports.monthly_sales_all_months(t[tables.FACTS], t[tables.DATES], t[tables.PRODUCTS], t[tables.CUSTOMERS])


def monthly_sales_approx(
    spark: SparkSession, tables_dir: str, year: int = DEFAULT_REPORT_YEAR, month: int = DEFAULT_REPORT_MONTH
) -> DataFrame:
    t = star(spark, tables_dir)
    return reports.monthly_sales_approx(
        t[tables.FACTS], t[tables.DATES], t[tables.PRODUCTS], t[tables.CUSTOMERS], year, month
    )


def top_repeat_customers(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = DEFAULT_TOP_AS_OF,
    days: int = 30,
    k: int = 5,
) -> DataFrame:
    t = star(spark, tables_dir)
    return reports.top_repeat_customers(t[tables.FACTS], t[tables.CUSTOMERS], as_of, days, k)


def product_sales_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = star(spark, tables_dir)
    return reports.product_sales_stats(t[tables.FACTS], t[tables.PRODUCTS])


def multi_region_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = star(spark, tables_dir)
    return reports.multi_region_customers(t[tables.FACTS], t[tables.CUSTOMERS])


def star_join_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = star(spark, tables_dir)
    return reports.star_join_orders(t[tables.FACTS], t[tables.DATES], t[tables.PRODUCTS], t[tables.CUSTOMERS])


def sales_by_period(spark: SparkSession, tables_dir: str, grain: str = "month") -> DataFrame:
    t = star(spark, tables_dir)
    return reports.sales_by_period(t[tables.FACTS], t[tables.DATES], grain)


def sales_rollup_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = star(spark, tables_dir)
    return reports.sales_rollup_periods(t[tables.FACTS], t[tables.DATES])


def holiday_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.mark_holidays(tables.read_dates(spark, tables_dir), tables.read_holidays(spark, tables_dir))


def sales_by_day_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sales_by_day_type(tables.read_facts(spark, tables_dir), holiday_calendar(spark, tables_dir))



def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buying.customer_cohort_retention(tables.read_facts(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buying.products_bought_together(tables.read_facts(spark, tables_dir))


def demand_forecast(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_FORECAST_AS_OF, days: int = 30
) -> DataFrame:
    return buying.demand_forecast(tables.read_facts(spark, tables_dir), as_of, days)


def sales_by_price_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = stage(messages.decode_orders(tables.read_messages(spark, tables_dir)), "decoded")
    return buying.sales_by_price_period(decoded)


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.key_violations(star(spark, tables_dir))


def orphan_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.orphan_facts(star(spark, tables_dir))


def star_integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.star_integrity_audit(star(spark, tables_dir))


def fact_change_feed(spark: SparkSession, tables_dir: str, since: dt.datetime = DEFAULT_FEED_SINCE) -> DataFrame:
    return facts.change_feed(tables.read_facts(spark, tables_dir), since)


def decode_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.decode_orders(tables.read_messages(spark, tables_dir))


def rejected_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.rejected_orders(messages.classify_messages(tables.read_messages(spark, tables_dir)))


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.duplicate_messages(tables.read_messages(spark, tables_dir))



def unique_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = messages.decode_orders(tables.read_messages(spark, tables_dir))
    return facts.first_arrivals(decoded, tables.read_facts(spark, tables_dir))


def _fresh_warehouse(spark: SparkSession, label: str, tables_dir: str | None, only: tuple[str, ...] | None = None):
    """A new warehouse under the shared root, seeded with (some of) the star tables of ``tables_dir``."""
    existing = tables_dir if only is None or tables.FACTS in only else None
    wh = StarWarehouse(spark, new_run_dir(spark, label), existing)
    if tables_dir is not None:
        wh.import_star(tables_dir, only=only)
    return wh


def customer_upsert(spark: SparkSession, tables_dir: str, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Merge the log's customers into the stored customer dimension and return it."""
    wh = _fresh_warehouse(spark, "customer_upsert", tables_dir, only=(tables.CUSTOMERS,))
    log = tables.read_messages(spark, tables_dir)
    merged = dimensions.customer_upsert(wh.customers(with_arrival=True), messages.decode_orders(log), load_ts)
    wh.write(tables.CUSTOMERS, merged, 1)
    return wh.customers()


def product_upsert(spark: SparkSession, tables_dir: str, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Merge the log's products into the stored product dimension and return it."""
    wh = _fresh_warehouse(spark, "product_upsert", tables_dir, only=(tables.PRODUCTS,))
    log = tables.read_messages(spark, tables_dir)
    merged = dimensions.product_upsert(wh.products(with_arrival=True), messages.decode_orders(log), load_ts)
    wh.write(tables.PRODUCTS, merged, 1)
    return wh.products()


def repair_stored_keys(warehouse: StarWarehouse, load_id: int) -> DataFrame:
    """Leave one row per id in the stored customer and product dimensions, as load ``load_id``.

    All other rows move to the table ``removed_customers`` or ``removed_products``.
    Returns every kept row with the number of rows that had its id.
    """
    kept = {}
    for name, key, removed in (
        (tables.CUSTOMERS, dimensions.CUSTOMER_KEY, "removed_customers"),
        (tables.PRODUCTS, dimensions.PRODUCT_KEY, "removed_products"),
    ):
        stored = warehouse.read(name, before=load_id)
        kept[name] = stage(repairs.last_loaded(stored, key), "kept-rows")
        warehouse.write(removed, repairs.removed_rows(stored, kept[name]), load_id)
        warehouse.write(name, kept[name], load_id)
    none = F.lit(None).cast("string")
    stamps = ["created_at", "updated_at", "copies"]
    customers = kept[tables.CUSTOMERS].select(
        F.lit("customer").alias("dimension"), F.col("customer_id").alias("id"), F.col("customer_name").alias("name"),
        "customer_region", none.alias("category"), F.lit(None).cast("decimal(10,2)").alias("price"), *stamps,
    )
    products = kept[tables.PRODUCTS].select(
        F.lit("product").alias("dimension"), F.col("product_id").alias("id"), F.col("product_name").alias("name"),
        none.alias("customer_region"), "category", "price", *stamps,
    )
    return customers.unionByName(products)


def repair_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restore the keys of both dimensions, so that reports stop counting sales twice."""
    wh = _fresh_warehouse(spark, "repair_dimension_keys", tables_dir, only=(tables.CUSTOMERS, tables.PRODUCTS))
    return repair_stored_keys(wh, 1)


def remove_reloaded_facts(warehouse: StarWarehouse, load_id: int, gap_seconds: int = 60) -> DataFrame:
    """Replace the stored fact table by one without reloaded lines, as load ``load_id``.

    Removed rows move to the table ``removed_facts``.  Returns each line that lost rows.
    """
    stored = warehouse.facts(before=load_id)
    found = stage(repairs.find_reloads(stored, gap_seconds), "reloads")
    repeated = stage(found.where("line_rows > 1"), "repeated-lines")  # no other line can lose rows
    removed = repairs.removed_rows(repairs.each_copy(repeated).select(*stored.columns), repeated.where("stays"))
    warehouse.write("removed_facts", removed, load_id)
    kept = found.where("stays").select(*stored.columns)
    warehouse.write_facts(kept.withColumn("seq", F.lit(None)), load_id, whole=True)
    return repairs.reload_report(repeated)


def repair_reloaded_facts(spark: SparkSession, tables_dir: str, gap_seconds: int = 60) -> DataFrame:
    """Remove lines that replays and reloads stored again, so that reports count them once."""
    wh = _fresh_warehouse(spark, "repair_reloaded_facts", tables_dir, only=(tables.FACTS,))
    return remove_reloaded_facts(wh, 1, gap_seconds)


def standardise_stored_labels(warehouse: StarWarehouse, load_id: int) -> DataFrame:
    """Give each region and category of the stored dimensions one spelling, as load ``load_id``; return all spellings."""
    customers, products = warehouse.read(tables.CUSTOMERS, load_id), warehouse.read(tables.PRODUCTS, load_id)
    spellings = stage(repairs.label_spellings(customers, products), "spellings")
    warehouse.write(tables.CUSTOMERS, repairs.with_standard_labels(customers, "customer_region", spellings), load_id)
    warehouse.write(tables.PRODUCTS, repairs.with_standard_labels(products, "category", spellings), load_id)
    return spellings


def standardise_report_labels(spark: SparkSession, tables_dir: str, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Merge the log into both dimensions, then give every region and category one spelling."""
    wh = _fresh_warehouse(spark, "standardise_report_labels", tables_dir, only=(tables.CUSTOMERS, tables.PRODUCTS))
    decoded = stage(messages.decode_orders(tables.read_messages(spark, tables_dir)), "decoded")
    wh.write(tables.CUSTOMERS, dimensions.customer_upsert(wh.customers(with_arrival=True), decoded, load_ts), 1)
    wh.write(tables.PRODUCTS, dimensions.product_upsert(wh.products(with_arrival=True), decoded, load_ts), 1)
    return standardise_stored_labels(wh, 2)


def recover_into(warehouse: StarWarehouse, classified: DataFrame, load_id: int, load_ts: dt.datetime) -> DataFrame:
    """Store what can be recovered of the rejected messages as facts; only the others stay in quarantine.

    ``classified`` are all messages so far, with ``failed_stage``.  Returns the recovered ones.
    """
    recovered = stage(recovery.recover_orders(classified), "recovered")
    warehouse.write_facts(recovered.withColumn("created_at", wall_clock(load_ts)), load_id)
    left = warehouse.read("quarantine", before=load_id).join(recovered.select("seq"), "seq", "left_anti")
    warehouse.write("quarantine", left, load_id, whole=True)
    return recovered


def recover_rejected_orders(spark: SparkSession, tables_dir: str, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Quarantine the log's rejected messages, then recover the sales among them."""
    wh = _fresh_warehouse(spark, "recover_rejected_orders", tables_dir, only=(tables.FACTS,))
    classified = stage(messages.classify_messages(tables.read_messages(spark, tables_dir)), "classified")
    wh.write("quarantine", messages.rejected_orders(classified), 1)
    return recover_into(wh, classified, 2, load_ts)


def anonymise_into(
    warehouse: StarWarehouse, facts: DataFrame, customers: DataFrame, decoded: DataFrame, before: dt.datetime
) -> DataFrame:
    """Write ``facts`` and ``customers`` to a new star without the identity of dormant customers.

    The new star is a folder of its own: next to the old rows, order ids would
    still link old and new customer ids.  Delete the old star once this one is in
    use.  Returns the dormant customers with the number of rows changed.
    """
    dormant = stage(privacy.dormant_customers(facts, decoded, before), "dormant")
    new_ids = privacy.with_new_ids(dormant)
    warehouse.write_facts(privacy.replace_ids(facts, new_ids).withColumn("seq", F.lit(None)), 1)
    anonymous = privacy.replace_ids(customers, new_ids, erase=("customer_name",))
    warehouse.write(tables.CUSTOMERS, anonymous.withColumn("last_seq", F.lit(None)), 1)
    held = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("dimension_rows"))
    rows = F.coalesce("dimension_rows", F.lit(0)).alias("dimension_rows")
    return dormant.join(held, "customer_id", "left").select("customer_id", "last_order_at", "fact_rows", rows)


def anonymise_dormant_customers(
    spark: SparkSession, tables_dir: str, before: dt.datetime = DEFAULT_DORMANT_BEFORE
) -> DataFrame:
    """Remove the identity of customers who stopped ordering; sales by region and category stay the same."""
    wh = _fresh_warehouse(spark, "anonymise_dormant_customers", None)
    decoded = messages.decode_orders(tables.read_messages(spark, tables_dir))
    return anonymise_into(wh, tables.read_facts(spark, tables_dir), tables.read_customers(spark, tables_dir), decoded, before)


def star_schema_setup(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Set up the star schema as named tables, twice, and describe them as another session sees them.

    Without a ``namespace``, a new one is taken.  The second run finds every table and changes nothing.
    """
    namespace = namespace or f"{catalog.DEFAULT_NAMESPACE}_{uuid.uuid4().hex[:8]}"
    for _ in range(2):
        catalog.create_star(spark, tables_dir, namespace)
    return catalog.describe_star(spark.newSession(), namespace)


def calendar_top_up(
    spark: SparkSession, tables_dir: str, start: dt.date = DEFAULT_TOP_START, days: int = calendar.DEFAULT_DAYS
) -> DataFrame:
    """Append the missing days of a year from ``start`` to the stored calendar and return it."""
    wh = _fresh_warehouse(spark, "calendar_top_up", tables_dir, only=(tables.DATES,))
    wh.write(tables.DATES, calendar.missing_dates(wh.dates(), calendar.calendar_build(spark, start, days)), 1)
    return wh.dates()


def fact_append(spark: SparkSession, tables_dir: str, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Append the log's loadable lines to the stored fact table and return the whole table."""
    wh = _fresh_warehouse(spark, "fact_append", tables_dir, only=(tables.FACTS,))
    decoded = messages.decode_orders(tables.read_messages(spark, tables_dir))
    wh.write_facts(facts.fact_rows(decoded, load_ts), 1)
    return wh.facts()


def star_load_batch(spark: SparkSession, tables_dir: str, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Load the whole message log into the stored star schema; return the loaded fact rows."""
    wh = _fresh_warehouse(spark, "star_load_batch", tables_dir)
    load_batch(wh, tables.read_messages(spark, tables_dir), 1, load_ts)
    return wh.loaded_facts(1)


def log_to_monthly_sales(spark: SparkSession, tables_dir: str, year: int = 2026, month: int = 4,
                         load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Load the message log into an empty star schema, then report one month's sales."""
    wh = _fresh_warehouse(spark, "log_to_monthly_sales", None)
    load_batch(wh, tables.read_messages(spark, tables_dir), 1, load_ts)
    return reports.monthly_sales(wh.facts(with_month=True), wh.dates(), wh.products(), wh.customers(), year, month)


def encode_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loadable messages of the log re-encoded as order JSON."""
    return messages.encode_orders(messages.decode_orders(tables.read_messages(spark, tables_dir)))


def publish_orders(spark: SparkSession, tables_dir: str, files: int | None = None) -> DataFrame:
    """Publish the encoded loadable messages to a topic folder and return what was written."""
    folder = new_run_dir(spark, "publish_orders") + "/orders"
    encoded = messages.encode_orders(messages.classify_messages(tables.read_messages(spark, tables_dir)))
    records = encoded.withColumn("value", F.encode("value", "UTF-8"))
    topic.write_topic_folder(records, folder, files)
    return topic.read_topic_folder(spark, folder).select("seq", "value")
