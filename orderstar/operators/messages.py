"""Order messages: decode, classify, quarantine, audit and encode.

A message is one JSON object per order line.  Decoding never fails a batch:
each message gets ``failed_stage``, the first load stage it cannot pass:

* ``decode``   null, empty, invalid UTF-8, or not exactly one JSON object
* ``customer`` a customer key missing, a null customer id, or an over-long
  customer id, name or region
* ``product``  a product key or the price missing, a null product id, a
  price that is not a number or does not fit decimal(10,2), or an over-long
  product id, name or category
* ``fact``     no order id, timestamp, quantity or amount, or an over-long
  order id

Earlier stages still apply for a message that fails a later one (a message
failing ``product`` still updates the customer dimension).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar import schemas as S
from orderstar.functions import json_fields as J

_TEXT_KEYS = (
    "order_id",
    "customer_id",
    "customer_name",
    "customer_region",
    "product_id",
    "product_name",
    "category",
)


def _too_long(col: Column, limit: int) -> Column:
    return F.coalesce(F.length(col) > limit, F.lit(False))


def order_amount(price: Column, quantity: Column) -> Column:
    """Price times quantity in cents; null where that does not fit a fact row."""
    return (price * quantity.cast("decimal(19,0)")).try_cast("decimal(10,2)")


def classify_messages(log: DataFrame, tasks: int | None = None) -> DataFrame:
    """Decode every message of ``log`` (seq, arrival_ts, value).

    Returns one row per message with ``seq``, ``arrival_ts`` and ``value``
    kept as received, the decoded fields and ``failed_stage``.  Pure
    projection, no shuffle, unless the caller asks for a number of ``tasks`` to
    decode a log that is stored in fewer pieces.  The session then accepts
    messages that repeat a key (``spark.sql.variant.allowDuplicateKeys``).  The steps are separate projections so that the
    JSON parse and each field lookup run once per message.
    """
    text = F.col("value").cast("string")
    readable = F.col("value").isNotNull() & (F.length("value") > 0) & F.is_valid_utf8(text)
    keep = ["seq", "arrival_ts", "value"]
    log.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = (log.repartition(tasks) if tasks else log).select(
        *keep, F.when(readable, J.parse_single_object(text, S.MESSAGE_KEYS)).alias("_obj")
    )
    raw = parsed.select(
        *keep,
        F.col("_obj").isNotNull().alias("_decoded"),
        *[F.col("_obj").getField(k).alias(f"_raw_{k}") for k in S.MESSAGE_KEYS],
    )

    def r(k: str) -> Column:
        return F.col(f"_raw_{k}")

    typed = raw.select(
        *keep,
        "_decoded",
        *[J.text_value(r(k)).alias(k) for k in _TEXT_KEYS],
        *[J.is_present(r(k)).alias(f"_has_{k}") for k in S.MESSAGE_KEYS],
        # Only JSON text can start with yyyy-MM-dd, so numbers and other
        # kinds rendered as text never pass the timestamp pattern.
        J.text_value(r("order_timestamp")).alias("_ts_text"),
        J.decimal_value(r("price")).alias("price"),
        J.integral_value(r("quantity")).alias("quantity"),
        (J.is_present(r("price")) & ~J.is_json_null(r("price"))).alias("_price_given"),
    )

    price = F.col("price")
    valued = typed.withColumns(
        {
            "order_timestamp": J.wall_clock_timestamp(F.col("_ts_text")),
            "total_amount": order_amount(price, F.col("quantity")),
        }
    )

    def has(k: str) -> Column:
        return F.col(f"_has_{k}")

    customer_fail = (
        ~(has("customer_id") & has("customer_name") & has("customer_region"))
        | F.col("customer_id").isNull()
        | _too_long(F.col("customer_id"), S.ID_MAX_CHARS)
        | _too_long(F.col("customer_name"), S.NAME_MAX_CHARS)
        | _too_long(F.col("customer_region"), S.REGION_MAX_CHARS)
    )
    price_bad = F.col("_price_given") & (price.isNull() | price.try_cast("decimal(10,2)").isNull())
    product_fail = (
        ~(has("product_id") & has("product_name") & has("category") & has("price"))
        | F.col("product_id").isNull()
        | price_bad
        | _too_long(F.col("product_id"), S.ID_MAX_CHARS)
        | _too_long(F.col("product_name"), S.NAME_MAX_CHARS)
        | _too_long(F.col("category"), S.CATEGORY_MAX_CHARS)
    )
    fact_fail = (
        F.col("order_id").isNull()
        | F.col("order_timestamp").isNull()
        | F.col("quantity").isNull()
        | F.col("total_amount").isNull()
        | _too_long(F.col("order_id"), S.ID_MAX_CHARS)
    )
    stage = (
        F.when(~F.col("_decoded"), F.lit(S.STAGE_DECODE))
        .when(customer_fail, F.lit(S.STAGE_CUSTOMER))
        .when(product_fail, F.lit(S.STAGE_PRODUCT))
        .when(fact_fail, F.lit(S.STAGE_FACT))
    )
    # The decoded row is emitted through a one-element generator.  Filters on
    # the result (``failed_stage``, dates) cannot be pushed below a generator,
    # so Catalyst never inlines the JSON parse once per referenced field into
    # a pushed-down predicate: each message is parsed exactly once.
    decoded = F.struct(
        F.col("seq"),
        F.col("arrival_ts"),
        F.col("value"),
        F.col("order_id"),
        F.col("order_timestamp"),
        F.to_date("order_timestamp").alias("date_id"),
        F.col("customer_id"),
        F.col("customer_name"),
        F.col("customer_region"),
        F.col("product_id"),
        F.col("product_name"),
        F.col("category"),
        F.col("price"),
        F.col("quantity"),
        F.col("total_amount"),
        stage.alias("failed_stage"),
    )
    return valued.select(F.inline(F.array(decoded)))


def decode_orders(log: DataFrame) -> DataFrame:
    """Typed fields and ``failed_stage`` for every message, repeats kept."""
    return classify_messages(log).select(*S.DECODED_COLUMNS)


def passes_customer_stage(decoded: DataFrame) -> DataFrame:
    """Messages whose customer attributes load (failed later or not at all)."""
    stage = F.col("failed_stage")
    return decoded.where(stage.isNull() | stage.isin(S.STAGE_PRODUCT, S.STAGE_FACT))


def passes_product_stage(decoded: DataFrame) -> DataFrame:
    """Messages whose product attributes load (failed at ``fact`` or not at all)."""
    stage = F.col("failed_stage")
    return decoded.where(stage.isNull() | (stage == S.STAGE_FACT))


def loadable(decoded: DataFrame) -> DataFrame:
    """Messages that pass every stage and become fact rows."""
    return decoded.where(F.col("failed_stage").isNull())


def rejected_orders(classified: DataFrame) -> DataFrame:
    """Quarantine rows: every message that fails a stage, bytes as received."""
    return classified.where(F.col("failed_stage").isNotNull()).select(
        "seq", "arrival_ts", "value", "failed_stage"
    )


def duplicate_messages(log: DataFrame) -> DataFrame:
    """Payloads delivered more than once, compared byte for byte.

    One row per repeated non-null value with the first and last seq holding
    it.  A first pass groups on a 64-bit hash and the length only, so the
    shuffle carries 16 bytes per distinct payload instead of the payload;
    the exact byte comparison then runs only over the candidate rows.  Both
    aggregations combine partially on each task, so a payload repeated a
    huge number of times costs one row per task before the shuffle.
    """
    present = log.where(F.col("value").isNotNull()).select(
        "seq", "value", F.xxhash64("value").alias("_h"), F.length("value").alias("_n")
    )
    candidates = (
        present.groupBy("_h", "_n").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1).drop("_c")
    )
    return (
        present.join(candidates, ["_h", "_n"], "left_semi")
        .groupBy("_h", "_n", "value")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("copies") > 1)
        .select("first_seq", "last_seq", "copies")
    )


def stage_counts(classified: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Loaded and rejected-by-stage counts, optionally per ``group_cols``."""
    stage = F.col("failed_stage")

    def count_where(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    aggs = [
        F.count(F.lit(1)).alias("messages"),
        count_where(stage.isNull()).alias("loaded"),
        *[count_where(stage == s).alias(f"rejected_{s}") for s in S.STAGES],
    ]
    if group_cols:
        return classified.groupBy(*group_cols).agg(*aggs)
    return classified.agg(*aggs)


def iso_timestamp(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss``, a six-digit fraction only when non-zero, then ``Z``."""
    written = ts.cast("string")  # keeps the wall clock, whatever the session's time zone
    fraction = F.rpad(F.substring(written, 21, 6), 6, "0")
    return F.concat(
        F.translate(F.substring(written, 1, 19), " ", "T"),
        F.when(F.length(written) > 19, F.concat(F.lit("."), fraction)).otherwise(F.lit("")),
        F.lit("Z"),
    )


def encode_orders(decoded: DataFrame) -> DataFrame:
    """Order messages (seq, value as JSON text) for the loadable decoded orders, with arrival_ts if given.

    Each value is one JSON object with exactly the ten message keys; a null
    field is written as an explicit ``null``.  Price is a JSON number equal
    to the decoded price, quantity a JSON integer, text exact.  Decoding the
    output gives back the input's fields.
    """
    body = F.struct(
        F.col("order_id"),
        iso_timestamp(F.col("order_timestamp")).alias("order_timestamp"),
        F.col("customer_id"),
        F.col("customer_name"),
        F.col("customer_region"),
        F.col("product_id"),
        F.col("product_name"),
        F.col("category"),
        F.col("price"),
        F.col("quantity"),
    )
    kept = [c for c in ("seq", "arrival_ts") if c in decoded.columns]
    return loadable(decoded).select(*kept, F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))
