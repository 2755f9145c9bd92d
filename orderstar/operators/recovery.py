"""Sales from rejected order messages that lack nothing a fact row needs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar import schemas as S
from orderstar.operators import messages
from orderstar.operators.ordered_scan import join_as_of


def recover_orders(decoded: DataFrame) -> DataFrame:
    """The rejected messages of ``decoded`` that can be stored as fact rows after all.

    Names, region and category play no part in a fact row, so a message that fails
    only for them is a sale.  Where a message has no price of its own, the latest
    loadable message of the same product up to its order time shows it
    (``price_source`` 'earlier').  Messages without any price, or with an amount
    that does not fit, stay rejected.
    """
    needed = F.col("failed_stage").isin(S.STAGE_CUSTOMER, S.STAGE_PRODUCT, S.STAGE_FACT)
    for c in ("order_timestamp", "quantity"):
        needed = needed & F.col(c).isNotNull()
    for c in ("order_id", "customer_id", "product_id"):
        needed = needed & (F.length(c) <= S.ID_MAX_CHARS)
    candidates = decoded.where(needed).select(
        "seq", "order_id", "order_timestamp", "customer_id", "product_id", "date_id", "quantity", "price"
    )
    unpriced = candidates.where(F.col("price").isNull())
    shown = messages.loadable(decoded).select("product_id", "order_timestamp", "seq", F.col("price").alias("earlier_price"))
    shown = shown.join(unpriced.select("product_id").distinct(), "product_id", "left_semi")
    found = join_as_of(unpriced, shown, "product_id", "order_timestamp", "order_timestamp", "seq", ["earlier_price"])
    found = found.withColumn("price", F.col("earlier_price")).drop("earlier_price")
    priced = (
        candidates.where(F.col("price").isNotNull())
        .withColumn("price_source", F.lit("own"))
        .unionByName(found.withColumn("price_source", F.lit("earlier")))
    )
    amount = messages.order_amount(F.col("price"), F.col("quantity"))
    return priced.withColumn("total_amount", amount).where(F.col("total_amount").isNotNull())
