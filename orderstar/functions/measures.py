"""Sales measures shared by the reports.

Money is summed exactly in decimal.  Averages divide the exact sum, cast to
double, by the count of non-null values, so every report agrees to the last
bit with an exact computation and no row is lost to a division by zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(values: Column) -> Column:
    """Mean of non-null decimals: exact sum cast to double over the count."""
    return F.try_divide(F.sum(values).cast("double"), F.count(values))


def sales_measures(
    orders: str = "total_orders",
    spent: str = "total_sales",
    mean: str = "average_order_value",
    quantity: str | None = "total_quantity",
    approximate_orders: bool = False,
) -> list[Column]:
    """Distinct orders, units, exact money sum and mean amount per line."""
    order_count = (
        F.approx_count_distinct("order_id", 0.01) if approximate_orders else F.count_distinct("order_id")
    )
    out = [order_count.cast("bigint").alias(orders)]
    if quantity:
        out.append(F.sum("quantity").cast("bigint").alias(quantity))
    out.append(F.sum("total_amount").cast("decimal(20,2)").alias(spent))
    out.append(exact_mean(F.col("total_amount")).alias(mean))
    return out


def unit_price(total_amount: Column, quantity: Column) -> Column:
    """Amount per unit rounded half away from zero to 8 places; null for 0 units."""
    return F.round(F.try_divide(total_amount, quantity), 8).cast("decimal(18,8)")
