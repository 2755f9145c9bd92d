"""A plain-Python, row-at-a-time decoder used only as a brute-force check.

It states the message rules directly with the standard library so that the
Spark decoder can be compared with it message by message.
"""

from __future__ import annotations

import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

KEYS = (
    "order_id",
    "order_timestamp",
    "customer_id",
    "customer_name",
    "customer_region",
    "product_id",
    "product_name",
    "category",
    "price",
    "quantity",
)
TEXT_KEYS = ("order_id", "customer_id", "customer_name", "customer_region", "product_id", "product_name", "category")
_TS = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2})?)(?:\.(\d+))?)?\s*(?:[Zz]|[+-]\d{2}(?::?\d{2})?)?$")
_MAX_10_2 = Decimal("99999999.99")


def _reject_constant(name):
    raise ValueError(name)


def _ts(text):
    if not isinstance(text, str):
        return None
    m = _TS.match(text)
    if not m:
        return None
    date, time, frac = m.groups()
    s = date + ("T" + time if time else "")
    if time and len(time) == 5:
        s += ":00"
    try:
        out = datetime.fromisoformat(s)
    except ValueError:
        return None
    if frac:
        out = out.replace(microsecond=int(frac[:6].ljust(6, "0")))
    return out


def _price(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        d = Decimal(repr(v)) if isinstance(v, float) else Decimal(v)
    elif isinstance(v, str):
        try:
            d = Decimal(v.strip())
        except InvalidOperation:
            return None
        if not d.is_finite():
            return None
    else:
        return None
    d = d.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    if abs(d) >= Decimal("1e12"):
        return None
    return d


def _quantity(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(2**63) <= v < 2**63 else None
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return None


def _cents(d):
    if d is None:
        return None
    c = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return c if abs(c) <= _MAX_10_2 else None


def decode(value: bytes | None) -> dict:
    """Decode one message into the decoded-order fields and failed_stage."""
    out = {k: None for k in ("order_id", "order_timestamp", "date_id", *TEXT_KEYS[1:], "price", "quantity", "total_amount")}
    out["failed_stage"] = "decode"
    if not value:
        return out
    try:
        obj = json.loads(value.decode("utf-8"), parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError):
        return out
    if not isinstance(obj, dict):
        return out

    def text(k):
        v = obj.get(k)
        if v is None or isinstance(v, str):
            return v
        return json.dumps(v)

    for k in TEXT_KEYS:
        out[k] = text(k)
    ts = _ts(obj.get("order_timestamp"))
    out["order_timestamp"] = ts
    out["date_id"] = ts.date() if ts else None
    price = _price(obj.get("price"))
    qty = _quantity(obj.get("quantity"))
    out["price"] = price
    out["quantity"] = qty
    total = _cents(price * qty) if price is not None and qty is not None else None
    out["total_amount"] = total

    def long(k, n):
        return out[k] is not None and len(out[k]) > n

    if (
        any(k not in obj for k in ("customer_id", "customer_name", "customer_region"))
        or out["customer_id"] is None
        or long("customer_id", 50)
        or long("customer_name", 100)
        or long("customer_region", 50)
    ):
        stage = "customer"
    elif (
        any(k not in obj for k in ("product_id", "product_name", "category", "price"))
        or out["product_id"] is None
        or (obj.get("price") is not None and (price is None or _cents(price) is None))
        or long("product_id", 50)
        or long("product_name", 100)
        or long("category", 50)
    ):
        stage = "product"
    elif (
        out["order_id"] is None
        or ts is None
        or qty is None
        or total is None
        or long("order_id", 50)
    ):
        stage = "fact"
    else:
        stage = None
    out["failed_stage"] = stage
    return out
