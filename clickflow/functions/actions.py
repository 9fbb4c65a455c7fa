"""Column rules for user actions: the kind of an action and its category ids.

An action row is one kind only, decided in this order:

* a click if ``click_category_id`` is not ``-1``;
* else an order if ``order_category_ids`` is not exactly ``'null'``;
* else a payment if ``pay_category_ids`` is not exactly ``'null'``;
* else nothing (a search or a plain view).

The sentinels are case-sensitive, so ``'NULL'`` is an id list. A click
contributes its parsed category id as decimal text; an order or payment
contributes every element of its comma-separated list, untrimmed, so ``'07'``
and ``'7'`` differ and ``'8,8'`` counts twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow.functions.splitting import COMMA, split_fields

CLICK = "click"
ORDER = "order"
PAY = "pay"
KINDS = (CLICK, ORDER, PAY)

NO_CLICK = -1
NO_LIST = "null"


def action_kind(
    click_category_id: Column | None = None,
    order_category_ids: Column | None = None,
    pay_category_ids: Column | None = None,
) -> Column:
    """``'click'``, ``'order'``, ``'pay'`` or null for an action row."""
    click = F.col("click_category_id") if click_category_id is None else click_category_id
    order = F.col("order_category_ids") if order_category_ids is None else order_category_ids
    pay = F.col("pay_category_ids") if pay_category_ids is None else pay_category_ids
    return (
        F.when(click != F.lit(NO_CLICK), F.lit(CLICK))
        .when(order != F.lit(NO_LIST), F.lit(ORDER))
        .when(pay != F.lit(NO_LIST), F.lit(PAY))
    )


def category_ids(kind: Column | None = None) -> Column:
    """The category ids (``array<string>``) an action contributes under its kind."""
    k = action_kind() if kind is None else kind
    return (
        F.when(k == F.lit(CLICK), F.array(F.col("click_category_id").cast("string")))
        .when(k == F.lit(ORDER), split_fields(F.col("order_category_ids"), COMMA))
        .when(k == F.lit(PAY), split_fields(F.col("pay_category_ids"), COMMA))
        .otherwise(F.array().cast("array<string>"))
    )


def basket_size() -> Column:
    """Number of category ids in an order's list (meaningful for orders only)."""
    return F.size(split_fields(F.col("order_category_ids"), COMMA)).cast("long")


def is_click() -> Column:
    """True for click actions (a click category other than -1)."""
    return F.col("click_category_id") != F.lit(NO_CLICK)


def is_order() -> Column:
    """True for order actions under the one-kind rule."""
    return action_kind() == F.lit(ORDER)


def is_pay() -> Column:
    """True for payment actions under the one-kind rule."""
    return action_kind() == F.lit(PAY)
