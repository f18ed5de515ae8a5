"""The sales star: four dimensions and an item-grain fact, in two variants.

* The natural-key star keeps the shop's own ids.  Items whose product or
  seller is unknown stay in the fact.
* The keyed star numbers each dimension 1..N and replaces the ids in the
  fact by those keys; an item whose customer, product or seller is unknown
  is dropped.

Dimensions are distinct on the whole row, so an id with two different rows
(a customer recorded with two cities) is kept twice and multiplies its fact
rows.  :func:`repeated_dimension_ids` lists such ids.

All joins that meet the fact are on ``order_id`` first (items, orders,
payment totals and review means share one hash partitioning), then on the
dimension ids, where AQE broadcasts the small sides and splits hot sellers
and products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.calendar import calendar_columns, date_key
from souk.operators.joins import multiply_by_matches
from souk.operators.sequence import add_position
from souk.sources.raw import RawTables

CUSTOMER_COLUMNS = ["customer_id", "customer_city", "customer_state"]
PRODUCT_COLUMNS = ["product_id", "category_name", "product_weight_g", "product_length_cm",
                   "product_height_cm", "product_width_cm"]
SELLER_COLUMNS = ["seller_id", "seller_city", "seller_state"]
FACT_MEASURES = ["price", "freight_value", "payment_value", "review_score"]
NATURAL_FACT_COLUMNS = ["order_id", "order_item_id", "customer_id", "product_id", "seller_id",
                        "date_key", *FACT_MEASURES]
KEYED_FACT_COLUMNS = ["order_id", "order_item_id", "customer_key", "product_key", "seller_key",
                      "date_key", *FACT_MEASURES]


def _ascending(columns: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]


# ---------------------------------------------------------------- dimensions

def dim_customers(raw: RawTables) -> DataFrame:
    """Distinct (customer_id, customer_city, customer_state) rows."""
    return raw.customers.select(*CUSTOMER_COLUMNS).distinct()


def dim_sellers(raw: RawTables) -> DataFrame:
    """Distinct (seller_id, seller_city, seller_state) rows."""
    return raw.sellers.select(*SELLER_COLUMNS).distinct()


def dim_products(raw: RawTables) -> DataFrame:
    """Products with the English category; untranslated or missing categories are null.

    The translation is an exact-text left join, so a category with a trailing
    space or another capitalisation finds no translation.
    """
    names = raw.category_names.select(
        "product_category_name", F.col("product_category_name_english").alias("category_name"))
    joined = raw.products.join(names, "product_category_name", "left")
    return joined.select(*PRODUCT_COLUMNS).distinct()


def dim_date(raw: RawTables, monday_zero: bool = False) -> DataFrame:
    """One row per calendar day with at least one order, with its calendar parts.

    ``weekday`` counts Sunday as 1 (``monday_zero=False``) or Monday as 0.
    """
    days = (raw.market_orders
            .select(F.to_date("order_purchase_timestamp").alias("d"))
            .where(F.col("d").isNotNull()).distinct())
    return days.select(*calendar_columns(F.col("d"), monday_zero))


def with_key(dim: DataFrame, key: str) -> DataFrame:
    """Add a dense surrogate key 1..N, ascending over all columns left to right, nulls first."""
    return add_position(dim, _ascending(dim.columns), key)


def dim_customers_keyed(raw: RawTables) -> DataFrame:
    return with_key(dim_customers(raw), "customer_key")


def dim_products_keyed(raw: RawTables) -> DataFrame:
    return with_key(dim_products(raw), "product_key")


def dim_sellers_keyed(raw: RawTables) -> DataFrame:
    return with_key(dim_sellers(raw), "seller_key")


def repeated_dimension_ids(raw: RawTables) -> DataFrame:
    """Ids with two or more rows in their dimension, and how many rows they have."""
    parts = []
    for name, dim, key in (("customers", dim_customers(raw), "customer_id"),
                           ("products", dim_products(raw), "product_id"),
                           ("sellers", dim_sellers(raw), "seller_id")):
        parts.append(dim.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
                     .where(F.col("rows") > 1)
                     .select(F.lit(name).alias("dimension"), F.col(key).alias("id"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------- order aggregates

def order_payment_totals(raw: RawTables) -> DataFrame:
    """Exact total of the non-null payment values of each order (null if all are null)."""
    return raw.order_payments.groupBy("order_id").agg(F.sum("payment_value").cast("decimal(18,2)")
                                                      .alias("payment_value"))


def order_review_means(raw: RawTables) -> DataFrame:
    """Mean of the non-null review scores of each order, over all of its reviews."""
    return raw.order_reviews.groupBy("order_id").agg(
        F.avg(F.col("review_score").cast("double")).alias("review_score"))


def order_item_totals(raw: RawTables) -> DataFrame:
    """Per order: item rows with an item id, and price and freight totals (0 when all null)."""
    zero = F.lit(0).cast("decimal(18,2)")
    return raw.order_items.groupBy("order_id").agg(
        F.count("order_item_id").alias("item_count"),
        F.coalesce(F.sum("price"), zero).cast("decimal(18,2)").alias("total_price"),
        F.coalesce(F.sum("freight_value"), zero).cast("decimal(18,2)").alias("total_freight"))


# ---------------------------------------------------------------------- fact

def _orders(raw: RawTables) -> DataFrame:
    return raw.market_orders.select(
        "order_id", "customer_id",
        date_key(F.to_date("order_purchase_timestamp")).alias("date_key"))


def _items_with_orders(raw: RawTables, with_payments: bool = True,
                       with_reviews: bool = True, orders: DataFrame | None = None) -> DataFrame:
    """Items of existing orders, with the order's customer, date key, payments and reviews.

    Every join here is on ``order_id``, so the four inputs are partitioned
    once by it and joined without further exchanges.  ``orders`` may already
    carry customer columns (see :func:`sales_view`), so the items never need
    a second shuffle by customer.
    """
    orders = orders if orders is not None else _orders(raw)
    items = raw.order_items.select("order_id", "order_item_id", "product_id", "seller_id",
                                   "price", "freight_value")
    out = items.join(orders, "order_id", "inner")
    if with_payments:
        out = out.join(order_payment_totals(raw), "order_id", "left")
    else:
        out = out.withColumn("payment_value", F.lit(None).cast("decimal(18,2)"))
    if with_reviews:
        out = out.join(order_review_means(raw), "order_id", "left")
    else:
        out = out.withColumn("review_score", F.lit(None).cast("double"))
    return out


def fact_order_items_natural(raw: RawTables) -> DataFrame:
    """Item fact keyed by natural ids; unknown customers, products and sellers stay.

    Each item is repeated once per dimension row of its customer, product and
    seller (once when the id is unknown), as a left join to each dimension's
    ids would.
    """
    out = _items_with_orders(raw)
    out = multiply_by_matches(out, dim_customers(raw), "customer_id")
    out = multiply_by_matches(out, dim_products(raw), "product_id")
    out = multiply_by_matches(out, dim_sellers(raw), "seller_id")
    return out.select(*NATURAL_FACT_COLUMNS)


def fact_order_items_keyed(raw: RawTables, customers_keyed: DataFrame | None = None,
                           products_keyed: DataFrame | None = None,
                           sellers_keyed: DataFrame | None = None) -> DataFrame:
    """Item fact keyed by surrogate keys; items without a known customer, product or seller drop."""
    customers_keyed = customers_keyed if customers_keyed is not None else dim_customers_keyed(raw)
    products_keyed = products_keyed if products_keyed is not None else dim_products_keyed(raw)
    sellers_keyed = sellers_keyed if sellers_keyed is not None else dim_sellers_keyed(raw)
    # Customers meet the orders first, so the items are shuffled by order only.
    orders = _orders(raw).join(customers_keyed.select("customer_key", "customer_id"),
                               "customer_id")
    out = (_items_with_orders(raw, orders=orders)
           .join(products_keyed.select("product_key", "product_id"), "product_id")
           .join(sellers_keyed.select("seller_key", "seller_id"), "seller_id"))
    return out.select(*KEYED_FACT_COLUMNS)


# ---------------------------------------------------------------- sales view

SALES_COLUMNS = ["order_id", "order_item_id", "customer_id", "customer_city", "customer_state",
                 "product_id", "category_name", "seller_id", "seller_city", "seller_state",
                 "date_key", *FACT_MEASURES]


def sales_view(raw: RawTables, with_payments: bool = True, with_reviews: bool = True,
               with_sellers: bool = True) -> DataFrame:
    """The keyed fact joined back to its three dimensions, built from the raw tables.

    Joining the keyed fact to a dimension on its surrogate key yields, per
    fact row, exactly the dimension row the key was taken from.  So the same
    rows come from inner-joining the items to the distinct dimensions on the
    natural ids, without numbering the dimensions first.  Reports read this
    view.  Without sellers it keeps the items' seller ids, known or not, for
    reports that sum up by seller before they join the sellers.
    """
    # Customers meet the orders first, so the items are shuffled by order only.
    orders = _orders(raw).join(dim_customers(raw), "customer_id")
    base = _items_with_orders(raw, with_payments, with_reviews, orders=orders)
    out = base.join(dim_products(raw).select("product_id", "category_name"), "product_id")
    if not with_sellers:
        return out.select(*[c for c in SALES_COLUMNS if c not in ("seller_city", "seller_state")])
    return out.join(dim_sellers(raw), "seller_id").select(*SALES_COLUMNS)
