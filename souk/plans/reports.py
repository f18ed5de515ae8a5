"""Sales reports over the star.

Every report is a function of the sales view (see :mod:`souk.plans.star`),
plus the date dimension where it groups by calendar parts.  GMV and revenue
sum item prices only: freight and payments are not included and no order
status is filtered out.  ``avg_order_value`` in the warehouse reports is the
mean item price, as the reports have always defined it.

Sums are exact decimals; means, shares and growth are rounded half away from
zero from exact values (money to 2 places, percentages to 1) and returned as
double.  Aggregations run partial-then-final, so hot sellers or products are
combined map-side before the shuffle; only small aggregated results are
windowed or sorted globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.money import growth_pct, mean_money, money_out, percent, ratio_pct

UNKNOWN = "Unknown"


def with_dates(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Attach calendar parts; rows with a null date key drop out.

    The date dimension has one row per calendar day with orders, so its size
    is bounded by the time span covered (about 366 rows a year), never by
    order volume: broadcasting it is always safe.
    """
    return sales.join(F.broadcast(dates), "date_key")


def _category(col: str = "category_name") -> Column:
    return F.coalesce(F.col(col), F.lit(UNKNOWN)).alias("category")


def _revenue_parts(price: str = "price") -> list[Column]:
    return [F.sum(price).alias("_gmv"), F.count(price).alias("_n_price")]


# --------------------------------------------------------- warehouse reports

def monthly_gmv(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Distinct orders, GMV and mean item price per calendar month, oldest first."""
    g = with_dates(sales, dates).groupBy("year", "month", "month_name").agg(
        F.count_distinct("order_id").alias("total_orders"), *_revenue_parts())
    return g.select("year", "month", "month_name", "total_orders",
                    money_out(F.col("_gmv")).alias("gmv"),
                    mean_money(F.col("_gmv"), F.col("_n_price")).alias("avg_order_value")
                    ).orderBy("year", "month")


def top_categories(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with the highest revenue, with item-weighted mean review score."""
    g = sales.groupBy("category_name").agg(
        F.count_distinct("order_id").alias("total_orders"), F.sum("price").alias("_gmv"),
        F.avg("review_score").alias("_score"))
    out = g.select("category_name", "total_orders",
                   money_out(F.col("_gmv")).alias("total_revenue"),
                   F.round("_score", 2).alias("avg_review_score"))
    return (out.orderBy(F.col("total_revenue").desc_nulls_first(),
                        F.col("category_name").asc_nulls_first()).limit(k)
            .select(_category(), "total_orders", "total_revenue", "avg_review_score"))


def top_sellers(items: DataFrame, sellers: DataFrame, k: int = 10, key: str = "seller_id") -> DataFrame:
    """The k sellers (id, city, state rows) with the highest item revenue.

    Items are summed up by ``key`` before they meet the sellers, so a seller
    with a large share of all items never gathers them in one task.
    """
    keys = ["seller_id", "seller_city", "seller_state"]
    g = items.groupBy(key).agg(F.count_distinct("order_id").alias("total_orders"),
                               F.sum("price").alias("_gmv")).join(sellers, key)
    out = g.select(*keys, "total_orders", money_out(F.col("_gmv")).alias("total_revenue"))
    return out.orderBy(F.col("total_revenue").desc_nulls_first(),
                       *[F.col(c).asc_nulls_first() for c in keys]).limit(k)


def revenue_by_state(sales: DataFrame) -> DataFrame:
    """Revenue, distinct orders and customers and mean item price per customer state.

    Every order belongs to one customer, so distinct orders per state add up
    over that state's customers.  Grouping by (state, customer) first leaves
    a single distinct count per group instead of two, which Spark would run
    through an Expand that triples the rows before the shuffle.
    """
    per_customer = sales.groupBy("customer_state", "customer_id").agg(
        F.count_distinct("order_id").alias("_orders"), *_revenue_parts())
    g = per_customer.groupBy("customer_state").agg(
        F.sum("_orders").alias("total_orders"), F.count("customer_id").alias("unique_customers"),
        F.sum("_gmv").alias("_gmv"), F.sum("_n_price").alias("_n_price"))
    out = g.select("customer_state", "total_orders", "unique_customers",
                   money_out(F.col("_gmv")).alias("total_revenue"),
                   mean_money(F.col("_gmv"), F.col("_n_price")).alias("avg_order_value"))
    return out.orderBy(F.col("total_revenue").desc_nulls_first(),
                       F.col("customer_state").asc_nulls_first())


def review_distribution(sales: DataFrame) -> DataFrame:
    """Item rows per review score rounded half to even, with each score's share."""
    g = (sales.where(F.col("review_score").isNotNull())
         .groupBy(F.bround("review_score", 0).alias("score"))
         .agg(F.count(F.lit(1)).alias("count")))
    # The window runs over the handful of grouped scores, not over items.
    total = F.sum("count").over(Window.partitionBy())
    return (g.select("score", "count", percent(F.col("count"), total).alias("percentage"))
            .orderBy(F.col("score").desc()))


def _previous_growth(g: DataFrame, order: list[str]) -> DataFrame:
    """Growth against the nearest earlier row of an aggregated, ordered series."""
    # One row per period present: the series is tiny whatever the data volume.
    w = Window.orderBy(*order)
    return g.withColumn("_prev", F.lag("_gmv").over(w))


def mom_growth(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Monthly GMV with growth in percent over the previous month that has sales."""
    g = with_dates(sales, dates).groupBy("year", "month").agg(F.sum("price").alias("_gmv"))
    g = _previous_growth(g, ["year", "month"])
    return g.select("year", "month", money_out(F.col("_gmv")).alias("gmv"),
                    growth_pct(F.col("_gmv"), F.col("_prev")).alias("mom_growth_pct")
                    ).orderBy("year", "month")


def _freight_parts() -> list[Column]:
    ratio = ratio_pct(F.col("freight_value"), F.col("price"))
    return [F.sum("freight_value").alias("_freight"), F.count("freight_value").alias("_n_freight"),
            F.sum("price").alias("_price"), F.count("price").alias("_n_price"),
            F.sum(ratio).alias("_ratio"), F.count(ratio).alias("_n_ratio")]


def _freight_columns() -> list[Column]:
    return [mean_money(F.col("_freight"), F.col("_n_freight")).alias("avg_freight"),
            mean_money(F.col("_price"), F.col("_n_price")).alias("avg_price"),
            F.round(F.try_divide(F.col("_ratio"), F.col("_n_ratio").cast("decimal(20,0)")), 1)
            .cast("double").alias("freight_pct")]


def freight_ratio(sales: DataFrame, min_items: int = 100, k: int = 10) -> DataFrame:
    """Categories with more than ``min_items`` items, highest mean freight-to-price ratio first."""
    g = (sales.groupBy("category_name")
         .agg(F.count(F.lit(1)).alias("_items"), *_freight_parts())
         .where(F.col("_items") > min_items))
    out = g.select("category_name", *_freight_columns())
    return (out.orderBy(F.col("freight_pct").desc_nulls_first(),
                        F.col("category_name").asc_nulls_first()).limit(k)
            .select(_category(), "avg_freight", "avg_price", "freight_pct"))


# ------------------------------------------------------ natural-star reports

def monthly_gmv_brief(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Distinct orders and GMV per month from the natural-key fact, oldest first."""
    g = with_dates(fact, dates).groupBy("year", "month", "month_name").agg(
        F.count_distinct("order_id").alias("total_orders"), F.sum("price").alias("_gmv"))
    return g.select("year", "month", "month_name", "total_orders",
                    money_out(F.col("_gmv")).alias("gmv")).orderBy("year", "month")


def top_categories_brief(fact: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The k categories with the highest revenue over the natural-key fact."""
    joined = fact.join(products.select("product_id", "category_name"), "product_id")
    g = joined.groupBy("category_name").agg(F.count_distinct("order_id").alias("orders"),
                                            F.sum("price").alias("_gmv"))
    out = g.select("category_name", "orders", money_out(F.col("_gmv")).alias("revenue"))
    return (out.orderBy(F.col("revenue").desc_nulls_last(),
                        F.col("category_name").asc_nulls_first()).limit(k)
            .select(_category(), "orders", "revenue"))


# ---------------------------------------------------------- further reports

def yoy_monthly_growth(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Monthly GMV against the same month a year earlier."""
    g = with_dates(sales, dates).groupBy("year", "month").agg(F.sum("price").alias("_gmv"))
    # One row per month present: the window looks twelve months back in the short series.
    year_ago = Window.orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(-12, -12)
    out = g.withColumn("_prior", F.first("_gmv").over(year_ago))
    return out.select("year", "month", money_out(F.col("_gmv")).alias("gmv"),
                      money_out(F.col("_prior")).alias("prior_gmv"),
                      growth_pct(F.col("_gmv"), F.col("_prior")).alias("yoy_growth_pct")
                      ).orderBy("year", "month")


def seller_review_scores(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Items, reviewed items, item-weighted mean review and revenue per seller row."""
    keys = ["seller_id", "seller_city", "seller_state"]
    g = items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("items"),
                                       F.count("review_score").alias("reviewed_items"),
                                       F.avg("review_score").alias("_score"),
                                       F.sum("price").alias("_gmv")).join(sellers, "seller_id")
    return g.select(*keys, "items", "reviewed_items",
                    F.round("_score", 2).alias("avg_review_score"),
                    money_out(F.col("_gmv")).alias("total_revenue"))


def category_review_distribution(sales: DataFrame) -> DataFrame:
    """Item-weighted review score distribution within each category."""
    g = (sales.where(F.col("review_score").isNotNull())
         .groupBy("category_name", F.bround("review_score", 0).alias("score"))
         .agg(F.count(F.lit(1)).alias("count")))
    total = F.sum("count").over(Window.partitionBy("category_name"))
    return g.select(_category(), "score", "count", percent(F.col("count"), total).alias("percentage"))


def monthly_gmv_by_state(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Distinct orders and GMV per month and customer state."""
    g = with_dates(sales, dates).groupBy("year", "month", "customer_state").agg(
        F.count_distinct("order_id").alias("total_orders"), F.sum("price").alias("_gmv"))
    out = g.select("year", "month", "customer_state", "total_orders",
                   money_out(F.col("_gmv")).alias("gmv"))
    return out.orderBy("year", "month", F.col("gmv").desc_nulls_first(),
                       F.col("customer_state").asc_nulls_first())


def monthly_category_revenue(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Distinct orders and revenue per month and category."""
    g = with_dates(sales, dates).groupBy("year", "month", "category_name").agg(
        F.count_distinct("order_id").alias("total_orders"), F.sum("price").alias("_gmv"))
    return g.select("year", "month", _category(), "total_orders",
                    money_out(F.col("_gmv")).alias("revenue")).orderBy("year", "month", "category")


def daily_gmv(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Distinct orders, items and GMV per purchase day."""
    g = with_dates(sales, dates).groupBy("full_date").agg(
        F.count_distinct("order_id").alias("total_orders"), F.count(F.lit(1)).alias("items"),
        F.sum("price").alias("_gmv"))
    return g.select("full_date", "total_orders", "items",
                    money_out(F.col("_gmv")).alias("gmv")).orderBy("full_date")


def daily_gmv_outliers(days: DataFrame, weeks: int = 5, limit: float = 6) -> DataFrame:
    """Days whose GMV is far from the median of the whole weeks before, over a calendar without gaps.

    ``days`` holds full_date and gmv.  How far is far follows from the median distance
    of those weeks' days from their median, so a single odd day hardly moves it.
    """
    span = days.agg(F.min("full_date").alias("first"), F.max("full_date").alias("last")).where("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("full_date"))
    # Whole cents keep medians and comparisons exact.
    cents = F.coalesce(F.round(F.col("gmv") * 100).cast("long"), F.lit(0)).alias("cents")
    every_day = calendar.join(days, "full_date", "left").select("full_date", cents)

    def median(values: Column) -> Column:
        ordered, n = F.array_sort(values), 7 * weeks
        return (ordered[(n - 1) // 2] + ordered[n // 2]) / 2

    # The calendar has one row a day, whatever the number of orders.
    before = Window.orderBy("full_date").rowsBetween(-7 * weeks, -1)
    known = every_day.withColumn("past", F.collect_list("cents").over(before))
    known = known.withColumn("usual", F.when(F.size("past") == 7 * weeks, median(F.col("past"))))
    known = known.withColumn("spread", F.when(F.col("usual").isNotNull(), median(F.transform("past", lambda x: F.abs(x - F.col("usual"))))))
    margin = F.col("spread") * limit
    verdict = (F.when(F.col("spread") == 0, F.lit(None)).when(F.col("cents") > F.col("usual") + margin, "high")
               .when(F.col("cents") < F.col("usual") - margin, "low").when(F.col("spread") > 0, "normal"))
    return known.select("full_date", (F.col("cents") / 100).alias("gmv"), (F.col("usual") / 100).alias("usual_gmv"),
                        (F.col("spread") / 100).alias("spread"), verdict.alias("verdict"))


def weekday_revenue(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Distinct orders, GMV and mean item price per weekday (Monday = 0)."""
    g = with_dates(sales, dates).groupBy("weekday", "weekday_name").agg(
        F.count_distinct("order_id").alias("total_orders"), *_revenue_parts())
    return g.select("weekday", "weekday_name", "total_orders",
                    money_out(F.col("_gmv")).alias("gmv"),
                    mean_money(F.col("_gmv"), F.col("_n_price")).alias("avg_item_price")
                    ).orderBy("weekday")


def quarterly_gmv(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Distinct orders and GMV per quarter with growth over the previous quarter with sales."""
    g = with_dates(sales, dates).groupBy("year", "quarter").agg(
        F.count_distinct("order_id").alias("total_orders"), F.sum("price").alias("_gmv"))
    g = _previous_growth(g, ["year", "quarter"])
    return g.select("year", "quarter", "total_orders", money_out(F.col("_gmv")).alias("gmv"),
                    growth_pct(F.col("_gmv"), F.col("_prev")).alias("qoq_growth_pct")
                    ).orderBy("year", "quarter")


def seller_state_revenue(sales: DataFrame) -> DataFrame:
    """Active sellers, distinct orders and revenue per seller state."""
    g = sales.groupBy("seller_state").agg(F.count_distinct("seller_id").alias("sellers"),
                                          F.count_distinct("order_id").alias("total_orders"),
                                          F.sum("price").alias("_gmv"))
    out = g.select("seller_state", "sellers", "total_orders",
                   money_out(F.col("_gmv")).alias("total_revenue"))
    return out.orderBy(F.col("total_revenue").desc_nulls_first(),
                       F.col("seller_state").asc_nulls_first())


def top_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest item revenue."""
    g = sales.groupBy("product_id", "category_name").agg(
        F.count_distinct("order_id").alias("total_orders"), F.count(F.lit(1)).alias("items"),
        F.sum("price").alias("_gmv"))
    out = g.select("product_id", "category_name", "total_orders", "items",
                   money_out(F.col("_gmv")).alias("revenue"))
    return (out.orderBy(F.col("revenue").desc_nulls_first(), F.col("product_id").asc_nulls_first(),
                        F.col("category_name").asc_nulls_first()).limit(k)
            .select("product_id", _category(), "total_orders", "items", "revenue"))


def top_categories_per_state(sales: DataFrame, k: int = 3) -> DataFrame:
    """For each customer state, its k categories with the highest revenue."""
    g = sales.groupBy("customer_state", "category_name").agg(
        F.count_distinct("order_id").alias("total_orders"), F.sum("price").alias("_gmv"))
    g = g.withColumn("revenue", money_out(F.col("_gmv")))
    # Ranked within each state over aggregated (state, category) rows only.
    w = Window.partitionBy("customer_state").orderBy(F.col("revenue").desc_nulls_first(),
                                                     F.col("category_name").asc_nulls_first())
    ranked = g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("customer_state", F.col("rank").cast("int"), _category(),
                         "total_orders", "revenue").orderBy(
        F.col("customer_state").asc_nulls_first(), "rank")


def freight_ratio_by_state(sales: DataFrame) -> DataFrame:
    """Items, mean freight, mean price and mean freight-to-price ratio per customer state."""
    g = sales.groupBy("customer_state").agg(F.count(F.lit(1)).alias("items"), *_freight_parts())
    out = g.select("customer_state", "items", *_freight_columns())
    return out.orderBy(F.col("freight_pct").desc_nulls_first(),
                       F.col("customer_state").asc_nulls_first())
