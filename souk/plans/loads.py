"""Batch load jobs: the star into a database or a lake, CSV ingest, publishing, merging.

Each job writes with overwrite (a second run replaces, never doubles) and
counts rows with an observed metric on the write itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.codec import encode_events
from souk.plans import reports, star
from souk.plans.orders import order_events
from souk.schemas import RAW_TABLES
from souk.sources import files, warehouse
from souk.session import checkpoint_root
from souk.sources.raw import TEXT_TABLES, RawTables, read_csv

STAR_TABLES = ["dim_customers", "dim_products", "dim_sellers", "dim_date", "fact_order_items"]
WAREHOUSE_REPORTS = ["monthly_gmv", "top_categories", "top_sellers", "revenue_by_state",
                     "review_distribution", "mom_growth", "freight_ratio"]


def _counts(spark: SparkSession, rows: list[tuple[str, int]], name: str = "table_name") -> DataFrame:
    return spark.createDataFrame(rows, f"{name} string, row_count bigint")


def keyed_star(raw: RawTables) -> dict[str, DataFrame]:
    """The surrogate-key star: four keyed dimensions (Monday-0 weekdays) and the keyed fact."""
    customers = star.dim_customers_keyed(raw)
    products = star.dim_products_keyed(raw)
    sellers = star.dim_sellers_keyed(raw)
    return {
        "dim_customers": customers,
        "dim_products": products,
        "dim_sellers": sellers,
        "dim_date": star.dim_date(raw, monday_zero=True),
        "fact_order_items": star.fact_order_items_keyed(raw, customers, products, sellers),
    }


def natural_star(raw: RawTables) -> dict[str, DataFrame]:
    """The natural-key star: four dimensions (Sunday-1 weekdays) and the natural fact."""
    return {
        "dim_customers": star.dim_customers(raw),
        "dim_products": star.dim_products(raw),
        "dim_sellers": star.dim_sellers(raw),
        "dim_date": star.dim_date(raw, monday_zero=False),
        "fact_order_items": star.fact_order_items_natural(raw),
    }


def warehouse_star_load(raw: RawTables, url: str, properties: dict[str, str]) -> DataFrame:
    """Build the keyed star and replace its five database tables; rows written per table."""
    spark = raw.customers.sparkSession
    tables = keyed_star(raw)
    rows = [(name, warehouse.write_table(df, url, name, properties)) for name, df in tables.items()]
    return _counts(spark, rows)


# Integer column each stored table is read in ranges of; the date dimension is
# one row per day and is read whole.
SPLIT_COLUMNS = {"dim_customers": "customer_key", "dim_products": "product_key",
                 "dim_sellers": "seller_key", "fact_order_items": "customer_key"}


def read_warehouse_star(spark: SparkSession, url: str, properties: dict[str, str],
                        partitions: int | None = None) -> dict:
    """The stored keyed star; large tables are read in parallel key ranges."""
    out = {}
    for name in STAR_TABLES:
        if name in SPLIT_COLUMNS:
            out[name] = warehouse.read_table_split(spark, url, name, properties,
                                                   SPLIT_COLUMNS[name], partitions)
        else:
            out[name] = warehouse.read_table(spark, url, name, properties)
    return out


def run_warehouse_reports(stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven warehouse reports, with default parameters, over a stored keyed star."""
    # Every row of the keyed fact has its dimension rows, so a report joins only what it reads.
    fact, dates = stored["fact_order_items"], stored["dim_date"]
    by_product = fact.join(stored["dim_products"].select("product_key", "category_name"), "product_key")
    by_customer = fact.join(stored["dim_customers"].select("customer_key", "customer_id", "customer_state"), "customer_key")
    return {
        "monthly_gmv": reports.monthly_gmv(fact, dates),
        "top_categories": reports.top_categories(by_product, 10),
        "top_sellers": reports.top_sellers(fact, stored["dim_sellers"], 10, key="seller_key"),
        "revenue_by_state": reports.revenue_by_state(by_customer),
        "review_distribution": reports.review_distribution(fact),
        "mom_growth": reports.mom_growth(fact, dates),
        "freight_ratio": reports.freight_ratio(by_product, 100, 10),
    }


def warehouse_report_suite(spark: SparkSession, url: str, properties: dict[str, str]) -> DataFrame:
    """Run the seven reports over the stored star and save each as a table of its name."""
    results = run_warehouse_reports(read_warehouse_star(spark, url, properties))
    rows = [(name, warehouse.write_table(df, url, name, properties)) for name, df in results.items()]
    return _counts(spark, rows, "report_name")


def lake_star_load(raw: RawTables, out_dir: str) -> DataFrame:
    """Write the natural-key star as five Parquet folders, then the two short reports on it."""
    spark = raw.customers.sparkSession
    out_dir = out_dir.rstrip("/")
    rows = [(name, files.write_parquet(df, f"{out_dir}/{name}"))
            for name, df in natural_star(raw).items()]
    stored = {name: spark.read.parquet(f"{out_dir}/{name}") for name in STAR_TABLES}
    files.write_parquet(reports.monthly_gmv_brief(stored["fact_order_items"], stored["dim_date"]),
                        f"{out_dir}/reports/monthly_gmv_brief")
    files.write_parquet(reports.top_categories_brief(stored["fact_order_items"],
                                                     stored["dim_products"], 5),
                        f"{out_dir}/reports/top_categories_brief")
    return _counts(spark, rows)


def csv_star_load(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Build and store the natural-key star from headed CSV files ``{csv_dir}/{table}.csv``; rows per table."""
    return lake_star_load(RawTables.load(spark, csv_dir, fmt="csv"), out_dir)


def multiset_difference(a: DataFrame, b: DataFrame) -> int:
    """Rows in either side beyond the other, as multisets."""
    return a.exceptAll(b).count() + b.exceptAll(a).count()


def raw_csv_ingest(raw: RawTables, out_dir: str) -> DataFrame:
    """Write each raw table as headed CSV, read it back by header name, and compare."""
    spark = raw.customers.sparkSession
    rows = []
    for name, source in raw.as_dict().items():
        path = f"{out_dir.rstrip('/')}/{name}"
        files.write_csv(source, path)
        back = read_csv(spark, path, RAW_TABLES[name], multiline=name in TEXT_TABLES)
        rows.append((name, back.count(), multiset_difference(back, source)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, rows_differing bigint")


def review_csv_ingest(raw: RawTables, out_dir: str) -> DataFrame:
    """Round-trip the reviews through quoted multi-line CSV; returns the rows read back."""
    spark = raw.customers.sparkSession
    path = f"{out_dir.rstrip('/')}/order_reviews"
    files.write_csv(raw.order_reviews, path)
    return read_csv(spark, path, RAW_TABLES["order_reviews"], multiline=True)


def order_event_publish(raw: RawTables, publish) -> DataFrame:
    """Encode one JSON event per order with items and hand the values to ``publish``.

    ``publish`` takes a DataFrame with a ``value`` column, e.g.
    :func:`souk.sources.topic.publish_kafka` or ``publish_files``.  Returns the
    published (order_id, value) rows.
    """
    checkpoint_root(raw.market_orders.sparkSession)
    encoded = encode_events(order_events(raw)).checkpoint()
    publish(encoded)
    return encoded


# ------------------------------------------------------- incremental merge

def _restrict(raw: RawTables, orders: DataFrame) -> RawTables:
    """The order-grain tables limited to the given order ids; dimensions whole."""
    def semi(df: DataFrame) -> DataFrame:
        return df.join(orders, "order_id", "left_semi")

    return RawTables(customers=raw.customers, sellers=raw.sellers, products=raw.products,
                     category_names=raw.category_names,
                     market_orders=semi(raw.market_orders), order_items=semi(raw.order_items),
                     order_payments=semi(raw.order_payments),
                     order_reviews=semi(raw.order_reviews))


def union_raw(a: RawTables, b: RawTables) -> RawTables:
    """The tables of ``a`` with the rows of ``b`` appended (repeats kept)."""
    return RawTables(**{name: df.unionByName(getattr(b, name)) for name, df in a.as_dict().items()})


def merge_fact(stored_fact: DataFrame, base: RawTables, delta: RawTables) -> DataFrame:
    """Refresh a stored natural-key fact with new and late rows, without a full rebuild.

    An order is affected when the delta has any order, item, payment or review
    row for it, or when one of its customer, product or seller ids gets a new
    dimension row (which changes how often its items repeat).  Affected orders
    are rebuilt from base plus delta, restricted to those orders; every other
    stored row is kept as it is.
    """
    ids = [t.select("order_id") for t in (delta.market_orders, delta.order_items,
                                          delta.order_payments, delta.order_reviews)]
    touched = ids[0]
    for t in ids[1:]:
        touched = touched.unionByName(t)
    for key, dim in (("customer_id", delta.customers), ("product_id", delta.products),
                     ("seller_id", delta.sellers)):
        hit = stored_fact.join(dim.select(key).distinct(), key, "left_semi").select("order_id")
        touched = touched.unionByName(hit)
    # New translations can change a product's category, and so its dimension rows.
    retranslated = (delta.products.select("product_id", "product_category_name")
                    .unionByName(base.products.select("product_id", "product_category_name"))
                    .join(delta.category_names.select("product_category_name"),
                          "product_category_name", "left_semi").select("product_id").distinct())
    touched = touched.unionByName(
        stored_fact.join(retranslated, "product_id", "left_semi").select("order_id"))
    touched = touched.distinct()
    full = union_raw(base, delta)
    rebuilt = star.fact_order_items_natural(_restrict(full, touched))
    kept = stored_fact.join(touched, "order_id", "left_anti")
    return kept.unionByName(rebuilt.select(*stored_fact.columns))
