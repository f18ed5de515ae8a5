"""Entry points: one function per job, each taking (spark, source_dir).

``source_dir`` holds the raw tables as ``{name}.parquet``.  Each function
returns a lazy DataFrame (stream and load jobs run their writes first and
return what they wrote), so a caller can ``show``, ``write`` or ``explain`` it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.functions import codec
from souk.plans import orders as order_plans
from souk.plans import quality
from souk.plans import reports
from souk.plans import service
from souk.plans import star
from souk.sources.raw import RawTables, read_messages


def _raw(spark: SparkSession, source_dir: str) -> RawTables:
    return RawTables.load(spark, source_dir)


def _sales(raw: RawTables, **kw) -> DataFrame:
    return star.sales_view(raw, **kw)


def _dates(raw: RawTables) -> DataFrame:
    return star.dim_date(raw, monday_zero=True)


# ------------------------------------------------------------------ the star

def dim_customers(spark, source_dir):
    return star.dim_customers(_raw(spark, source_dir))


def dim_customers_keyed(spark, source_dir):
    return star.dim_customers_keyed(_raw(spark, source_dir))


def dim_products(spark, source_dir):
    return star.dim_products(_raw(spark, source_dir))


def dim_products_keyed(spark, source_dir):
    return star.dim_products_keyed(_raw(spark, source_dir))


def dim_sellers(spark, source_dir):
    return star.dim_sellers(_raw(spark, source_dir))


def dim_sellers_keyed(spark, source_dir):
    return star.dim_sellers_keyed(_raw(spark, source_dir))


def dim_date(spark, source_dir):
    return star.dim_date(_raw(spark, source_dir), monday_zero=False)


def dim_date_monday0(spark, source_dir):
    return star.dim_date(_raw(spark, source_dir), monday_zero=True)


def repeated_dimension_ids(spark, source_dir):
    return star.repeated_dimension_ids(_raw(spark, source_dir))


def order_payment_totals(spark, source_dir):
    return star.order_payment_totals(_raw(spark, source_dir))


def order_review_means(spark, source_dir):
    return star.order_review_means(_raw(spark, source_dir))


def order_item_totals(spark, source_dir):
    return star.order_item_totals(_raw(spark, source_dir))


def fact_order_items_natural(spark, source_dir):
    return star.fact_order_items_natural(_raw(spark, source_dir))


def fact_order_items_keyed(spark, source_dir):
    return star.fact_order_items_keyed(_raw(spark, source_dir))


# ---------------------------------------------------------- input checks

def category_translation_gaps(spark, source_dir):
    return quality.category_translation_gaps(_raw(spark, source_dir))


def orphan_items(spark, source_dir):
    return quality.orphan_items(_raw(spark, source_dir))


def orders_without_items(spark, source_dir):
    return quality.orders_without_items(_raw(spark, source_dir))


def input_quality_report(spark, source_dir):
    return quality.input_quality_report(_raw(spark, source_dir), read_messages(spark, source_dir))


def approx_monthly_orders(spark, source_dir):
    return quality.approx_monthly_orders(_raw(spark, source_dir))


def approx_state_customers(spark, source_dir):
    return quality.approx_state_customers(_raw(spark, source_dir))


# ---------------------------------------------------------- warehouse reports

def monthly_gmv(spark, source_dir):
    raw = _raw(spark, source_dir)
    return reports.monthly_gmv(_sales(raw, with_payments=False, with_reviews=False),
                               _dates(raw))


def top_categories(spark, source_dir, k: int = 10):
    raw = _raw(spark, source_dir)
    return reports.top_categories(_sales(raw, with_payments=False), k)


def top_sellers(spark, source_dir, k: int = 10):
    raw = _raw(spark, source_dir)
    return reports.top_sellers(_sales(raw, with_payments=False, with_reviews=False, with_sellers=False),
                               star.dim_sellers(raw), k)


def revenue_by_state(spark, source_dir):
    raw = _raw(spark, source_dir)
    return reports.revenue_by_state(_sales(raw, with_payments=False,
                                           with_reviews=False))


def review_distribution(spark, source_dir):
    raw = _raw(spark, source_dir)
    return reports.review_distribution(_sales(raw, with_payments=False))


def mom_growth(spark, source_dir):
    raw = _raw(spark, source_dir)
    return reports.mom_growth(_sales(raw, with_payments=False, with_reviews=False),
                              _dates(raw))


def freight_ratio(spark, source_dir, min_items: int = 100, k: int = 10):
    raw = _raw(spark, source_dir)
    return reports.freight_ratio(_sales(raw, with_payments=False,
                                        with_reviews=False), min_items, k)


def monthly_gmv_brief(spark, source_dir):
    raw = _raw(spark, source_dir)
    return reports.monthly_gmv_brief(star.fact_order_items_natural(raw), star.dim_date(raw))


def top_categories_brief(spark, source_dir, k: int = 5):
    raw = _raw(spark, source_dir)
    return reports.top_categories_brief(star.fact_order_items_natural(raw),
                                        star.dim_products(raw), k)


def yoy_monthly_growth(spark, source_dir):
    raw = _raw(spark, source_dir)
    return reports.yoy_monthly_growth(_sales(raw, with_payments=False,
                                             with_reviews=False), _dates(raw))


def seller_review_scores(spark, source_dir):
    raw = _raw(spark, source_dir)
    return reports.seller_review_scores(_sales(raw, with_payments=False, with_sellers=False),
                                        star.dim_sellers(raw))


def category_review_distribution(spark, source_dir):
    raw = _raw(spark, source_dir)
    return reports.category_review_distribution(_sales(raw, with_payments=False))


def monthly_gmv_by_state(spark, source_dir):
    raw = _raw(spark, source_dir)
    return reports.monthly_gmv_by_state(_sales(raw, with_payments=False,
                                               with_reviews=False), _dates(raw))


def monthly_category_revenue(spark, source_dir):
    raw = _raw(spark, source_dir)
    return reports.monthly_category_revenue(_sales(raw, with_payments=False,
                                                   with_reviews=False), _dates(raw))


def daily_gmv(spark, source_dir):
    raw = _raw(spark, source_dir)
    return reports.daily_gmv(_sales(raw, with_payments=False, with_reviews=False),
                             _dates(raw))


def daily_gmv_outliers(spark, source_dir, weeks: int = 5, limit: float = 6):
    return reports.daily_gmv_outliers(daily_gmv(spark, source_dir), weeks, limit)


def weekday_revenue(spark, source_dir):
    raw = _raw(spark, source_dir)
    return reports.weekday_revenue(_sales(raw, with_payments=False,
                                          with_reviews=False), _dates(raw))


def quarterly_gmv(spark, source_dir):
    raw = _raw(spark, source_dir)
    return reports.quarterly_gmv(_sales(raw, with_payments=False, with_reviews=False),
                                 _dates(raw))


def seller_state_revenue(spark, source_dir):
    raw = _raw(spark, source_dir)
    return reports.seller_state_revenue(_sales(raw, with_payments=False,
                                               with_reviews=False))


def top_products(spark, source_dir, k: int = 10):
    raw = _raw(spark, source_dir)
    return reports.top_products(_sales(raw, with_payments=False, with_reviews=False), k)


def top_categories_per_state(spark, source_dir, k: int = 3):
    raw = _raw(spark, source_dir)
    return reports.top_categories_per_state(_sales(raw, with_payments=False,
                                                   with_reviews=False), k)


def freight_ratio_by_state(spark, source_dir):
    raw = _raw(spark, source_dir)
    return reports.freight_ratio_by_state(_sales(raw, with_payments=False,
                                                 with_reviews=False))


def order_status_breakdown(spark, source_dir):
    return order_plans.order_status_breakdown(_raw(spark, source_dir))


def payment_vs_items_gap(spark, source_dir):
    return order_plans.payment_vs_items_gap(_raw(spark, source_dir))


# ------------------------------------------------------------- order events

def order_events(spark, source_dir):
    return order_plans.order_events(_raw(spark, source_dir))


def event_json_encode(spark, source_dir):
    return codec.encode_events(order_events(spark, source_dir))


def event_json_decode(spark, source_dir):
    return codec.decoded_events(read_messages(spark, source_dir))


def high_value_alerts(spark, source_dir, threshold="500.00"):
    return order_plans.high_value_alerts(order_events(spark, source_dir), threshold)


def order_milestones(spark, source_dir, n: int = 1000):
    return order_plans.order_milestones(order_events(spark, source_dir), n)


def order_summary(spark, source_dir, threshold="500.00"):
    return order_plans.order_summary(order_events(spark, source_dir), threshold)


def high_value_orders_by_month(spark, source_dir, threshold="500.00"):
    return order_plans.high_value_orders_by_month(order_events(spark, source_dir), threshold)


def order_value_quantiles(spark, source_dir):
    return order_plans.order_value_quantiles(order_events(spark, source_dir))


def alert_text_lines(spark, source_dir, threshold="500.00"):
    from souk.streaming.monitor import alert_lines
    return alert_lines(codec.accepted(read_messages(spark, source_dir)), threshold)


# ------------------------------------------------------------- load jobs

# An in-process Derby database: only the session's own JVM sees it, so it
# serves local runs.  On a cluster pass the URL of a shared database.
LOCAL_DATABASE_URL = "jdbc:derby:memory:souk;create=true"
LOCAL_DATABASE_PROPERTIES = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def _database(spark: SparkSession, url: str | None, properties: dict[str, str] | None):
    if url is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("pass the JDBC url of a database every executor can reach")
        return LOCAL_DATABASE_URL, dict(LOCAL_DATABASE_PROPERTIES)
    return url, dict(properties or {})


def warehouse_star_load(spark, source_dir, url: str | None = None,
                        properties: dict[str, str] | None = None):
    from souk.plans import loads
    url, properties = _database(spark, url, properties)
    return loads.warehouse_star_load(_raw(spark, source_dir), url, properties)


def warehouse_star_refresh(spark, source_dir, url: str | None = None, properties: dict[str, str] | None = None):
    """Bring the star that a load stored up to date with all rows of ``source_dir``; stored keys stay."""
    from souk.plans import refresh
    url, properties = _database(spark, url, properties)
    return refresh.refresh_star(spark, _raw(spark, source_dir), url, properties)


def warehouse_report_suite(spark, source_dir, url: str | None = None,
                           properties: dict[str, str] | None = None):
    """Load the keyed star into the database, then run and save the seven reports on it."""
    from souk.plans import loads
    url, properties = _database(spark, url, properties)
    loads.warehouse_star_load(_raw(spark, source_dir), url, properties)
    return loads.warehouse_report_suite(spark, url, properties)


def lake_star_load(spark, source_dir, out_dir: str | None = None):
    from souk.plans import loads
    from souk.session import new_work_dir
    return loads.lake_star_load(_raw(spark, source_dir), out_dir or new_work_dir(spark, "lake"))


def raw_csv_ingest(spark, source_dir, out_dir: str | None = None):
    from souk.plans import loads
    from souk.session import new_work_dir
    return loads.raw_csv_ingest(_raw(spark, source_dir), out_dir or new_work_dir(spark, "csv"))


def review_csv_ingest(spark, source_dir, out_dir: str | None = None):
    from souk.plans import loads
    from souk.session import new_work_dir
    return loads.review_csv_ingest(_raw(spark, source_dir),
                                   out_dir or new_work_dir(spark, "reviews-csv"))


def order_event_publish(spark, source_dir, topic_dir: str | None = None):
    """Publish one JSON message per order with items to a folder topic (or pass a Kafka writer)."""
    from souk.plans import loads
    from souk.session import new_work_dir
    from souk.sources.topic import publish_files
    topic_dir = topic_dir or new_work_dir(spark, "topic")
    return loads.order_event_publish(_raw(spark, source_dir),
                                     lambda values: publish_files(values, topic_dir))


def order_topic_roundtrip(spark, source_dir, topic_dir: str | None = None, n: int = 1000, threshold="500.00"):
    """Publish every order event to a new topic and let the monitor consume it; returns what it received."""
    from souk.session import new_work_dir
    from souk.streaming import monitor
    topic_dir = topic_dir or new_work_dir(spark, "topic")
    order_event_publish(spark, source_dir, topic_dir)
    out, cp = _stream_dirs(spark, "roundtrip")
    topic = monitor.message_stream(spark, topic_dir)
    monitor.run_monitor(topic, f"{out}/monitor", f"{cp}/monitor", n, threshold)
    return monitor.stream_event_sink(topic, f"{out}/received", f"{cp}/received")


# --------------------------------------------------------- service reports

def delivery_days_by_state(spark, source_dir):
    return service.delivery_days_by_state(_raw(spark, source_dir))


def payment_type_mix(spark, source_dir):
    return service.payment_type_mix(_raw(spark, source_dir))


def repeat_customer_rate(spark, source_dir):
    return service.repeat_customer_rate(_raw(spark, source_dir))


def seller_late_shipping(spark, source_dir):
    return service.seller_late_shipping(_raw(spark, source_dir))


def review_answer_lag(spark, source_dir):
    return service.review_answer_lag(_raw(spark, source_dir))


def products_bought_together(spark, source_dir):
    from souk.plans import baskets
    return baskets.products_bought_together(_raw(spark, source_dir))


def customer_rfm_scores(spark, source_dir):
    from souk.plans import persons
    return persons.customer_rfm_scores(_raw(spark, source_dir))


def repeat_purchase_survival(spark, source_dir):
    from souk.plans import persons
    return persons.repeat_purchase_survival(_raw(spark, source_dir))


def complaint_words(spark, source_dir):
    from souk.plans import words
    return words.complaint_words(_raw(spark, source_dir))


def seller_record_at_sale(spark, source_dir):
    from souk.plans import track_record
    return track_record.seller_record_at_sale(_raw(spark, source_dir))


def late_delivery_risk(spark, source_dir, cut: str = "2018-01-01 00:00:00", model_dir: str | None = None):
    """Score the orders bought since ``cut``; the trained model is stored in ``model_dir``."""
    from souk.plans import delivery_risk
    from souk.session import new_work_dir
    return delivery_risk.late_delivery_risk(_raw(spark, source_dir), model_dir or new_work_dir(spark, "late-delivery-model"), cut)


def topic_table_reconciliation(spark, source_dir):
    from souk.plans import reconcile
    accepted = codec.accepted(read_messages(spark, source_dir), keep=["msg_partition", "msg_offset", "broker_time"])
    return reconcile.topic_table_reconciliation(order_plans.order_events(_raw(spark, source_dir)), reconcile.reported_orders(accepted))


# ----------------------------------------------------------- stream jobs
#
# Each keeps its results and checkpoint in ``work_dir``, a new folder unless
# given.  A later call with the same folder goes on where the last one stopped.

def _stream_dirs(spark: SparkSession, job: str, work_dir: str | None = None) -> tuple[str, str]:
    from souk.session import new_work_dir
    root = work_dir.rstrip("/") if work_dir else new_work_dir(spark, job)
    return f"{root}/out", f"{root}/checkpoint"


def _messages(spark, source_dir):
    from souk.streaming.monitor import table_stream
    return table_stream(spark, source_dir)


def stream_summary(spark, source_dir, threshold="500.00", work_dir: str | None = None):
    from souk.streaming import monitor
    out, cp = _stream_dirs(spark, "stream-summary", work_dir)
    return monitor.stream_summary(_messages(spark, source_dir), out, cp, threshold)


def stream_status_totals(spark, source_dir, threshold="500.00", work_dir: str | None = None):
    from souk.streaming import monitor
    out, cp = _stream_dirs(spark, "stream-status", work_dir)
    return monitor.stream_status_totals(_messages(spark, source_dir), out, cp, threshold)


def stream_daily_gmv(spark, source_dir, work_dir: str | None = None):
    from souk.streaming import monitor
    out, cp = _stream_dirs(spark, "stream-daily", work_dir)
    return monitor.stream_daily_gmv(_messages(spark, source_dir), out, cp)


def stream_high_value_alerts(spark, source_dir, threshold="500.00", work_dir: str | None = None):
    from souk.streaming import monitor
    out, cp = _stream_dirs(spark, "stream-alerts", work_dir)
    return monitor.stream_high_value_alerts(_messages(spark, source_dir), out, cp, threshold)


def stream_rejects(spark, source_dir, work_dir: str | None = None):
    from souk.streaming import monitor
    out, cp = _stream_dirs(spark, "stream-rejects", work_dir)
    return monitor.stream_rejects(_messages(spark, source_dir), out, cp)


def stream_late_messages(spark, source_dir, lateness_seconds: int = 3600, work_dir: str | None = None):
    from souk.streaming import monitor
    out, cp = _stream_dirs(spark, "stream-late", work_dir)
    return monitor.stream_late_messages(_messages(spark, source_dir), out, cp, lateness_seconds)


def order_quiet_periods(spark, source_dir, quiet_seconds: int = 10_800, work_dir: str | None = None):
    from souk.streaming import monitor
    out, cp = _stream_dirs(spark, "stream-quiet", work_dir)
    return monitor.order_quiet_periods(_messages(spark, source_dir), out, cp, quiet_seconds)


def stream_event_sink(spark, source_dir, work_dir: str | None = None):
    from souk.streaming import monitor
    out, cp = _stream_dirs(spark, "stream-sink", work_dir)
    return monitor.stream_event_sink(_messages(spark, source_dir), out, cp)


def stream_latest_order_state(spark, source_dir, work_dir: str | None = None):
    from souk.streaming import monitor
    out, cp = _stream_dirs(spark, "stream-latest", work_dir)
    return monitor.stream_latest_order_state(_messages(spark, source_dir), out, cp)


def stream_dedup_summary(spark, source_dir, threshold="500.00", work_dir: str | None = None):
    from souk.streaming import monitor
    out, cp = _stream_dirs(spark, "stream-dedup", work_dir)
    return monitor.stream_dedup_summary(_messages(spark, source_dir), out, cp, threshold)


def stream_windowed_gmv_watermark(spark, source_dir, window: str = "1 hour", watermark: str = "1 hour", step: str = "60 days"):
    """Hourly GMV with the topic delivered in steps of broker time, so that late messages meet a watermark."""
    from souk.session import new_work_dir
    from souk.streaming import monitor
    out, cp = _stream_dirs(spark, "stream-windows")
    messages = monitor.in_order_of_arrival(spark, read_messages(spark, source_dir), new_work_dir(spark, "ordered-topic"), step)
    return monitor.stream_windowed_gmv(messages, out, cp, window, watermark)


def order_stream_monitor(spark, source_dir, n: int = 1000, threshold="500.00", work_dir: str | None = None):
    """Run the monitor over the whole topic; returns the final summary row."""
    from souk.streaming import monitor
    out, cp = _stream_dirs(spark, "monitor", work_dir)
    outputs = monitor.run_monitor(_messages(spark, source_dir), out, cp, n, threshold)
    return monitor.monitor_summary(spark, outputs)


def stream_milestones(spark, source_dir, n: int = 1000, threshold="500.00", work_dir: str | None = None):
    """Run the monitor over the whole topic; returns the milestones it emitted."""
    from souk.streaming import monitor
    out, cp = _stream_dirs(spark, "milestones", work_dir)
    outputs = monitor.run_monitor(_messages(spark, source_dir), out, cp, n, threshold)
    return monitor.monitor_table(spark, outputs, "milestones", monitor.MILESTONE_SCHEMA)
