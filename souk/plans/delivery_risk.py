"""The risk that an order arrives after its estimated date, judged at purchase.

The model learns from orders that were bought and delivered before a cut and
scores those bought since.  It sees only what is known when an order is placed:
the promised time, the basket, and where buyer and sellers live.  Status,
approval, carrier and delivery columns serve as the answer in training, never as
an input.  A trained model is stored, so that new orders can be scored later.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.sources.raw import RawTables

CUT = "2018-01-01 00:00:00"
# Each is filled with 0 where unknown and has a flag beside it that says so.
FEATURES = ["promised_days", "promised_root", "items", "log_price", "log_freight", "log_weight", "same_state", "late_in_week", "last_quarter"]


def orders_at_purchase(raw: RawTables) -> DataFrame:
    """One row per order with a purchase time: order_id, order_purchase_timestamp and what is known at purchase."""
    states = raw.customers.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    seller_states = raw.sellers.groupBy("seller_id").agg(F.min("seller_state").alias("seller_state"))
    weights = raw.products.groupBy("product_id").agg(F.max("product_weight_g").alias("weight"))
    orders = (raw.market_orders.where(F.col("order_purchase_timestamp").isNotNull())
              .select("order_id", "customer_id", "order_purchase_timestamp", "order_estimated_delivery_date").join(states, "customer_id", "left"))
    baskets = (raw.order_items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value").distinct()
               .join(weights, "product_id", "left").join(seller_states, "seller_id", "left").groupBy("order_id")
               .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight"),
                    F.sum("weight").alias("weight"), F.min("seller_state").alias("seller_state")))
    bought = F.col("order_purchase_timestamp")
    promised = F.timestamp_diff("HOUR", bought, F.col("order_estimated_delivery_date")) / 24
    values = {
        "promised_days": promised, "promised_root": F.sqrt(F.greatest(promised, F.lit(0))), "items": F.col("items"),
        "log_price": F.log1p("price"), "log_freight": F.log1p("freight"), "log_weight": F.log1p("weight"),
        "same_state": F.col("customer_state") == F.col("seller_state"),
        "late_in_week": F.weekday(bought) >= 4, "last_quarter": F.quarter(bought) == 4}
    return orders.join(baskets, "order_id", "left").select(
        "order_id", "order_purchase_timestamp", *[values[name].cast("double").alias(name) for name in FEATURES])


def outcomes(raw: RawTables) -> DataFrame:
    """order_id, when it was delivered, and whether that was on a later day than estimated (null if unknown)."""
    delivered = F.col("order_delivered_customer_date")
    return raw.market_orders.select("order_id", delivered.alias("delivered"),
                                    (F.to_date(delivered) > F.to_date("order_estimated_delivery_date")).alias("was_late"))


def _inputs(orders: DataFrame) -> DataFrame:
    known = [F.coalesce(F.col(name), F.lit(0.0)).alias(name) for name in FEATURES]
    return orders.select("*", *[F.col(name).isNull().cast("double").alias(f"no_{name}") for name in FEATURES]).withColumns(
        dict(zip(FEATURES, known, strict=True)))


def train(orders: DataFrame, known: DataFrame, cut: str = CUT) -> PipelineModel:
    """Fit the model to the orders bought and delivered before ``cut``."""
    before = F.lit(cut).cast("timestamp_ntz")
    lessons = (orders.join(known, "order_id").where((F.col("order_purchase_timestamp") < before) & (F.col("delivered") < before))
               .where(F.col("was_late").isNotNull()).select(*FEATURES, F.col("was_late").cast("double").alias("label"), F.lit(1.0).alias("weight")))
    # One order of each kind about which nothing is known, so that a model exists even without lessons.
    blank = orders.sparkSession.createDataFrame([(0.0, 0.5), (1.0, 0.5)], "label double, weight double")
    rows = _inputs(lessons.unionByName(blank, allowMissingColumns=True))
    columns = FEATURES + [f"no_{name}" for name in FEATURES]
    return Pipeline(stages=[
        VectorAssembler(inputCols=columns, outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50)]).fit(rows)


def late_risk(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """order_id and late_risk (0 to 1) of orders as :func:`orders_at_purchase` gives them."""
    return model.transform(_inputs(orders)).select("order_id", vector_to_array("probability")[1].alias("late_risk"))


def late_delivery_risk(raw: RawTables, model_dir: str, cut: str = CUT) -> DataFrame:
    """Train on the orders before ``cut``, store the model in ``model_dir``, and score the orders since.

    Returns order_id, late_risk and was_late, the true outcome where it is known.
    """
    orders, known = orders_at_purchase(raw), outcomes(raw)
    train(orders, known, cut).write().overwrite().save(model_dir)
    since = orders.where(F.col("order_purchase_timestamp") >= F.lit(cut).cast("timestamp_ntz"))
    return late_risk(PipelineModel.load(model_dir), since).join(known.select("order_id", "was_late"), "order_id")
