"""The numbering, running-total and row-multiplying operators against brute force."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from souk.operators.joins import multiply_by_matches
from souk.operators.sequence import add_position, running_totals
from souk.plans import star
from souk.sources.raw import RawTables

from .conftest import data_dir


def _rows(n: int, seed: int):
    rnd = random.Random(seed)
    # Made-up rows for the test: repeated sort keys, nulls and negative amounts included.
    return [(rnd.choice([None, *"abcde"]), rnd.randint(-3, 40), Decimal(rnd.randint(-500, 5000)) / 100)
            for _ in range(n)]


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_add_position_numbers_one_to_n_in_order(spark, partitions):
    rows = _rows(500, partitions)
    df = spark.createDataFrame(rows, "k string, v int, amount decimal(18,2)").repartition(partitions)
    order = [F.col("k").asc_nulls_first(), F.col("v").asc(), F.col("amount").asc()]
    got = add_position(df, order, "pos").collect()
    assert sorted(r.pos for r in got) == list(range(1, len(rows) + 1))
    assert got[0].__fields__ == ["pos", "k", "v", "amount"]
    want = sorted(rows, key=lambda r: ((r[0] is not None), r[0] or "", r[1], r[2]))
    by_pos = [tuple(r)[1:] for r in sorted(got, key=lambda r: r.pos)]
    assert by_pos == want


def test_add_position_on_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert add_position(df, [F.col("k")], "pos").collect() == []


@pytest.mark.parametrize("partitions", [1, 4, 9])
def test_running_totals_equal_cumulative_sums(spark, partitions):
    rows = [(i, r[2]) for i, r in enumerate(_rows(400, 7))]
    df = spark.createDataFrame(rows, "seq int, amount decimal(18,2)").repartition(partitions)
    got = running_totals(df, [F.col("seq")], {"run": F.col("amount"),
                                               "pos_count": (F.col("amount") > 0).cast("long")})
    got = sorted(got.collect(), key=lambda r: r.position)
    total, positive = Decimal("0"), 0
    for i, (r, (seq, amount)) in enumerate(zip(got, rows), start=1):
        total += amount
        positive += amount > 0
        assert (r.position, r.seq, r.run, r.pos_count) == (i, seq, total, positive)


def test_multiply_by_matches_equals_left_join_on_ids(spark):
    fact = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z"), (4, None), (5, "x")],
                                 "n int, key string")
    # "x" has three dimension rows, "y" one, "z" none; a null key matches nothing.
    dim = spark.createDataFrame([("x", 1), ("x", 2), ("x", 3), ("y", 1), (None, 1)],
                                "key string, attr int")
    got = multiply_by_matches(fact, dim, "key")
    want = fact.join(dim.select("key"), "key", "left").select("n", "key")
    assert got.columns == ["n", "key"]
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_keyed_dimensions_are_dense_and_follow_the_natural_rows(spark, scale):
    raw = RawTables.load(spark, data_dir(scale))
    for keyed, plain, key in ((star.dim_customers_keyed(raw), star.dim_customers(raw), "customer_key"),
                              (star.dim_products_keyed(raw), star.dim_products(raw), "product_key"),
                              (star.dim_sellers_keyed(raw), star.dim_sellers(raw), "seller_key")):
        rows = keyed.collect()
        assert sorted(r[key] for r in rows) == list(range(1, len(rows) + 1))
        assert keyed.drop(key).exceptAll(plain).count() == 0
        assert plain.exceptAll(keyed.drop(key)).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_payments_and_reviews_never_multiply_fact_rows(spark, scale):
    raw = RawTables.load(spark, data_dir(scale))
    with_both = star.fact_order_items_keyed(raw).count()
    bare = (star._items_with_orders(raw, with_payments=False, with_reviews=False)
            .join(star.dim_customers_keyed(raw).select("customer_id"), "customer_id")
            .join(star.dim_products_keyed(raw).select("product_id"), "product_id")
            .join(star.dim_sellers_keyed(raw).select("seller_id"), "seller_id").count())
    assert with_both == bare
