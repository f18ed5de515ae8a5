"""Plan properties: no Python in the plans, pruned scans, one shuffle of the items."""

from __future__ import annotations

import re

import pytest

from souk import jobs
from souk.plans.sql import reference_sql

from .conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_batch_plans_run_no_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_decoding_runs_no_python(spark):
    plan = _plan(jobs.event_json_decode(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_reports_read_only_the_item_columns_they_use(spark):
    plan = jobs.monthly_gmv(spark, data_dir("sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    items = [s for s in schemas if "order_item_id" in s or "shipping_limit_date" in s
             or ("price" in s and "seller_id" in s)]
    assert items, plan
    for s in items:
        assert "shipping_limit_date" not in s and "freight_value" not in s, s


def test_items_are_shuffled_once_before_the_dimension_joins(spark):
    """With broadcasts off, as for large inputs, the items meet orders and reviews after a
    single exchange by order id, and move once more, by product id, for the product join."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = jobs.top_categories(spark, data_dir("sf0.001"))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines) if "order_items.parquet" in line
                or ("FileScan" in line and "order_item_id" in line))
    # Walk up from the items scan to the first join on product_id, counting exchanges.
    depth = len(lines[scan]) - len(lines[scan].lstrip(" :+-"))
    exchanges = []
    for line in reversed(lines[:scan]):
        indent = len(line) - len(line.lstrip(" :+-"))
        if indent >= depth:
            continue
        depth = indent
        if "SortMergeJoin" in line and "product_id" in line:
            break
        key = re.search(r"Exchange hashpartitioning\((\w+)#", line)
        if key:
            exchanges.append(key.group(1))
    assert exchanges == ["order_id", "product_id"], plan


SKEW_PROBE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def test_hot_product_join_is_split_and_sellers_join_summed_items(spark):
    """Thresholds shrunk so the small tables look like large skewed ones: the join on the hot
    product must be split, the hot seller's items summed before their join, the report stay the same."""
    source = data_dir("sf0.01")
    want = jobs.top_sellers(spark, source).collect()
    before = {k: spark.conf.get(k, None) for k in SKEW_PROBE}
    for k, v in SKEW_PROBE.items():
        spark.conf.set(k, v)
    try:
        df = jobs.top_sellers(spark, source)
        got = df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert got == want
    split = [line for line in plan.splitlines() if "SortMergeJoin(skew=true)" in line]
    assert any("product_id" in line for line in split), plan
    logical = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    at = next(i for i, line in enumerate(logical) if "Join Inner, (seller_id" in line)
    below = next(line for line in logical[at + 1:] if not re.search(r"Project|Filter", line))
    assert "Aggregate [seller_id" in below, below
