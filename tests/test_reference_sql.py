"""Every batch job equals its reference SQL, on the small tables and the dirty ones."""

from __future__ import annotations

import pytest

from souk import jobs
from souk.plans.sql import reference_sql

from .compare import duckdb_rows, same_rows
from .conftest import data_dir

SQL = reference_sql()

# Jobs whose rows come in a defined order.
ORDERED = {"monthly_gmv", "revenue_by_state", "review_distribution", "mom_growth",
           "monthly_gmv_brief", "yoy_monthly_growth", "daily_gmv", "weekday_revenue",
           "quarterly_gmv", "high_value_orders_by_month", "order_milestones",
           "top_categories", "top_sellers", "freight_ratio", "top_categories_brief",
           "top_products", "freight_ratio_by_state"}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, scale):
    source = data_dir(scale)
    df = getattr(jobs, name)(spark, source)
    columns, want = duckdb_rows(source, SQL[name])
    assert df.columns == columns
    ok, why = same_rows(df.collect(), want, ordered=name in ORDERED)
    assert ok, why
