"""Every query with reference SQL returns exactly the rows of that SQL."""

from __future__ import annotations

import pytest

from gyre.plans import catalog, customers, gifts, loads, members, quality, sales, store_orders
from gyre.plans.oracle import ORACLE_SQL
from tests.oracle import diff

PLANS = {}
for module in (store_orders, catalog, customers, gifts, members, quality, sales, loads):
    for name in ORACLE_SQL:
        if hasattr(module, name):
            PLANS[name] = getattr(module, name)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, sf_small, name):
    assert name in PLANS, f"no plan named {name}"
    report = diff(PLANS[name](spark, sf_small), sf_small, ORACLE_SQL[name])
    assert report == "", report


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    report = diff(PLANS[name](spark, odd_dir), odd_dir, ORACLE_SQL[name])
    assert report == "", report
