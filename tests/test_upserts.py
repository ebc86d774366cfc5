"""Dimension merges keep existing keys, number new ids after the previous
maximum in code-point order, and change nothing when rerun on their result."""

from __future__ import annotations

import datetime as dt

from tests.conftest import data_dir
from tiffin.operators import warehouse
from tiffin.plans import queries as Q
from tiffin.plans.warehouse_build import DEFAULT_RUN_CLOCK, build
from tiffin.sources import tables

FOLDER = "sf0.01"


def test_customer_upsert_brute_force(spark):
    folder = data_dir(FOLDER)
    prior = {r.customer_id: (r.customer_key, r.created_at) for r in tables.customer_dim_prior(spark, folder).collect()}
    new_ids = {r.customer_id for r in build(spark, folder).dim_customer.collect()}
    merged = {r.customer_id: (r.customer_key, r.created_at) for r in Q.dim_customer_upsert(spark, folder).collect()}
    top = max(k for k, _ in prior.values())
    expected = dict(prior)
    for i, cid in enumerate(sorted(new_ids - set(prior), key=lambda s: s.encode("utf-8")), start=1):
        expected[cid] = (top + i, DEFAULT_RUN_CLOCK)
    assert merged == expected


def test_restaurant_upsert_brute_force_and_rerun(spark):
    folder = data_dir(FOLDER)
    prior_df = tables.restaurant_dim_prior(spark, folder)
    prior = {r.restaurant_id: r for r in prior_df.collect()}
    new = {r.restaurant_id: r for r in build(spark, folder).dim_restaurant.collect()}
    merged_df = Q.dim_restaurant_upsert(spark, folder)
    merged = {r.restaurant_id: r for r in merged_df.collect()}
    assert set(merged) == set(prior) | set(new)
    top = max(r.restaurant_key for r in prior.values())
    fresh = sorted(set(new) - set(prior), key=lambda s: s.encode("utf-8"))
    for rid, row in merged.items():
        if rid in prior and rid in new:
            assert (row.restaurant_key, row.created_at) == (prior[rid].restaurant_key, prior[rid].created_at)
            assert (row.restaurant_name, row.subzone, row.city) == (new[rid].restaurant_name, new[rid].subzone, new[rid].city)
        elif rid in prior:
            assert tuple(row) == tuple(prior[rid])
        else:
            assert row.restaurant_key == top + 1 + fresh.index(rid)
            assert row.created_at == DEFAULT_RUN_CLOCK
    again = warehouse.restaurant_upsert(merged_df, build(spark, folder).dim_restaurant, dt.datetime(2030, 1, 1))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged_df.collect()))
