"""The current version of each warehouse order against a brute-force choice."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pytest

from tillroll.operators import warehouse as W
from tillroll.plans import jobs


def _rank(row) -> tuple:
    text = row.dbt_updated_at
    updated = text if text and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", text) else None
    values = (updated, row.export_file, text, row.mp_order_id, row.location_name, row.order_completed,
              row.created_at_day, row.total_payment_with_tips_inc_vat, row.cost_of_goods_inc_vat)
    return tuple((v is not None, v) if v is not None else (False,) for v in values)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_latest_version_of_each_order(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    raw = spark.read.parquet(os.path.join(folder, "order_exports.parquet"))
    versions = defaultdict(list)
    for row in W.load_warehouse(W.combine_warehouse_exports(raw), keep=("export_file", "dbt_updated_at")).collect():
        if row.gp_order_id is not None:
            versions[row.gp_order_id].append(row)
    found = jobs.latest_warehouse_orders(spark, folder)
    want = {
        tuple(len(rows) if c == "n_versions" else max(rows, key=_rank)[c] for c in found.columns)
        for rows in versions.values()
    }
    got = found.collect()
    assert len(got) == len(versions) and set(map(tuple, got)) == want
