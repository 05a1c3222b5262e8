"""Tests comparing approximate counts and quantiles with exact values."""

from __future__ import annotations

import numpy as np
import pytest
from panelcast.plans.exploration import approx_assortment_counts, approx_sales_quantiles
from panelcast.plans.inputs import RetailData
from tests.panels import rows_of


@pytest.mark.parametrize("chain", ["medium_chain", "odd_chain"])
def test_approx_assortment_counts_are_exact_at_low_cardinality(spark, request, chain):
    data_dir = request.getfixturevalue(chain)
    keys_by_period = {}
    for store, dept, date in rows_of(
        RetailData(spark, data_dir).sales, "store", "dept", "date"
    ):
        if None not in (store, dept, date):
            for period in ("all", f"{date:%Y-%m}"):
                keys_by_period.setdefault(period, []).append((store, dept))
    assert rows_of(approx_assortment_counts(spark, data_dir)) == [
        (
            period,
            len(keys),
            *(len(set(values)) for values in zip(*keys)),
            len(set(keys)),
        )
        for period, keys in sorted(keys_by_period.items())
    ]
