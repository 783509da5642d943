"""Compare approximate aggregations with exact results."""

from __future__ import annotations

import pytest

from tests.support import collect_sorted, fetch_sql_rows
from tillhouse.reports import estimates, estimates_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            estimates.segment_buyers,
            estimates_sql.EXACT_SEGMENT_BUYERS,
            id="by segment",
        ),
        pytest.param(
            estimates.rolling_buyers, estimates_sql.EXACT_ROLLING_BUYERS, id="rolling"
        ),
    ],
)
def test_approximate_buyer_counts_are_within_tolerance(spark, tables_dir, query, sql):
    estimated = collect_sorted(query(spark, tables_dir))
    exact = fetch_sql_rows(sql, tables_dir)
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert [row[-1] for row in estimated] == pytest.approx(
        [row[-1] for row in exact], rel=0.03, abs=1
    )


def test_approximate_quantiles_are_within_rank_tolerance(spark, tables_dir):
    sale_values = dict(fetch_sql_rows(estimates_sql.SALE_VALUES_BY_TIER, tables_dir))
    estimated = collect_sorted(estimates.sale_value_quantiles(spark, tables_dir))
    assert [row[:2] for row in estimated] == [
        (tier, len(values)) for tier, values in sale_values.items()
    ]
    for tier, num_sales, *quantiles in estimated:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in sale_values[tier]
            assert (
                sum(value < quantile for value in sale_values[tier]) / num_sales
                <= probability + 0.002
            )
            assert (
                sum(value <= quantile for value in sale_values[tier]) / num_sales
                >= probability - 0.002
            )
