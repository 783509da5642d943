"""Test ML models for holdout performance and data leakage."""

from __future__ import annotations

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.odd_tables import (
    LAST_DAY,
    make_dim_date_row,
    make_edge_case_rows,
    get_table_schemas,
    write_edge_case_tables,
)
from tests.support import collect_sorted, fetch_sql_rows
from tillhouse.models import demand, demand_sql, shoppers, shoppers_sql

MODEL_QUERIES = [
    demand.demand_forecast,
    shoppers.customer_clusters,
    shoppers.segment_prediction,
    shoppers.lapse_prediction,
]


def write_tables_without_recent_facts(folder, days: int) -> str:
    cutoff_key = make_dim_date_row(LAST_DAY - timedelta(days))[0]
    return write_edge_case_tables(
        folder,
        wh_sales=[
            fact for fact in make_edge_case_rows("wh_sales") if fact[2] <= cutoff_key
        ],
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    units = {
        row[:3]: row[3] for row in fetch_sql_rows(demand_sql.DAILY_UNITS, sample_dir)
    }
    cutoff = max(day for *_, day in units) - timedelta(28)
    forecast = collect_sorted(demand.demand_forecast(spark, sample_dir))
    assert {row[:2] for row in forecast} == {
        key[:2] for key in units if key[2] <= cutoff
    }
    model_sse = baseline_sse = 0
    for region, category, day, actual, predicted in forecast:
        assert actual == units.get((region, category, day), 0)
        same_weekday = day - timedelta(weeks=math.ceil((day - cutoff).days / 7))
        model_sse += (predicted - actual) ** 2
        baseline_sse += (units.get((region, category, same_weekday), 0) - actual) ** 2
    assert model_sse < 0.8 * baseline_sse
    assert sum(row[4] for row in forecast) == pytest.approx(
        sum(row[3] for row in forecast), rel=0.2
    )


def test_holdout_period_does_not_leak_into_forecast(spark, odd_dir, tmp_path):
    folders = odd_dir, write_tables_without_recent_facts(tmp_path, 28)
    with_holdout, without_holdout = (
        [row[-1] for row in collect_sorted(demand.demand_forecast(spark, folder))]
        for folder in folders
    )
    assert with_holdout == pytest.approx(without_holdout)
    assert all(0 <= units < math.inf for units in with_holdout) and any(with_holdout)


def test_clusters_are_compact_and_assign_customers_to_nearest_centroid(
    spark, sample_dir
):
    purchases = pd.DataFrame(
        fetch_sql_rows(shoppers_sql.PURCHASES_BY_CATEGORY, sample_dir),
        columns=["id", "category", "n"],
    )
    counts = purchases.pivot(index="id", columns="category", values="n").fillna(0)
    ids, transactions, clusters = map(
        np.array, zip(*collect_sorted(shoppers.customer_clusters(spark, sample_dir)))
    )
    assert list(ids) == list(counts.index) and list(transactions) == list(
        counts.sum(axis=1)
    )
    assert set(clusters) == set(range(5))

    features = counts.to_numpy() / transactions[:, None]
    centroids = np.array(
        [features[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters).mean() >= 0.9
    assert ((features - centroids[clusters]) ** 2).sum() <= 0.82 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_segment_prediction_beats_majority_class_baseline(spark, sample_dir):
    holdout_rows = collect_sorted(
        shoppers.segment_prediction(spark, sample_dir).where("role = 'test'")
    )
    correct_count = sum(
        segment == predicted for _, segment, _, predicted in holdout_rows
    )
    majority_count = max(Counter(segment for _, segment, *_ in holdout_rows).values())
    assert correct_count - majority_count >= 0.15 * len(holdout_rows) > 15


def test_holdout_labels_do_not_leak_into_segment_predictions(spark, odd_dir, tmp_path):
    relabelled = [
        (*row[:7], "Other", *row[8:]) if row[1][-1] in "16" else row
        for row in make_edge_case_rows("wh_customers")
    ]
    folders = odd_dir, write_edge_case_tables(tmp_path, wh_customers=relabelled)
    before_df, after_df = (
        shoppers.segment_prediction(spark, folder) for folder in folders
    )
    assert collect_sorted(
        before_df, "customer_id", "predicted_segment"
    ) == collect_sorted(after_df, "customer_id", "predicted_segment")


def test_lapse_prediction_meets_auc_threshold(spark, sample_dir):
    predictions = collect_sorted(shoppers.lapse_prediction(spark, sample_dir))
    assert [row[:2] for row in predictions] == fetch_sql_rows(
        shoppers_sql.LAPSED_CUSTOMERS, sample_dir
    )
    lapsed_scores, retained_scores = (
        np.array([score for _, lapsed, score in predictions if lapsed is label])
        for label in (True, False)
    )
    assert (np.sign(lapsed_scores[:, None] - retained_scores).mean() + 1) / 2 >= 0.72


def test_holdout_period_does_not_leak_into_lapse_scores(spark, odd_dir, tmp_path):
    folders = odd_dir, write_tables_without_recent_facts(tmp_path, 56)
    with_holdout, without_holdout = (
        [row[-1] for row in collect_sorted(shoppers.lapse_prediction(spark, folder))]
        for folder in folders
    )
    assert with_holdout == without_holdout
    assert with_holdout and all(0 <= score <= 1 for score in with_holdout)


@pytest.mark.parametrize("model", MODEL_QUERIES)
def test_model_returns_no_rows_for_empty_warehouse(spark, tmp_path, model):
    assert model(
        spark,
        write_edge_case_tables(tmp_path, **{name: [] for name in get_table_schemas()}),
    ).isEmpty()


@pytest.mark.parametrize("model", MODEL_QUERIES)
def test_model_returns_rows_for_single_historical_fact(spark, tmp_path, model):
    fact = make_edge_case_rows("wh_sales")[0]
    version = make_edge_case_rows("wh_customers")[0]
    foreign_keys = make_dim_date_row(LAST_DAY - timedelta(140))[0], version[0], 2**33, 1
    folder = write_edge_case_tables(
        tmp_path,
        wh_sales=[(*fact[:2], *foreign_keys, *fact[6:])],
        wh_customers=[(*version[:-1], True)],
    )
    assert collect_sorted(model(spark, folder))
