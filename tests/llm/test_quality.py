from __future__ import annotations

import numpy as np
import pytest

from tests.llm.prose import corpus, documents, generate_text
from tests.support import collect_sorted
from tillhouse.llm.quality import COUNT_COLUMNS, evaluate_quality, text_statistics
from tillhouse.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    with_mahalanobis_distance,
)
from tillhouse.session import small_frame


def test_text_statistics_match_expected_counts(spark):
    texts = [
        "a b c d a b c",
        "x x x x",
        "#1 <é😀>\n\n \n#1 <é😀>\n \n#1 <é😀> ",
        "A b c a b c",
        None,
    ]
    assert collect_sorted(
        text_statistics(documents(spark, texts), "doc_id"), "doc_id", *COUNT_COLUMNS
    ) == [
        (0, 7, 7, 0, 0, 6),
        (1, 4, 4, 0, 0, 4),
        (2, 6, 18, 9, 1, 6),
        (3, 6, 6, 0, 0, 0),
        (4, 0, 0, 0, 0, 0),
    ]


def test_chi_square_quantiles_match_reference_values():
    assert [
        chi_square_quantile(0.975, 2),
        chi_square_quantile(0.5, 5),
    ] == pytest.approx([7.3778, 4.3515], abs=1e-4)


def test_covariance_estimate_is_robust_to_one_third_outliers(spark, scratch):
    rng = np.random.default_rng(1)
    covariance = np.array([[4.0, 3.0, 0.0], [3.0, 4.0, 1.0], [0.0, 1.0, 2.0]])
    inliers = rng.multivariate_normal([1, 2, 3], covariance, 2000)
    # Multivariate outliers: each coordinate is plausible on its own, but the combination is not.
    samples = np.concatenate([inliers, rng.normal([5, -3, 5], 1.0, (1000, 3))])
    rows = [
        (cohort, *point) for cohort in (1, 2) for point in (samples * cohort).tolist()
    ]
    points = small_frame(spark, rows, "cohort int, x0 double, x1 double, x2 double")

    estimates = fit_robust_covariance(points, [0.01] * 3, scratch)
    for row in estimates.collect():
        precision = np.array(
            [[row[f"p{min(i, j)}_{max(i, j)}"] for j in range(3)] for i in range(3)]
        )
        assert np.array([row.m0, row.m1, row.m2]) / row.cohort == pytest.approx(
            inliers.mean(axis=0), abs=0.05
        )
        assert np.linalg.inv(precision) / row.cohort**2 == pytest.approx(
            np.cov(inliers.T), rel=0.12, abs=0.05
        )
        assert row.log_det == pytest.approx(-np.linalg.slogdet(precision)[1])
    point = with_mahalanobis_distance(
        points.filter(points.cohort == row.cohort), estimates, 3
    ).first()
    offset = np.array([point[f"x{i}"] - row[f"m{i}"] for i in range(3)])
    assert point.distance == pytest.approx(offset @ precision @ offset)


def test_documents_are_evaluated_against_their_cohort(spark):
    # Deliberately corrupted synthetic text.
    def make_table_text(seed: int) -> str:
        return generate_text(120, seed).replace(" ", " | ")

    rows = [(n, generate_text(80 + n, n), "north", "books") for n in range(60)]
    rows += [(100 + n, make_table_text(n), "north", "tables") for n in range(30)]
    rows += [
        (200, make_table_text(200), "north", "books"),
        (201, generate_text(120, 201), "north", "tables"),
    ]
    rows += [
        (202, generate_text(120, 202).upper(), "north", "rare"),
        (203, generate_text(120, 203), "north", "rare"),
    ]
    rows += [
        (204, make_table_text(204), None, None),
        (205, generate_text(120, 205), None, None),
    ]
    rows += [
        (206, generate_text(49, 206), "north", "books"),
        (207, generate_text(40, 207) * 3, "north", "books"),
    ]
    rejected_df = evaluate_quality(corpus(spark, rows)).filter("NOT kept")
    assert collect_sorted(rejected_df, "doc_id", "base_failed") == [
        (n, n > 205) for n in (200, 201, 202, 204, 206, 207)
    ]
