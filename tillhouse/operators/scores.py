"""Compute exact quantile scores without a single-partition sort of all rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from tillhouse.schema import MONEY_TOTAL

# Values have at most two decimal places, so a band holds at most 100 * _BAND_WIDTH distinct values.
_BAND_WIDTH = 1000


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, str], num_quantiles: int = 5
) -> DataFrame:
    """Add a score from 1 to ``num_quantiles`` for each measure, based on the fraction of rows with a lower value.

    ``measures`` maps score names to SQL expressions. Ties get equal scores. ``df`` is read twice:
    once to compute the score thresholds, and once to apply them.
    """
    score_exprs = dict.fromkeys(measures, "1")
    for measure, score, threshold in sorted(
        _compute_score_thresholds(df, measures, num_quantiles).collect()
    ):
        score_exprs[measure] = (
            f"if({measures[measure]} >= {threshold}BD, {score}, {score_exprs[measure]})"
        )
    return df.withColumns({name: F.expr(expr) for name, expr in score_exprs.items()})


def _compute_score_thresholds(
    df: DataFrame, measures: Mapping[str, str], num_quantiles: int
) -> DataFrame:
    """Return the minimum value per measure and score, using cumulative counts across bands, then within each band."""
    stack_args = ", ".join(
        f"'{name}', CAST({expr} AS {MONEY_TOTAL})" for name, expr in measures.items()
    )
    value_counts = (
        df.selectExpr(f"stack({len(measures)}, {stack_args}) AS (measure, value)")
        .groupBy("measure", "value")
        .count()
        .withColumn("band", floor(col("value") / _BAND_WIDTH))
    )
    band_offsets = (
        value_counts.groupBy("measure", "band")
        .agg(F.sum("count").alias("size"))
        .selectExpr(
            "measure",
            "band",
            "sum(size) OVER (PARTITION BY measure ORDER BY band) - size AS below_band",
            "sum(size) OVER (PARTITION BY measure) AS total",
        )
    )
    rows_below_sql = "below_band + sum(count) OVER (PARTITION BY measure, band ORDER BY value) - count"
    return (
        value_counts.join(band_offsets, ["measure", "band"])
        .withColumn(
            "score", F.expr(f"1 + {num_quantiles} * ({rows_below_sql}) DIV total")
        )
        .groupBy("measure", "score")
        .agg(F.min("value"))
    )
