"""Customer models: clustering by category mix, segment prediction and lapse (churn) prediction."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    exp,
    explode,
    from_json,
    lit,
    log1p,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from tillhouse.operators.history import current_versions
from tillhouse.operators.lookup import lookup
from tillhouse.reports.star import get_latest_date, join_sales_dimensions
from tillhouse.scratch import Scratch
from tillhouse.sources.warehouse import Snapshot, open_warehouse

# Inclusive upper bounds of the sale quantity bins.
_QUANTITY_CLASSES = (1, 2, 3, 5, 8)
_SEED = 7


def sales_by_category(snapshot: Snapshot, scratch: Scratch) -> tuple[DataFrame, int]:
    """Return sales with their customer ID and category feature index (``place``), and the number of categories."""
    categories = snapshot.products.selectExpr(
        "nvl(category, '') AS category"
    ).distinct()
    category_indices = scratch.keep(
        categories.selectExpr(
            "category", "row_number() OVER (ORDER BY category) - 1 AS place"
        )
    )
    sales = join_sales_dimensions(
        snapshot, product=["nvl(category, '') AS category"], version=["customer_id"]
    )
    return (
        lookup(sales, category_indices, "category", spread_by=["sales_key"]),
        category_indices.count(),
    )


def _count_events_by_customer(events: DataFrame) -> DataFrame:
    """Return each customer's total ``events`` and non-zero ``counts`` per feature index (``place``)."""
    return (
        events.groupBy("customer_id", "place")
        .count()
        .groupBy("customer_id")
        .agg(
            F.expr("sort_array(collect_list(struct(place, count))) AS counts"),
            F.sum("count").alias("events"),
        )
    )


def _sparse_vector(size: int, values_sql: str) -> Column:
    """Build a sparse vector by parsing its serialized form, since Spark SQL has no constructor for one."""
    vector_sql = f"struct(0 AS type, {size} AS size, counts.place AS indices, {values_sql} AS values) AS vector"
    return from_json(
        to_json(struct(F.expr(vector_sql))), StructType().add("vector", VectorUDT())
    ).vector


def customer_clusters(
    spark: SparkSession, warehouse_dir: str, clusters: int = 5
) -> DataFrame:
    """Cluster customers with k-means on their share of purchases in each category."""
    with Scratch(spark) as scratch:
        sales, num_categories = sales_by_category(
            open_warehouse(spark, warehouse_dir), scratch
        )
        category_shares = _sparse_vector(
            num_categories, "transform(counts.count, count -> count / events)"
        ).alias("features")
        profiles = _count_events_by_customer(sales).select(
            "customer_id", col("events").alias("transactions"), category_shares
        )
        profiles = Scratch(spark).keep(profiles)
    if profiles.isEmpty():
        return profiles.selectExpr("customer_id", "transactions", "0 AS cluster")
    # The block solver fails when there are fewer distinct profiles than clusters.
    model = KMeans(
        k=clusters, solver="row", predictionCol="cluster", seed=_SEED, tol=1e-3
    ).fit(profiles)
    return model.transform(profiles).select("customer_id", "transactions", "cluster")


def segment_prediction(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Predict each current customer's segment with naive Bayes on purchase categories and quantities.

    Labeled customers whose ID ends in 1 or 6 form the 'test' set. 'unlabeled' customers get a suggested segment.
    """
    snapshot = open_warehouse(spark, warehouse_dir)
    role_sql = """CASE WHEN segment = '' THEN 'unlabeled'
                   WHEN right(customer_id, 1) IN ('1', '6') THEN 'test'
                   ELSE 'train' END"""
    with Scratch(spark) as scratch:
        sales, num_categories = sales_by_category(snapshot, scratch)
        quantity_index = F.expr(
            " + ".join(
                [
                    str(num_categories),
                    *(f"int(quantity > {bound})" for bound in _QUANTITY_CLASSES),
                ]
            )
        )
        events = sales.withColumn("place", explode(array("place", quantity_index)))
        customers = Scratch(spark).keep(
            current_versions(snapshot.customers, "segment")
            .selectExpr("customer_id", "segment", f"{role_sql} AS role")
            .join(_count_events_by_customer(events), "customer_id")
            .withColumn(
                "features",
                _sparse_vector(
                    num_categories + len(_QUANTITY_CLASSES) + 1, "counts.count"
                ),
            )
            .drop("counts")
        )

    train_df = customers.filter("role = 'train'")
    indexer = StringIndexer(
        inputCol="segment", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    if not indexer.labels:
        return customers.selectExpr(
            "customer_id", "segment", "role", "string(NULL) AS predicted_segment"
        )
    predictions = NaiveBayes().fit(indexer.transform(train_df)).transform(customers)
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_segment", labels=indexer.labels
    )
    return label_converter.transform(predictions).select(
        "customer_id", "segment", "role", "predicted_segment"
    )


def lapse_prediction(
    spark: SparkSession, warehouse_dir: str, horizon_days: int = 56
) -> DataFrame:
    """Estimate, as of ``horizon_days`` ago, each customer's probability of making no purchase within the horizon.

    A logistic regression is trained on a cutoff one horizon earlier, so its labels were known at
    scoring time. ``lapsed`` holds the actual outcome for evaluation.
    """
    snapshot = open_warehouse(spark, warehouse_dir)
    scratch = Scratch(spark)
    sales = join_sales_dimensions(snapshot, day=["full_date"], version=["customer_id"])
    visits = sales.select(
        "customer_id", datediff(get_latest_date(snapshot), "full_date").alias("age")
    ).distinct()
    features_df = scratch.keep(
        visits.groupBy("customer_id").agg(
            _lapse_features(horizon_days, horizon_days).alias("now"),
            _lapse_features(2 * horizon_days, horizon_days).alias("earlier"),
        )
    )
    train_df, customers = (
        features_df.select("customer_id", f"{period}.*").filter("visits > 0")
        for period in ("earlier", "now")
    )
    num_examples, num_lapsed = train_df.selectExpr(
        "count(*)", "count_if(lapsed)"
    ).first()
    if num_lapsed in (0, num_examples):
        return customers.select(
            "customer_id",
            "lapsed",
            lit((num_lapsed + 1) / (num_examples + 2)).alias("lapse_score"),
        )
    return customers.select(
        "customer_id", "lapsed", _fit_lapse_probability(train_df).alias("lapse_score")
    )


def _lapse_features(days_ago: int, horizon_days: int) -> Column:
    """Aggregate visit features as of ``days_ago``, with a ``lapsed`` label for the following horizon."""
    cutoff_filter = f"age >= {days_ago}"
    return F.expr(
        f"""struct(
            count_if({cutoff_filter}) AS visits,
            count_if({cutoff_filter} AND age < {days_ago + horizon_days}) AS recent_visits,
            min(age - {days_ago}) FILTER (WHERE {cutoff_filter}) AS idle_days,
            max(age - {days_ago}) FILTER (WHERE {cutoff_filter}) AS known_days,
            count_if(age < {days_ago} AND age >= {days_ago - horizon_days}) = 0 AS lapsed)"""
    )


def _fit_lapse_probability(train_df: DataFrame) -> Column:
    # The last feature estimates the visits missed while idle, given the customer's average visit rate.
    feature_exprs = (
        "visits",
        "recent_visits",
        "idle_days",
        "known_days",
        "idle_days * visits / (known_days + 1)",
    )
    features = [log1p(F.expr(expr)) for expr in feature_exprs]
    examples = train_df.select(
        array_to_vector(array(features)).alias("features"),
        F.expr("double(lapsed) AS label"),
    )
    model = LogisticRegression(regParam=1e-3, maxIter=25).fit(examples)
    # Round the weights to keep scores reproducible: their last digits depend on task completion order.
    intercept, *weights = (
        round(float(weight), 4)
        for weight in (model.intercept, *model.coefficients.toArray())
    )
    log_odds = sum(
        (weight * feature for weight, feature in zip(weights, features)), lit(intercept)
    )
    return 1 / (1 + exp(-log_odds))
