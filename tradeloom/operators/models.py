"""Lightweight customer and trade size models, fitted on aggregates rather than individual trades."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.labels import indicator_bits
from tradeloom.functions.missing import null_if_nan
from tradeloom.functions.sql_text import literal, format_literals, quote
from tradeloom.operators.encoding import indicator_columns
from tradeloom.sources.scratch import materialize

_CUSTOMERS_PER_PARTITION = 25_000
_MAX_PARTITIONS = 20_000

# Per-customer trading features. Size features are log-transformed.
_TRADING_FEATURES = {
    "activity": "ln(count(*))",
    "typical_quantity": "avg(ln(quantity))",
    "usual_size": "avg(ln(if(abs(average_trade_size) < double('inf'), average_trade_size, NULL)))",
    "account_value": "avg(ln(if(abs(cumulative_portfolio_value) < double('inf'), cumulative_portfolio_value, NULL)))",
    "buy_share": "avg(int(transaction_type <=> 'BUY'))",
}


def _linear_predictor_expr(
    intercept: float, weights: Sequence[float], features: Sequence[str]
) -> str:
    terms = (
        f"{literal(float(weight))} * {feature}"
        for weight, feature in zip(weights, features, strict=True)
    )
    return " + ".join([literal(float(intercept)), *terms])


def fit_trade_size(encoded: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ``ln(quantity)`` on the indicators, returning one row per combination.

    Rows with the same indicators form one weighted observation, so one scan suffices. The normal equations have a
    row per indicator; their minimum-norm solution handles collinear one-hot groups that always sum to one.
    """
    indicators = indicator_columns(encoded)
    features = [f"x{position}" for position in range(len(indicators))]
    valid_trades = encoded.filter(f"{null_if_nan('quantity')} > 0").selectExpr(
        "quantity",
        *(
            f"{quote(name)} <=> true AS {feature}"
            for name, feature in zip(indicators, features)
        ),
    )
    observations = valid_trades.groupBy(*features).agg(
        F.expr("count(*) AS trade_count"),
        F.expr("avg(ln(quantity)) AS mean_log_quantity"),
    )
    observations = materialize(observations, "combinations")

    terms = ["1", *(f"int({feature})" for feature in features)]
    normal_equations = (
        observations.selectExpr(
            "*", f"posexplode(array({', '.join(terms)})) AS (term, is_set)"
        )
        .filter("is_set = 1")
        .groupBy("term")
        .agg(
            F.expr(
                f"array({', '.join(f'sum(trade_count * {term})' for term in [*terms, 'mean_log_quantity'])})"
            )
        )
    )
    system = np.zeros((len(terms), len(terms) + 1))
    for term, sums in normal_equations.collect():
        system[term] = sums
    # Scale to a unit diagonal so that rare indicators are not treated as numerical noise.
    scale = np.sqrt(np.maximum(system.diagonal(), 1))
    weights = (
        np.linalg.lstsq(system[:, :-1] / np.outer(scale, scale), system[:, -1] / scale)[
            0
        ]
        / scale
    )
    return observations.selectExpr(
        f"{indicator_bits(features)} AS indicator_bits",
        "trade_count",
        "mean_log_quantity",
        f"{_linear_predictor_expr(weights[0], weights[1:], terms[1:])} AS fitted_log_quantity",
    )


def _standardise_features(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Return z-score expressions for the features over ``df``. Missing values and constant features map to 0.

    Means and standard deviations are rounded to nine decimals, so Spark's summation order doesn't change the model.
    """
    stats = df.selectExpr(
        *(f"array(avg({feature}), stddev_pop({feature}))" for feature in features)
    ).first()
    scaled = []
    for feature, (mean, stddev) in zip(features, stats):
        mean = round(mean or 0.0, 9)
        stddev = round(stddev or 0.0, 9)
        scaled.append(
            f"coalesce(({feature} - {literal(mean)}) / {literal(stddev)}, 0D)"
            if stddev
            else "0D"
        )
    return scaled


def _with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(features)})"))
    )


def predict_account_types(trades: DataFrame, customers: DataFrame) -> DataFrame:
    """Score and classify each trading customer as institutional or retail, using logistic regression.

    A customer is labelled if their rows contain exactly one of the two account types. Labelled IDs divisible by five
    are held out as ``test``. Class weights are balanced, since institutional accounts are rare.
    """
    labels = (
        customers.filter(
            "customer_id IS NOT NULL AND account_type IN ('Institutional', 'Retail')"
        )
        .groupBy("customer_id")
        .agg(F.expr("avg(int(account_type = 'Retail')) AS retail"))
        .selectExpr(
            "customer_id",
            "CASE retail WHEN 1 THEN 'Retail' WHEN 0 THEN 'Institutional' END AS known_type",
        )
    )
    split_expr = "CASE WHEN known_type IS NULL THEN 'unlabelled' WHEN customer_id % 5 = 0 THEN 'test' ELSE 'train' END"
    profiles = (
        trades.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            *(
                F.expr(f"round({feature}, 9) AS {name}")
                for name, feature in _TRADING_FEATURES.items()
            )
        )
        .join(labels, "customer_id", "left")
        .selectExpr("*", f"{split_expr} AS split_role")
    )
    profiles = materialize(profiles, "customer-profiles")
    score_expr = _fit_score_expr(profiles.filter("split_role = 'train'"))
    scored = profiles.selectExpr(
        "customer_id",
        "known_type",
        "split_role",
        f"{score_expr} AS institutional_score",
    )
    return scored.selectExpr(
        "*",
        "if(institutional_score >= 0.5, 'Institutional', 'Retail') AS predicted_type",
    )


def _fit_score_expr(train: DataFrame) -> str:
    """Fit the classifier and return its score as a SQL expression, or a constant if either class has no examples."""
    total, positives = train.selectExpr(
        "count(*)", "count_if(known_type = 'Institutional')"
    ).first()
    if positives in (0, total):
        return literal(1.0 if positives else 0.0)
    features = _standardise_features(train, list(_TRADING_FEATURES))
    class_weights = literal(total / (2 * positives)), literal(
        total / (2 * (total - positives))
    )
    examples = _with_feature_vector(train, features).selectExpr(
        "features",
        "double(known_type = 'Institutional') AS label",
        f"if(known_type = 'Institutional', {class_weights[0]}, {class_weights[1]}) AS weight",
    )
    model = LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4).fit(
        examples
    )
    margin = _linear_predictor_expr(
        round(model.intercept, 6), np.round(model.coefficients.toArray(), 6), features
    )
    return f"1 / (1 + exp(-({margin})))"


def segment_customers(
    trades: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster customers with k-means on trade count, mean quantity and buy share. Segment 1 is the largest."""
    customers = (
        trades.filter("customer_id IS NOT NULL AND quantity > 0")
        .groupBy("customer_id")
        .agg(
            F.expr("count(*) AS trade_count"),
            F.expr("avg(quantity) AS mean_quantity"),
            F.expr("avg(int(transaction_type <=> 'BUY')) AS buy_share"),
        )
    )
    customers = materialize(customers, "customer-profiles")
    customer_count = customers.count()
    if customer_count == 0:
        return customers.selectExpr("*", "1 AS segment_no")
    features_df = _with_feature_vector(
        customers,
        _standardise_features(
            customers, ["ln(trade_count)", "ln(mean_quantity)", "buy_share"]
        ),
    )

    # K-means initialisation samples by row position, so make partitioning and row order deterministic.
    num_partitions = min(
        1 + customer_count // _CUSTOMERS_PER_PARTITION, _MAX_PARTITIONS
    )
    partitioned = features_df.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    model = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=100,
        tol=0.01,
        solver="row",
        predictionCol="cluster",
    ).fit(partitioned)

    predictions = model.transform(features_df)
    cluster_stats = (
        predictions.groupBy("cluster")
        .agg(F.expr("-count(*)"), F.min("customer_id"))
        .collect()
    )
    clusters_by_size = [
        row.cluster for row in sorted(cluster_stats, key=lambda row: row[1:])
    ]
    segment_expr = (
        f"int(array_position(array({format_literals(clusters_by_size)}), cluster))"
    )
    return predictions.selectExpr(*customers.columns, f"{segment_expr} AS segment_no")
