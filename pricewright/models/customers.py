"""Customer persona classification and price segmentation from purchase history."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.distributed.concurrent import run_concurrently
from pricewright.distributed.joins import lookup_join
from pricewright.distributed.task_size import SMALL_ROW_GROUP_OPTIONS, limit_task_size
from pricewright.functions import exact
from pricewright.functions.sql import with_columns, literal_double, named_columns
from pricewright.models.convergence import MAX_ITERATIONS, require_convergence
from pricewright.models.holdout import IS_TRAINING, data_split
from pricewright.operators.cleaning import UNCLASSIFIED
from pricewright.operators.price_levels import trimmed_levels
from pricewright.operators.sales import PRODUCT_KEYS, ensure_weight_columns
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.scratch import stage

# Purchase features for the persona model. Numeric features are bucketed.
_PURCHASE_FEATURES = {
    "category": "lower(category)",
    "channel": "lower(channel)",
    "quantity": "least(8, floor(2 * log2(quantity)))",
    "relative price": "width_bucket(price / usual_price, 0.725, 1.125, 8)",
}

# The ``trait`` column holds the feature hash. Feature 0 is a constant present in every purchase.
_IS_ANY_PURCHASE = "trait = 0"


def predict_persona(
    transactions: DataFrame, products: DataFrame, consumers: DataFrame
) -> DataFrame:
    """Return each buyer's predicted persona, along with their known persona if they have exactly one.

    The model is multinomial naive Bayes over purchase features. Fitting and scoring are both
    aggregations, so they scale to any number of purchases per customer.
    """
    labels = (
        with_columns(consumers, persona="lower(persona)")
        .where(f"persona NOT IN ('{UNCLASSIFIED}', '')")
        .groupBy("user_id")
        .agg(
            *named_columns(
                known_persona="if(min(persona) = max(persona), min(persona), NULL)"
            )
        )
    )
    purchases = transactions.where("user_id IS NOT NULL").select(
        "user_id", *PRODUCT_KEYS, "price", "quantity", "channel"
    )
    purchases = stage(purchases, "purchases", SMALL_ROW_GROUP_OPTIONS)
    with limit_task_size(purchases):
        return stage(_classify_buyers(purchases, labels, products), "personas")


def _classify_buyers(
    purchases: DataFrame, labels: DataFrame, products: DataFrame
) -> DataFrame:
    buyers = purchases.select("user_id").distinct().join(labels, "user_id", "left")
    buyers = stage(
        with_columns(
            buyers, data_split=data_split("user_id", "known_persona", "unlabelled")
        ),
        "buyers",
    )
    training_labels = buyers.where(IS_TRAINING).selectExpr(
        "user_id", "known_persona AS persona"
    )
    # A buyer has at most one row per feature. Co-locating them lets scores be partially aggregated before the shuffle.
    counts_by_buyer = (
        _count_features(purchases, training_labels, products)
        .repartition("user_id")
        .sortWithinPartitions("user_id")
    )
    feature_counts = stage(counts_by_buyer, "traits")

    scores = lookup_join(
        feature_counts, _fit_feature_weights(feature_counts, training_labels), ["trait"]
    ).groupBy("user_id", "persona")
    predictions = (
        scores.agg(*named_columns(score="sum(times * weight + prior)"))
        .groupBy("user_id")
        .agg(
            *named_columns(
                predicted_persona="min_by(persona, struct(-round(score, 9), persona))"
            )
        )
    )
    return buyers.select("user_id", "data_split", "known_persona").join(
        predictions, "user_id", "left"
    )


def customer_price_segments(
    sales: DataFrame,
    segments: int = 5,
    restarts: int = 3,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cluster customers by purchase frequency, average quantity and relative price paid.

    The three features are computed from the trimmed sales and standardised. K-means can converge to a poor
    local optimum, so the lowest-cost model from several restarts is used.
    """
    features = ("ln(sale_rows)", "ln(avg_quantity)", "price_index")
    customers = stage(
        _aggregate_purchase_behaviour(ensure_weight_columns(sales), settings),
        "buying-habits",
    )
    feature_stats = customers.selectExpr(
        *(f"array(avg({feature}), stddev_pop({feature}))" for feature in features)
    ).first()
    scaled_features = [
        f"({feature} - {literal_double(mean)}) / {literal_double(stddev)}"
        for feature, (mean, stddev) in zip(features, feature_stats, strict=True)
        if (stddev or 0) > 1e-12
    ]
    if not scaled_features:
        return with_columns(customers, segment_no="0")
    customer_features = customers.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(scaled_features)})"))
    )

    def fit(seed: int) -> KMeansModel:
        model = KMeans(
            k=segments,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            tol=0.02,
            predictionCol="segment_no",
        ).fit(customer_features)
        require_convergence("K-means", model.summary.numIter)
        return model

    models = run_concurrently(
        sales.sparkSession, (partial(fit, seed) for seed in range(restarts))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(customer_features).drop("features")


def _count_features(
    purchases: DataFrame, training_labels: DataFrame, products: DataFrame
) -> DataFrame:
    """Count feature occurrences per buyer. ``usual_price`` is the geometric mean price paid by training buyers."""
    training_purchases = purchases.join(
        training_labels, "user_id", "left_semi"
    ).groupBy(*PRODUCT_KEYS)
    reference_prices = training_purchases.agg(
        *named_columns(usual_price="exp(avg(ln(price)))")
    )
    product_lookup = stage(
        reference_prices.join(
            products.select("product_id", "category"), "product_id", "full"
        ),
        "products",
    )
    feature_hashes = ", ".join(
        f"xxhash64('{name}', {expr})" for name, expr in _PURCHASE_FEATURES.items()
    )
    return (
        lookup_join(purchases, product_lookup, PRODUCT_KEYS, "left")
        .selectExpr("user_id", f"explode(array(0L, {feature_hashes})) AS trait")
        .groupBy("user_id", "trait")
        .agg(*named_columns(times="count(*)"))
    )


def _fit_feature_weights(
    feature_counts: DataFrame, training_labels: DataFrame
) -> DataFrame:
    """Compute each persona's log-likelihood per feature occurrence, with add-one (Laplace) smoothing.

    The smoothed likelihood's denominator and the persona's prior are stored on the constant feature.
    A feature never observed for a persona therefore contributes zero and needs no row.
    """
    count_aggs = named_columns(seen="sum(times)", buyers="count(*)")
    persona_counts = stage(
        feature_counts.join(training_labels, "user_id")
        .groupBy("persona", "trait")
        .agg(*count_aggs),
        "persona-traits",
    )
    normaliser_expr = f"-{len(_PURCHASE_FEATURES)} * ln({len(_PURCHASE_FEATURES)} * seen + vocabulary)"
    return persona_counts.withColumn(
        "vocabulary", persona_counts.selectExpr("count(DISTINCT trait)").scalar()
    ).selectExpr(
        "persona",
        "trait",
        f"if({_IS_ANY_PURCHASE}, {normaliser_expr}, ln(seen + 1)) AS weight",
        f"if({_IS_ANY_PURCHASE}, ln(buyers), 0) AS prior",
    )


def _aggregate_purchase_behaviour(sales: DataFrame, settings: Settings) -> DataFrame:
    price_aggs = named_columns(
        low="min(price)",
        high="max(price)",
        mean_price=exact.mean_price("price", "sale_rows"),
    )
    price_stats = (
        trimmed_levels(sales, settings).groupBy(*PRODUCT_KEYS).agg(*price_aggs)
    )
    customer_aggs = named_columns(
        sale_rows="sum(weight)",
        avg_quantity="sum(quantity * weight) / sum(weight)",
        price_index="sum(price / mean_price * weight) / sum(weight)",
    )
    trimmed_sales = lookup_join(
        sales.where("user_id IS NOT NULL"),
        price_stats,
        PRODUCT_KEYS,
        condition="price BETWEEN low AND high",
    )
    return trimmed_sales.groupBy("user_id").agg(*customer_aggs)
