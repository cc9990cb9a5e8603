"""Cluster shops by assortment size, price and promotion rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.numbers import amount
from shelfwatch.models.convergence import fit_to_convergence
from shelfwatch.operators.pricing import get_priced_listings
from shelfwatch.sources.storage import checkpoint

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_SPREAD_EPSILON = 1e-9


def shop_profiles(history: DataFrame) -> DataFrame:
    """Compute each shop's distinct listing count, geometric mean price and share of promo rows."""
    on_promotion = amount("original_price") > F.col("price")
    return (
        get_priced_listings(history.dropna(subset="shop_id"))
        .groupBy("shop_id")
        .agg(
            F.count_distinct("listing_id").alias("listings"),
            F.exp(F.avg(F.log("price"))).alias("typical_price"),
            (F.count_if(on_promotion) / F.count("*")).alias("promo_share"),
        )
    )


def _standardise_features(profiles: DataFrame) -> list[Column]:
    """Scale the features to zero mean and unit variance, dropping constant ones."""
    features = (F.log("listings"), F.log("typical_price"), F.col("promo_share"))
    stats = profiles.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in features)
    ).first()
    return [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(features, stats)
        if stddev is not None and stddev > _SPREAD_EPSILON
    ]


def segment_shops(
    history: DataFrame, n_segments: int = 4, n_init: int = 2
) -> DataFrame:
    """Return shop profiles with a `segment` id from the lowest-cost of `n_init` k-means runs."""
    profiles = checkpoint(shop_profiles(history))
    features = _standardise_features(profiles)
    if not features:
        return profiles.withColumn("segment", F.lit(0))
    dataset = profiles.withColumn("features", array_to_vector(F.array(*features)))
    models = (
        fit_to_convergence(
            KMeans(k=n_segments, seed=seed, tol=0.01, predictionCol="segment"), dataset
        )
        for seed in range(n_init)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(dataset)
        .drop("features")
    )
