"""Predict a listing's market price from its title, category, brand and shop."""

import math

from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwatch.functions import names, sizes
from shelfwatch.functions.numbers import number
from shelfwatch.models.convergence import fit_to_convergence
from shelfwatch.sources.storage import checkpoint

_HASHED_FEATURES = 2**16
_MIN_IMPROVEMENT = 0.01

# Log-scale clipping bounds for predictions: from one rupiah up to about fifteen digits.
_LOG_PRICE_RANGE = (0.0, 34.6)


def _get_latest_listings(listings: DataFrame) -> DataFrame:
    """Deduplicate priced listings to their latest run, keeping the lowest price in that run."""
    priced = listings.withColumn("price", number("price_int")).dropna(
        subset="listing_id"
    )
    feature_columns = (
        "name",
        "category_id",
        "brand_value",
        F.col("shop.id").alias("shop_id"),
    )
    latest_first = -F.unix_micros("run_at")
    return (
        priced.filter(F.col("price") > 0)
        .groupBy("listing_id")
        .agg(
            F.min(F.struct(latest_first, "price"))["price"].alias("price"),
            F.min(F.struct(latest_first.alias("age"), *feature_columns)).alias(
                "evidence"
            ),
        )
        .select("listing_id", "price", "evidence.*")
    )


def _log_quantity(quantity: Column) -> Column:
    """Return `log1p(quantity)`, or 0 if the quantity is null or infinite."""
    return F.zeroifnull(F.when(quantity < float("inf"), F.log1p(quantity)))


def _build_features() -> Column:
    """Build a sparse vector of log size and log pack count, then hashed title words and ids."""
    quantities = (
        sizes.parse_size("name")[1],
        sizes.pack_count(sizes.extract_pack_token("name")),
    )
    ids = (
        F.concat(F.lit(f"{name}="), name)
        for name in ("category_id", "brand_value", "shop_id")
    )
    terms = F.concat(
        F.coalesce(names.words("name"), F.array()), F.array_compact(F.array(*ids))
    )
    hashes = F.transform(terms, lambda term: 2 + F.pmod(F.hash(term), _HASHED_FEATURES))
    indices = F.sort_array(F.array_distinct(hashes))
    ones = F.array_repeat(F.lit(1.0), F.size(indices))
    vector = F.struct(
        F.lit(0).alias("type"),
        F.lit(2 + _HASHED_FEATURES).alias("size"),
        F.concat(F.lit([0, 1]), indices).alias("indices"),
        F.concat(F.array(*map(_log_quantity, quantities)), ones).alias("values"),
    )
    # VectorAssembler would attach metadata for every hashed feature to each downstream plan.
    schema = StructType().add("vector", VectorUDT())
    return F.from_json(F.to_json(F.struct(vector.alias("vector"))), schema)["vector"]


def _fit_huber_regression(
    train_df: DataFrame, l2_penalty: float, huber_delta: float
) -> LinearRegressionModel:
    """Fit ridge regression with Huber loss, reweighting iteratively until the loss plateaus.

    The loss is quadratic for residuals up to `huber_delta` and linear beyond it.
    """
    regression = LinearRegression(
        regParam=l2_penalty / train_df.count(),
        standardization=False,
        tol=1e-4,
        weightCol="weight",
    )
    error = F.abs(F.col("label") - F.col("prediction"))
    clipped = F.least(error, F.lit(huber_delta))
    weight = huber_delta / F.greatest(error, F.lit(huber_delta))
    weighted = train_df.withColumn("weight", F.lit(1.0))
    loss = math.inf
    while True:
        model = fit_to_convergence(regression, weighted)
        predictions = model.transform(train_df)
        prev_loss = loss
        loss = predictions.agg(F.avg(clipped * (error - clipped / 2))).first()[0]
        if loss >= (1 - _MIN_IMPROVEMENT) * prev_loss:
            return model
        weighted = predictions.withColumn("weight", weight).drop("prediction")


def predict_prices(
    listings: DataFrame,
    held_out: Column,
    l2_penalty: float = 1.0,
    huber_delta: float = 0.5,
) -> DataFrame:
    """Return a `predicted_price` per priced category listing, using ridge regression on log price.

    Listings where `held_out` is true are excluded from training. Huber loss limits the influence
    of outliers such as bait and placeholder prices, while still fitting expensive categories.
    """
    latest = _get_latest_listings(listings).withColumns(
        {"held_out": held_out, "features": _build_features()}
    )
    dataset = checkpoint(latest.select("listing_id", "price", "held_out", "features"))
    train_df = dataset.filter(~F.col("held_out")).withColumn("label", F.log("price"))
    min_price, max_price = train_df.agg(F.min("price"), F.max("price")).first()
    if min_price == max_price:
        return dataset.drop("features").withColumn(
            "predicted_price", F.lit(min_price).cast("double")
        )
    model = _fit_huber_regression(train_df, l2_penalty, huber_delta)
    floor, ceiling = map(F.lit, _LOG_PRICE_RANGE)
    predicted = F.exp(F.greatest(floor, F.least(ceiling, "prediction"))).alias(
        "predicted_price"
    )
    return model.transform(dataset).select("listing_id", "price", "held_out", predicted)
