"""Entry points that run the models on a folder of input tables.

Supervised models score every row but train on only about 80%. The remaining rows are flagged
`held_out`, so each model can be evaluated directly from its output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.models.listing_category import predict_categories
from shelfwatch.models.listing_match import predict_match_probabilities
from shelfwatch.models.listing_price import predict_prices
from shelfwatch.models.shop_segments import segment_shops
from shelfwatch.models.undercut_forecast import forecast_undercuts
from shelfwatch.operators.categories import decode_category_pages
from shelfwatch.operators.pricing import is_clear_undercut
from shelfwatch.plans.price_check.flows import compute_daily_savings
from shelfwatch.sources.responses import category_page_format
from shelfwatch.sources.tables import Inputs


def _is_held_out(id_column: str) -> Column:
    return F.right(F.col(id_column).cast("string"), F.lit(1)).isin("0", "5")


def learned_listing_match(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that a listing matches our product, training on manual labels."""
    inputs = Inputs(spark, folder)
    return predict_match_probabilities(
        inputs.history, inputs.catalog, _is_held_out("product_id")
    )


def listing_category_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each listing's category from its title, since suggested results have no category."""
    return predict_categories(Inputs(spark, folder).history, _is_held_out("listing_id"))


def listing_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each category listing's market price, to help price products we do not sell yet."""
    pages = Inputs(spark, folder).parsed(
        category_page_format(["name", "price_int", "shop"])
    )
    return predict_prices(decode_category_pages(pages), _is_held_out("listing_id"))


def undercut_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each product's probability of being undercut on the latest day from prior days."""
    inputs = Inputs(spark, folder)
    daily_savings = compute_daily_savings(inputs.history, inputs.costs, inputs.catalog)
    candidates = daily_savings.withColumn("undercuts", is_clear_undercut())
    return forecast_undercuts(inputs.history, candidates, inputs.history_days())


def shop_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Group shops into four segments by assortment, price and promotions to pick which to track."""
    return segment_shops(Inputs(spark, folder).history)
