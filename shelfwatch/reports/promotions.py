"""Reports on promotions and sales volume from shop pages."""

import calendar
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.days import leading_date, utc_day
from shelfwatch.functions.labels import sold_estimate, extract_sold_label
from shelfwatch.operators.batches import with_computed
from shelfwatch.operators.order_statistics import add_rank

_LISTING_KEYS = ("shop_id", "competitor_id")


def promo_calendar(listings: DataFrame, month: date) -> DataFrame:
    """Count listings with an active, starting or ending promotion per shop and day of `month`.

    Each listing's days are encoded as a bitmask, so overlapping promotions merge in a single
    aggregation without exploding rows by day before the shuffle.
    """
    first_day = F.lit(month.replace(day=1))
    days_in_month = calendar.monthrange(month.year, month.month)[1]
    is_open_ended = F.coalesce(F.col("end_date") == "", F.lit(True))
    periods = with_computed(
        listings.dropna(subset="competitor_id"),
        start=F.datediff(leading_date("start_date"), first_day),
        end=F.when(is_open_ended, 2**31 - 1).otherwise(
            F.datediff(leading_date("end_date"), first_day)
        ),
    ).filter(F.col("start") <= F.col("end"))

    def build_day_bitmask(start_col: str, end_col: str) -> Column:
        low = F.greatest(start_col, F.lit(0))
        high = F.least(end_col, F.lit(days_in_month - 1))
        bitmask = F.when(low <= high, F.pow(2, high + 1) - F.pow(2, low)).otherwise(0)
        return F.bit_or(bitmask.cast("long"))

    spans = {
        "listings": ("start", "end"),
        "starting": ("start", "start"),
        "ending": ("end", "end"),
    }
    return (
        periods.groupBy(*_LISTING_KEYS)
        .agg(*(build_day_bitmask(*span).alias(name) for name, span in spans.items()))
        .withColumn("day", F.explode(F.lit(list(range(days_in_month)))))
        .filter(F.getbit("listings", "day") == 1)
        .groupBy("shop_id", F.date_add(first_day, "day").alias("promo_date"))
        .agg(*(F.sum(F.getbit(name, "day")).alias(name) for name in spans))
    )


def inflated_discounts(prices: DataFrame, tolerance_pct: int = 5) -> DataFrame:
    """Compare each new promotion's advertised discount with the actual drop from the prior price."""
    sale = F.col("sale_price")
    normal = F.col("normal_price")
    previous = F.col("previous_price")
    run_prices = (
        prices.filter(F.isnotnull("competitor_id") & (sale > 0) & (normal > 0))
        .groupBy(*_LISTING_KEYS, "run_at")
        .agg(
            F.min(sale).alias("sale_price"),
            F.min_by(normal, F.struct(sale, -normal)).alias("normal_price"),
        )
    )
    previous_regular_price = F.lag(F.when(normal <= sale, sale))
    run_window = Window.partitionBy(*_LISTING_KEYS).orderBy("run_at")
    return (
        run_prices.withColumn("previous_price", previous_regular_price.over(run_window))
        .filter((normal > sale) & previous.isNotNull())
        .select(
            *_LISTING_KEYS,
            "run_at",
            previous,
            normal,
            sale,
            ((normal - sale) / normal).alias("claimed_cut"),
            ((previous - sale) / previous).alias("real_cut"),
            (normal * 100 > previous * (100 + tolerance_pct)).alias("is_inflated"),
        )
    )


def sales_velocity(listings: DataFrame) -> DataFrame:
    """Rank each shop's listings by units sold per day between their first and last sold labels."""
    with_label = with_computed(
        listings.dropna(subset="competitor_id"), label=extract_sold_label("labels")
    )
    with_units = with_computed(with_label, units=sold_estimate("label")).dropna(
        subset="units"
    )
    spans = with_units.groupBy(
        "shop_id", F.col("competitor_id").alias("listing_id")
    ).agg(
        F.min_by("units", F.struct("run_at", -F.col("units"))).alias("first_sold"),
        F.max_by("units", F.struct("run_at", "units")).alias("last_sold"),
        F.datediff(utc_day(F.max("run_at")), utc_day(F.min("run_at"))).alias(
            "span_days"
        ),
    )
    rate = F.greatest(F.col("last_sold") - F.col("first_sold"), F.lit(0)) / F.col(
        "span_days"
    )
    rates = spans.filter(F.col("span_days") > 0).withColumn("units_per_day", rate)
    ranked = add_rank(rates, ["shop_id"], "units_per_day", "shop_rank")
    return ranked.withColumn("shop_rank", F.col("shop_rank").cast("int"))


def promo_sales_lift(prices: DataFrame) -> DataFrame:
    """Compare promoted and regular daily sales per shop for listings observed in both states."""
    daily = (
        prices.dropna(subset=["competitor_id", "sold", "discount"])
        .groupBy(*_LISTING_KEYS, utc_day("run_at").alias("day"))
        .agg(F.max("sold").alias("sold"), (F.max("discount") > 0).alias("promoted"))
    )
    day_window = Window.partitionBy(*_LISTING_KEYS).orderBy("day")
    intervals = daily.withColumns(
        {
            "units": F.greatest(
                F.col("sold") - F.lag("sold").over(day_window), F.lit(0.0)
            ),
            "days": F.datediff("day", F.lag("day").over(day_window)),
        }
    ).dropna(subset="days")
    promoted = F.col("promoted")
    listing_window = Window.partitionBy(*_LISTING_KEYS)
    has_both_states = F.max(promoted).over(listing_window) & ~F.min(promoted).over(
        listing_window
    )

    def compute_sales_rate(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("units"))) / F.sum(
            F.when(condition, F.col("days"))
        )

    return (
        intervals.withColumn("seen_both_ways", has_both_states)
        .filter("seen_both_ways")
        .groupBy("shop_id")
        .agg(
            F.count_distinct("competitor_id").alias("listings"),
            compute_sales_rate(promoted).alias("promoted_rate"),
            compute_sales_rate(~promoted).alias("regular_rate"),
            F.try_divide(
                compute_sales_rate(promoted), compute_sales_rate(~promoted)
            ).alias("lift"),
        )
    )
