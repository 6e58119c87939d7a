"""Analyze shipment delays by market, weather, lane, product, customer and quarter.

Unlike the dashboard, these analyses exclude shipments with an unknown outcome from delay rates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    percentile,
    quarter,
    struct,
    try_divide,
    when,
    year,
)

from cargolens.functions.numbers import money_sum
from cargolens.operators.ordering import top_n_per_key
from cargolens.operators.star import FactSource

# Inclusive thresholds, in Celsius, for the hot and cold temperature bands.
HOT_MIN_TEMP = 30
COLD_MAX_TEMP = 10


def market_delay_rate(df: DataFrame) -> DataFrame:
    """Compute the delay rate per market. Rows with a null market form their own group."""
    rate = _delay_rate().alias("market_delayed_rate")
    return df.groupBy("market").agg(
        _known_outcome_count().alias("known"), _delayed_count().alias("delayed"), rate
    )


def weather_delays(star: FactSource) -> DataFrame:
    """Compute delay rate and average delivery time per weather condition and temperature band."""
    temp = col("temp")
    temp_band = (
        when(temp.isNull(), "unknown")
        .when(temp >= HOT_MIN_TEMP, "hot")
        .when(temp <= COLD_MAX_TEMP, "cold")
        .otherwise("mild")
    )
    return (
        star.facts("weather", "temp")
        .groupBy("weather", temp_band.alias("temp_band"))
        .agg(
            count("*").alias("shipments"),
            *_outcome_aggregates(),
            avg("delivery_time").alias("avg_delivery_time"),
        )
    )


def worst_lanes(cleaned_df: DataFrame, min_known: int = 10, top: int = 10) -> DataFrame:
    """Return each shipping mode's top lanes by delay rate, with at least `min_known` outcomes."""
    lane_key = ["shipping_mode", "order_city", "order_state"]
    lanes_df = (
        cleaned_df.dropna(subset=lane_key)
        .groupBy(*lane_key)
        .agg(*_outcome_aggregates())
    )
    sort_order = [desc("delay_rate"), desc("known"), "order_state", "order_city"]
    eligible_df = lanes_df.filter(col("known") >= min_known)
    ranked_df = top_n_per_key(
        eligible_df, ["shipping_mode"], sort_order, top, "lane_rank"
    )
    return ranked_df.select("shipping_mode", "lane_rank", *lanes_df.columns[1:])


def top_products(cleaned_df: DataFrame, top: int = 5) -> DataFrame:
    """Return each department's best-selling products, breaking ties by lowest `row_id`.

    Name and department come from the product's first row, as in the product dimension.
    """
    products_df = (
        cleaned_df.filter(col("product_card_id").isNotNull())
        .groupBy("product_card_id")
        .agg(
            F.min(struct("row_id", "department_name", "product_name")).alias("first"),
            count("*").alias("shipments"),
            _delayed_count().alias("delayed"),
            money_sum("sales").alias("total_sales"),
            money_sum("profit_per_order").alias("total_profit"),
        )
        .select("*", "first.*")
        .filter(col("department_name").isNotNull())
    )
    sort_order = [desc("total_sales"), "row_id"]
    return top_n_per_key(
        products_df, ["department_name"], sort_order, top, "sales_rank"
    ).select(
        "department_name",
        "sales_rank",
        "product_card_id",
        "product_name",
        "shipments",
        "delayed",
        "total_sales",
        "total_profit",
    )


def customer_profiles(cleaned_df: DataFrame) -> DataFrame:
    """Aggregate order, sales and delivery metrics per customer, excluding null customer ids."""
    return (
        cleaned_df.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            count("*").alias("shipments"),
            count_distinct("order_id").alias("orders"),
            F.sum("sales").alias("total_sales"),
            F.min("shipping_date_parsed").alias("first_shipped"),
            F.max("shipping_date_parsed").alias("last_shipped"),
            _delay_rate().alias("delay_rate"),
            _delivery_time_percentiles(0.5)[0].alias("median_delivery_time"),
        )
    )


def delivery_times(cleaned_df: DataFrame) -> DataFrame:
    """Summarize delivery time in days per shipping mode and quarter, including tail percentiles."""
    shipping_date = col("shipping_date_parsed")
    percentiles = _delivery_time_percentiles(0.5, 0.9, 0.99)
    return (
        cleaned_df.filter(col("shipping_mode").isNotNull())
        .withColumns({"year": year(shipping_date), "quarter": quarter(shipping_date)})
        .groupBy("shipping_mode", "year", "quarter")
        .agg(
            count("*").alias("shipments"),
            _delayed_count().alias("delayed"),
            avg("delivery_time").alias("avg_days"),
            percentiles[0].alias("p50_days"),
            percentiles[1].alias("p90_days"),
            percentiles[2].alias("p99_days"),
            F.max("delivery_time").alias("max_days"),
        )
    )


def _delivery_time_percentiles(*probabilities: float) -> Column:
    """Return exact percentiles of the delivery time.

    `percentile` keeps one counter per distinct value and partially aggregates before the shuffle.
    Delivery times are whole days, so that state is bounded by the date range, not the group size.
    """
    return percentile("delivery_time", list(probabilities))


def _known_outcome_count() -> Column:
    return count("delivery_status_binary")


def _delayed_count() -> Column:
    return count_if(col("delivery_status_binary") == 1)


def _delay_rate() -> Column:
    return try_divide(_delayed_count(), _known_outcome_count())


def _outcome_aggregates() -> list[Column]:
    return [
        _known_outcome_count().alias("known"),
        _delayed_count().alias("delayed"),
        _delay_rate().alias("delay_rate"),
    ]
