"""Weather enrichment: prepare coordinate lookups, parse responses and join them to shipments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc_nulls_last,
    floor,
    last,
    lit,
    struct,
    when,
)

from cargolens.functions.dates import utc_date
from cargolens.functions.json_values import (
    json_number,
    json_string,
    with_json_members,
    with_json_object,
)
from cargolens.functions.numbers import nullify_non_finite, round_half_even
from cargolens.functions.sql_text import with_columns
from cargolens.operators.lookups import Lookup, join_lookups, materialize_unless_small
from cargolens.operators.ordering import first_per_key, add_row_numbers
from cargolens.schemas import COORDINATES, WEATHER_COLUMNS, WEATHER_CACHE

COORDINATE_DIGITS = 6
LOOKUP_BATCH_SIZE = 50
HTTP_OK = 200


def round_coordinate(col_name: str) -> Column:
    return round_half_even(col_name, COORDINATE_DIGITS)


def round_coordinates(df: DataFrame) -> DataFrame:
    """Round latitude and longitude to the precision used for weather lookups."""
    return df.withColumns({name: round_coordinate(name) for name in COORDINATES})


def get_distinct_coordinates(cleaned_df: DataFrame) -> DataFrame:
    """Return each distinct rounded coordinate pair with its shipment count and first `row_id`."""
    return (
        round_coordinates(cleaned_df)
        .dropna(subset=list(COORDINATES))
        .groupBy(*COORDINATES)
        .agg(count("*").alias("shipments"), F.min("row_id").alias("first_row_id"))
    )


def assign_lookup_batches(
    coordinates_df: DataFrame, size: int = LOOKUP_BATCH_SIZE
) -> DataFrame:
    """Assign batch numbers to `get_distinct_coordinates` output, in order of first appearance."""
    numbered_df = add_row_numbers(coordinates_df, ["first_row_id"], "batch", start=0)
    return numbered_df.withColumn("batch", floor(col("batch") / size) + 1)


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Replace `status` and `body` with the parsed `ok`, `temp`, `humidity` and `weather` columns.

    A response is ok if it has status 200 and its body is a single JSON object. A missing or
    wrongly typed field becomes null without affecting the others. If a response is not ok, all
    its readings are null.
    """
    df = with_json_object(
        responses_df, f"if(status = {HTTP_OK}, body, NULL)", "document"
    )
    df = with_json_members(df, "document", _main="main", _conditions="weather")
    df = with_json_members(df, "_main", _temp="temp", _humidity="humidity")
    df = with_json_members(df, "_conditions", 0, _condition="main")
    return with_columns(
        df,
        ok="document IS NOT NULL",
        temp=json_number("_temp"),
        humidity=json_number("_humidity"),
        weather=json_string("_condition"),
    ).drop(
        "status",
        "body",
        "document",
        "_main",
        "_conditions",
        "_temp",
        "_humidity",
        "_condition",
    )


def resolve_lookup_attempts(
    coordinates_df: DataFrame, attempts_df: DataFrame, max_attempts: int
) -> DataFrame:
    """Aggregate numbered lookup attempts into one result per requested coordinate pair.

    `answered` indicates whether the service responded at all. Readings come from the first
    successful attempt, and are null if none succeeded.
    """
    reading = struct("attempt", "response_id", *WEATHER_COLUMNS)
    results_df = (
        parse_responses(attempts_df)
        .groupBy(*COORDINATES)
        .agg(
            F.min(when(col("ok"), reading)).alias("success"),
            count("*").alias("responses"),
        )
    )
    return coordinates_df.join(results_df, list(COORDINATES), "left").select(
        *COORDINATES,
        coalesce("success.attempt", lit(max_attempts)).alias("attempts"),
        col("responses").isNotNull().alias("answered"),
        col("success").isNotNull().alias("succeeded"),
        *[
            col("success")[name].alias(name)
            for name in ("response_id", *WEATHER_COLUMNS)
        ],
    )


def add_weather(
    cleaned_df: DataFrame, weather_df: DataFrame, hot_keys_df: DataFrame | None = None
) -> DataFrame:
    """Build the enriched layer by joining weather readings on rounded coordinates.

    Passing the hot coordinates as `hot_keys_df` saves a large join an extra scan of `cleaned_df`
    to detect skew.
    """
    readings_df = weather_df.select(*COORDINATES, *WEATHER_COLUMNS)
    return join_lookups(
        round_coordinates(cleaned_df), Lookup(readings_df, COORDINATES, hot_keys_df)
    )


def add_null_weather(cleaned_df: DataFrame) -> DataFrame:
    """Build enriched rows with null weather columns, for jobs that do not need readings."""
    null_cols = {
        name: lit(None).cast(WEATHER_CACHE[name].dataType) for name in WEATHER_COLUMNS
    }
    return round_coordinates(cleaned_df).withColumns(null_cols)


def count_shipments_by_location(cleaned_df: DataFrame) -> DataFrame:
    """Count shipments per market and rounded coordinate pair."""
    by_location = round_coordinates(cleaned_df).groupBy("market", *COORDINATES)
    return by_location.agg(
        count("*").alias("shipments"), F.min("row_id").alias("row_id")
    )


def compute_weather_coverage(
    locations_df: DataFrame, weather_df: DataFrame
) -> DataFrame:
    """Summarize `count_shipments_by_location` output by market and weather lookup outcome."""
    has_coordinates = col("latitude").isNotNull() & col("longitude").isNotNull()
    is_incomplete = (
        col("temp").isNull() | col("humidity").isNull() | col("weather").isNull()
    )
    outcome = (
        when(~has_coordinates, "no_coordinate")
        .when(~col("answered"), "no_response")
        .when(~col("succeeded"), "failed")
        .when(is_incomplete, "partial")
        .otherwise("complete")
    )
    market_total = F.sum("shipments").over(Window.partitionBy("market"))
    return (
        join_lookups(
            locations_df, Lookup(materialize_unless_small(weather_df), COORDINATES)
        )
        .groupBy("market", outcome.alias("outcome"))
        .agg(
            F.sum("shipments").alias("shipments"),
            count_if(has_coordinates).alias("coordinates"),
        )
        .withColumn("share", col("shipments") / market_total)
    )


def get_valid_readings(responses_df: DataFrame) -> DataFrame:
    """Return the parsed responses that are ok and have both coordinates."""
    with_coordinates_df = nullify_non_finite(responses_df).dropna(
        subset=list(COORDINATES)
    )
    return parse_responses(with_coordinates_df).filter("ok").drop("ok")


def latest_reading_order() -> list[Column]:
    """Return the sort order that puts a location's latest reading first."""
    return [desc_nulls_last("requested_at"), desc_nulls_last("response_id")]


def join_weather_as_of_ship_date(
    cleaned_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """Join each shipment to its location's latest valid reading as of the shipping date (UTC).

    Both sides of the as-of join are first deduplicated by location and day, so even a hot
    location's window partition is bounded by the number of days. `cleaned_df` is read twice.
    """
    join_keys = [*COORDINATES, "day"]
    shipments_df = round_coordinates(cleaned_df).select(
        "row_id", *COORDINATES, col("shipping_date_parsed").alias("day")
    )
    readings_df = get_valid_readings(responses_df).withColumn(
        "day", utc_date("requested_at")
    )
    daily_readings_df = first_per_key(
        readings_df, join_keys, latest_reading_order()
    ).select(
        *join_keys, struct("response_id", *WEATHER_COLUMNS, "day").alias("reading")
    )
    shipping_days_df = shipments_df.select(*join_keys).dropna().distinct()

    as_of_window = Window.partitionBy(*COORDINATES).orderBy("day")
    forward_filled_df = (
        daily_readings_df.unionByName(shipping_days_df, allowMissingColumns=True)
        .withColumn("latest", last("reading", ignorenulls=True).over(as_of_window))
        .filter(col("reading").isNull() & col("latest").isNotNull())
        .select(*join_keys, "latest")
    )
    return join_lookups(
        shipments_df, Lookup(materialize_unless_small(forward_filled_df), join_keys)
    ).select(
        "row_id",
        col("day").alias("shipping_date_parsed"),
        *[
            col("latest")[name].alias(name)
            for name in ("response_id", *WEATHER_COLUMNS)
        ],
        datediff("day", "latest.day").alias("age_days"),
    )
