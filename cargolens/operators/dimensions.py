"""The warehouse's seven dimensions.

Each member takes its attributes, including nulls, from its first row (lowest `row_id`), and no
history is kept. Strings are compared exactly and null is a valid natural key. Surrogate keys are
assigned in order of first appearance, so they do not depend on storage layout or partitioning.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    current_date,
    dayofmonth,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    month,
    quarter,
    spark_partition_id,
    struct,
    weekofyear,
    when,
    xxhash64,
    year,
)
from pyspark.sql.types import DataType

from cargolens.functions.dates import date_key
from cargolens.functions.numbers import to_integer_string, truncate_to_long
from cargolens.operators import cleaning, weather
from cargolens.operators.lookups import without_keys
from cargolens.operators.ordering import first_per_key, add_row_numbers
from cargolens.schemas import (
    BIGINT,
    COORDINATES,
    DATE,
    ENRICHED_TYPES,
    INT,
    ORDER_LINE_KEY,
    TEXT,
)


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension table derived from enriched rows."""

    name: str
    key: str
    natural_key: tuple[str, ...]
    attributes: tuple[str, ...] = ()
    id_attributes: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return self.natural_key + self.attributes

    @property
    def types(self) -> dict[str, DataType]:
        """The declared type of each column of the dimension table."""
        column_types = ENRICHED_TYPES | dict.fromkeys(self.id_attributes, TEXT)
        return {self.key: BIGINT} | {name: column_types[name] for name in self.columns}

    def describe(self, rows: DataFrame) -> DataFrame:
        """Select `row_id` and the dimension columns, with ID attributes as integer strings."""
        id_columns = {
            name: to_integer_string(name)
            for name in self.attributes
            if name in self.id_attributes
        }
        return rows.select("row_id", *self.columns).withColumns(id_columns)

    def members(self, rows: DataFrame) -> DataFrame:
        """Deduplicate by natural key, keeping each member's first row and its `row_id`."""
        return first_per_key(self.describe(rows), self.natural_key)

    def build(self, rows: DataFrame) -> DataFrame:
        """Build the dimension table with consecutive surrogate keys starting at 1."""
        return self._with_keys(self.members(rows), first_key=1)

    def additions(self, dimension_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Return members not yet in `dimension_df`, with keys continuing from its maximum key."""
        new_members = without_keys(self.members(rows), dimension_df, self.natural_key)
        return self._with_keys(
            new_members,
            first_key=(dimension_df.agg(F.max(self.key)).first()[0] or 0) + 1,
        )

    def merge(
        self,
        dimension_df: DataFrame | None,
        incoming_members: DataFrame,
        is_complete: bool,
    ) -> DataFrame:
        """Upsert the output of `members` into the dimension. Rows may arrive in any order.

        A member keeps its key and `created_at`, and takes the attributes of its `first_row_id`. If
        `is_complete`, `incoming_members` covers all current rows and overrides stored attributes;
        members absent from it are retained with a null `first_row_id`.
        """
        combined = incoming_members.withColumn(self.key, lit(None).cast(BIGINT))
        if dimension_df is not None:
            first_row_id = (
                lit(None).cast(BIGINT) if is_complete else col("first_row_id")
            )
            combined = combined.unionByName(
                dimension_df.withColumn("row_id", first_row_id).drop("first_row_id")
            )
        first_record = F.min(
            struct(isnull("row_id"), "row_id", *self.attributes)
        ).alias("first")
        preserved_columns = [
            F.min(name).alias(name) for name in (self.key, "created_at")
        ]
        members = (
            combined.groupBy(*self.natural_key)
            .agg(first_record, *preserved_columns)
            .select("*", "first.*")
        )
        # Keys are consecutive, so numbering existing members first preserves their surrogate keys.
        numbered = add_row_numbers(
            members, [asc_nulls_last(self.key), "row_id"], self.key
        )
        return numbered.selectExpr(
            self.key, *self.columns, "created_at", "row_id AS first_row_id"
        )

    def _with_keys(self, members: DataFrame, first_key: int) -> DataFrame:
        return add_row_numbers(members, ["row_id"], self.key, first_key).select(
            self.key, *self.columns
        )


CUSTOMER = Dimension(
    "dim_customer",
    "customer_key",
    natural_key=("customer_id",),
    attributes=(
        "order_customer_id",
        "customer_segment",
        "customer_city",
        "customer_state",
        "customer_country",
        "customer_zipcode",
    ),
    id_attributes=("order_customer_id",),
)
PRODUCT = Dimension(
    "dim_product",
    "product_key",
    natural_key=("product_card_id",),
    attributes=(
        "product_name",
        "product_category_id",
        "category_id",
        "category_name",
        "department_id",
        "department_name",
        "product_price",
    ),
    id_attributes=("product_category_id", "category_id", "department_id"),
)
MARKET = Dimension(
    "dim_market", "market_key", ("market",), attributes=("order_region",)
)
PAYMENT = Dimension("dim_payment", "payment_key", ("payment_type",))
SHIPPING = Dimension(
    "dim_shipping",
    "shipping_key",
    natural_key=("shipping_mode", "order_city", "order_state"),
    attributes=("order_country", "latitude", "longitude"),
)
WEATHER = Dimension(
    "dim_weather",
    "weather_key",
    natural_key=("weather_join_key",),
    attributes=("temp", "humidity", "weather"),
)

# The dimensions with surrogate keys. The time dimension's key is computed from the date itself.
DIMENSIONS = (CUSTOMER, PRODUCT, MARKET, PAYMENT, SHIPPING, WEATHER)
TIME = "dim_time"
TIME_TYPES = {
    "date_key": INT,
    "order_date": DATE,
    **dict.fromkeys(("year", "month", "quarter", "week", "day"), INT),
}
KEY_COLUMNS = {
    **{dimension.name: dimension.key for dimension in DIMENSIONS},
    TIME: "date_key",
}

# 2**15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
_SKETCH_BITS = 15
_SKETCHES_PER_MERGE = 1000


def build_observed_date_rows(rows: DataFrame) -> DataFrame:
    """Build time dimension rows for the observed order and shipping dates, without filling gaps."""
    dates = array("order_date_parsed", "shipping_date_parsed")
    return _derive_calendar_columns(
        rows.select(explode(dates).alias("order_date")).dropna().distinct()
    )


def build_time_dimension(rows: DataFrame) -> DataFrame:
    """Build the time dimension, falling back to the current date so that it is never empty."""
    date_rows = build_observed_date_rows(rows)
    fallback_df = date_rows.agg(count("date_key").alias("days")).filter(
        col("days") == 0
    )
    return date_rows.unionByName(
        _derive_calendar_columns(fallback_df.select(current_date().alias("order_date")))
    )


def estimate_cardinalities(raw: DataFrame) -> DataFrame:
    """Estimate distinct order line and member counts in a single pass, without sorting."""
    entity_keys = {
        "order_lines": [truncate_to_long(name) for name in ORDER_LINE_KEY],
        "customers": [truncate_to_long("customer_id")],
        "products": [truncate_to_long("product_card_id")],
        "lanes": [col(name) for name in SHIPPING.natural_key],
        "weather_keys": [expr(cleaning.WEATHER_JOIN_KEY)],
        "coordinates": [weather.round_coordinate(name) for name in COORDINATES],
    }
    # Merge sketches in two stages so that no single task receives those of every partition.
    merge_group = floor(spark_partition_id() / _SKETCHES_PER_MERGE)
    sketches = (
        cleaning.parse_dates(raw)
        .groupBy(merge_group)
        .agg(
            *[
                _distinct_sketch(key_columns).alias(entity)
                for entity, key_columns in entity_keys.items()
            ]
        )
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in entity_keys
    ]
    return sketches.agg(*estimates).unpivot([], list(entity_keys), "entity", "estimate")


def _distinct_sketch(key_columns: list[Column]) -> Column:
    """Build a HyperLogLog sketch of distinct keys, skipping keys with a null in any column."""
    key_hash = xxhash64(*key_columns)
    for column in key_columns:
        key_hash = when(column.isNotNull(), key_hash)
    return hll_sketch_agg(key_hash, _SKETCH_BITS)


def _derive_calendar_columns(dates: DataFrame) -> DataFrame:
    order_date = col("order_date")
    return dates.select(
        date_key("order_date").alias("date_key"),
        order_date,
        year(order_date).alias("year"),
        month(order_date).alias("month"),
        quarter(order_date).alias("quarter"),
        weekofyear(order_date).alias("week"),
        dayofmonth(order_date).alias("day"),
    )
