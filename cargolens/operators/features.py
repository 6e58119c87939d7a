"""Build delay model features from the warehouse, cleaned rows or what-if requests.

Calendar features named `order_...` describe the shipping date, which is the fact table's date.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from cargolens.errors import MissingDataError
from cargolens.functions.dates import from_date_key
from cargolens.functions.numbers import (
    finite_or_null,
    to_indicator,
    is_true,
    finite_or_zero,
)
from cargolens.functions.sql_text import with_columns, sql_literal
from cargolens.operators.delays import COLD_MAX_TEMP, HOT_MIN_TEMP, market_delay_rate
from cargolens.operators.lookups import Lookup, join_lookups, materialize_unless_small
from cargolens.operators.star import FactSource

TARGET = "is_delayed"

# The model's inputs in order: ten base features, then two derived ratios.
BASE_FEATURES = (
    "mode_standard",
    "profit_per_order",
    "profit_per_quantity",
    "order_item_profit_ratio",
    "order_day",
    "effective_discount",
    "mode_second",
    "order_item_discount_rate",
    "order_month",
    "sales",
)
MODEL_FEATURES = (*BASE_FEATURES, "profit_over_quantity", "discount_ratio")
MODE_FEATURES = {"mode_standard": "Standard Class", "mode_second": "Second Class"}

# The columns of the wide training dataset.
NUMERIC_FEATURES = (
    "order_item_quantity",
    "order_item_discount_rate",
    "order_item_profit_ratio",
    "sales",
    "profit_per_order",
    "order_item_product_price",
    "sales_per_quantity",
    "profit_per_quantity",
    "order_year",
    "order_month",
    "order_day",
    "is_peak_month",
    "product_price",
    "market_delayed_rate",
    "temp",
    "humidity",
    "is_weekend",
    "total_value",
    "effective_discount",
    "price_ratio_vs_total",
    "is_hot",
    "is_cold",
)
CATEGORY_FEATURES = (
    "customer_segment",
    "department_name",
    "shipping_mode",
    "market",
    "order_region",
)

# The columns that `build_modelling_extract` reads from the star schema.
EXTRACT_ATTRIBUTES = (*CATEGORY_FEATURES, "product_price", "temp", "humidity")
EXTRACT_MEASURES = (
    "order_item_quantity",
    "order_item_discount_rate",
    "order_item_profit_ratio",
    "sales",
    "profit_per_order",
    "order_item_product_price",
)

# Smoothing term added to the denominators of the model's ratios.
EPSILON = 0.00001
PEAK_MONTHS = (11, 12)

# Valid values for what-if requests. Ranges are inclusive, and checked in this order.
REQUEST_RANGES = {
    "sales": (1, 1e9),
    "profit_per_order": (float("-inf"), float("inf")),
    "order_item_quantity": (1, 1000),
    "order_item_product_price": (1, float("inf")),
    "discount_percent": (0, 100),
}
SHIPPING_MODES = ("Standard Class", "Second Class", "First Class", "Same Day")

_EFFECTIVE_DISCOUNT = "order_item_discount_rate * order_item_quantity"


def encode_delay_target(status: str) -> Column:
    """Encode the status as 1 if delayed, 0 if on time or early, and null otherwise."""
    return expr(f"CASE WHEN {status} = 1 THEN 1 WHEN {status} IN (-1, 0) THEN 0 END")


def build_modelling_extract(fact_source: FactSource) -> DataFrame:
    """Return all facts with dimension attributes, unit ratios, date parts and market delay rate."""
    delay_rates = materialize_unless_small(
        market_delay_rate(fact_source.facts("market").filter("market IS NOT NULL"))
    )
    facts = fact_source.facts(*EXTRACT_ATTRIBUTES)
    facts_with_rates = join_lookups(
        facts, Lookup(delay_rates.select("market", "market_delayed_rate"), ["market"])
    )
    return with_columns(
        facts_with_rates,
        order_date=from_date_key("date_key"),
        sales_per_quantity=_per_unit("sales"),
        profit_per_quantity=_per_unit("profit_per_order"),
    ).selectExpr(
        "row_id",
        f"delivery_status_binary AS {TARGET}",
        *EXTRACT_MEASURES,
        "sales_per_quantity",
        "profit_per_quantity",
        "year(order_date) AS order_year",
        "month(order_date) AS order_month",
        "day(order_date) AS order_day",
        "order_date",
        f"if(month(order_date) IN {PEAK_MONTHS}, 1, 0) AS is_peak_month",
        "customer_segment",
        "product_price",
        "department_name",
        "shipping_mode",
        "market",
        "order_region",
        "market_delayed_rate",
        "temp",
        "humidity",
    )


def build_modelling_features(extract: DataFrame) -> DataFrame:
    """Add derived features to the labelled rows from `build_modelling_extract`.

    Missing numeric values are imputed with 0 before the temperature flags are computed, so unknown
    weather counts as cold.
    """
    total_value = "order_item_product_price * order_item_quantity"
    features = with_columns(
        filter_labelled(extract.withColumn(TARGET, encode_delay_target(TARGET))),
        is_weekend=to_indicator("weekday(order_date) >= 5"),
        total_value=total_value,
        effective_discount=_EFFECTIVE_DISCOUNT,
        price_ratio_vs_total=f"try_divide(order_item_product_price, {total_value})",
    )
    imputed_columns = {
        name: finite_or_zero(name)
        for name, data_type in features.dtypes
        if data_type == "double"
    }
    return with_columns(
        features.withColumns(imputed_columns).drop("order_date"),
        is_hot=to_indicator(f"temp >= {HOT_MIN_TEMP}"),
        is_cold=to_indicator(f"temp <= {COLD_MAX_TEMP}"),
    )


def add_shipment_features(cleaned: DataFrame) -> DataFrame:
    """Add the model's inputs to cleaned rows, and the target where the outcome is valid."""
    base_features = with_columns(
        cleaned.withColumn(TARGET, encode_delay_target("delivery_status_binary")),
        profit_per_quantity=_per_unit("profit_per_order"),
        effective_discount=_EFFECTIVE_DISCOUNT,
        order_day="day(shipping_date_parsed)",
        order_month="month(shipping_date_parsed)",
    )
    return prepare_model_inputs(encode_shipping_modes(base_features))


def filter_labelled(rows: DataFrame) -> DataFrame:
    """Return the rows with a non-null target."""
    return rows.filter(f"{TARGET} IS NOT NULL")


def feature_matrix(rows: DataFrame) -> DataFrame:
    """Select `row_id`, the target and the ordered model inputs from the labelled rows."""
    return filter_labelled(rows).select("row_id", TARGET, *MODEL_FEATURES)


def add_request_features(requests: DataFrame) -> DataFrame:
    """Add `valid`, `problem` (the first invalid column) and the model's inputs to what-if requests.

    Invalid requests get null inputs. A missing shipping date defaults to 1 January.
    """
    checks = {
        name: finite_or_null(name).between(*bounds)
        for name, bounds in REQUEST_RANGES.items()
    }
    checks["shipping_mode"] = col("shipping_mode").isin(*SHIPPING_MODES)
    first_invalid_column = coalesce(
        *[when(~is_true(condition), name) for name, condition in checks.items()]
    )

    base_features = with_columns(
        with_columns(
            requests,
            problem=first_invalid_column,
            order_item_discount_rate="discount_percent / 100",
        ),
        valid="problem IS NULL",
        order_item_profit_ratio=_smoothed_ratio("profit_per_order", "sales"),
        profit_per_quantity=_smoothed_ratio("profit_per_order", "order_item_quantity"),
        effective_discount=_EFFECTIVE_DISCOUNT,
        order_day="coalesce(day(ship_date), 1)",
        order_month="coalesce(month(ship_date), 1)",
    )
    null_if_invalid = {name: f"if(valid, {name}, NULL)" for name in MODEL_FEATURES}
    return with_columns(
        prepare_model_inputs(encode_shipping_modes(base_features)), **null_if_invalid
    )


def encode_shipping_modes(rows: DataFrame) -> DataFrame:
    """Add the shipping mode indicators. Training and scoring share this encoding."""
    return rows.withColumns(
        {
            name: to_indicator(f"shipping_mode = {sql_literal(mode)}")
            for name, mode in MODE_FEATURES.items()
        }
    )


def prepare_model_inputs(rows: DataFrame) -> DataFrame:
    """Derive the twelve model inputs from the ten base features, as doubles with 0 if missing."""
    if missing_features := sorted(set(BASE_FEATURES) - set(rows.columns)):
        raise MissingDataError(f"missing model features: {', '.join(missing_features)}")
    return with_columns(
        rows.withColumns({name: finite_or_zero(name) for name in BASE_FEATURES}),
        profit_over_quantity=_smoothed_ratio("profit_per_order", "profit_per_quantity"),
        discount_ratio=_smoothed_ratio(
            "effective_discount", "order_item_discount_rate"
        ),
    )


def _per_unit(amount: str) -> Column:
    return finite_or_null(f"try_divide({amount}, order_item_quantity)")


def _smoothed_ratio(numerator: str, denominator: str) -> Column:
    return finite_or_zero(
        f"try_divide({numerator}, {denominator} + {sql_literal(EPSILON)})"
    )
