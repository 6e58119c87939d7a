"""Build the cleaned layer from raw order lines and report on rejected rows.

An order line is keyed by the integer parts of its order, customer and product ids.
Deduplication keeps only the first row (lowest `row_id`), so a line whose first row fails
validation is dropped even if a later duplicate is valid.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    min_by,
    percentile_approx,
    size,
    struct,
    when,
)

from cargolens.functions.dates import parse_date_prefix
from cargolens.functions.numbers import (
    to_integer_string,
    nullify_non_finite,
    truncate_to_long,
)
from cargolens.functions.sql_text import with_columns, sql_literal, sql_in
from cargolens.operators.lookups import (
    Lookup,
    join_lookups,
    find_hot_keys,
    flag_bloom_candidates,
)
from cargolens.operators.ordering import first_per_key, deduplicate_wide_rows
from cargolens.operators.quantiles import compute_exact_quantiles
from cargolens.schemas import ORDER_LINE_KEY
from cargolens.session import cached
from cargolens.sources.scratch import materialize

REQUIRED_COLUMNS = ("order_date", "shipping_date", "sales", "order_item_product_price")

# The payment types that the business accepts.
PAYMENT_TYPES = ("CASH", "DEBIT", "PAYMENT", "TRANSFER")

PROFIT_REASONS = ("missing_profit", "profit_outlier", "bad_margin")
DATE_REASONS = ("unparsed_date", "shipped_before_order")
RULE_REASONS = ("missing_required", *PROFIT_REASONS, *DATE_REASONS)

# SQL for the cleaned layer's derived columns, evaluated on raw rows with parsed dates. Payment
# types are not trimmed, and the status keeps any integer label: 1 delayed, 0 on time, -1 early.
DATES_VALID = "coalesce(shipping_date_parsed >= order_date_parsed, false)"
DELIVERY_TIME = (
    f"if({DATES_VALID}, datediff(shipping_date_parsed, order_date_parsed), NULL)"
)
DELIVERY_STATUS = "if(label = rint(label), try_cast(label AS INT), NULL)"
WEATHER_JOIN_KEY = "concat(string(shipping_date_parsed), '_', order_state)"
ACCEPTED_PAYMENT_TYPE = (
    f"if({sql_in('upper(payment_type)', PAYMENT_TYPES)}, upper(payment_type), NULL)"
)

_MISSING_REQUIRED = " OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS)


@dataclass(frozen=True)
class ProfitBounds:
    """Profit quartiles and their inclusive outlier bounds. All are None if there is no data.

    The widths are the interquartile range (IQR) multipliers applied below the first quartile and
    above the third. They differ because large losses are genuine far more often than large gains.
    """

    q1: float | None
    q3: float | None
    lower_width: float = 100
    upper_width: float = 10

    @property
    def lower_bound(self) -> float | None:
        return (
            None
            if self.q1 is None
            else self.q1 - self.lower_width * (self.q3 - self.q1)
        )

    @property
    def upper_bound(self) -> float | None:
        return (
            None
            if self.q1 is None
            else self.q3 + self.upper_width * (self.q3 - self.q1)
        )


def normalize_ids(df: DataFrame) -> DataFrame:
    """Convert the three order line ids to integer strings, and non-finite numbers to null."""
    id_exprs = {name: to_integer_string(name) for name in ORDER_LINE_KEY}
    return nullify_non_finite(df.withColumns(id_exprs))


def deduplicate_order_lines(raw_df: DataFrame) -> DataFrame:
    """Return the first row of each order line, with the line's row count as `copies`.

    This is a plain aggregation, so it also supports streaming input.
    """
    non_key_columns = [name for name in raw_df.columns if name not in ORDER_LINE_KEY]
    lines_df = (
        normalize_ids(raw_df)
        .groupBy(*ORDER_LINE_KEY)
        .agg(
            min_by(struct(*non_key_columns), "row_id").alias("first"),
            count("*").alias("copies"),
        )
    )
    return lines_df.select(*ORDER_LINE_KEY, "first.*", "copies").select(
        *raw_df.columns, "copies"
    )


def get_first_records(raw_df: DataFrame) -> DataFrame:
    """Return the first row of each order line in a stored table, unmodified.

    Duplicates are detected from the ids alone, so few non-duplicate rows are shuffled in full. The
    extra pass is worthwhile when most columns are kept.
    """
    key_exprs = {f"_{name}": truncate_to_long(name) for name in ORDER_LINE_KEY}
    return deduplicate_wide_rows(raw_df.withColumns(key_exprs), list(key_exprs)).drop(
        *key_exprs
    )


def parse_dates(df: DataFrame) -> DataFrame:
    """Add parsed order and shipping date columns."""
    return with_columns(
        df,
        order_date_parsed=parse_date_prefix("order_date"),
        shipping_date_parsed=parse_date_prefix("shipping_date"),
    )


def get_profit_population(raw_df: DataFrame) -> DataFrame:
    """Return profit and sales for the order lines used to compute the profit bounds.

    Uses the first row of each order line, provided it has a profit and all required columns.
    """
    projected_df = raw_df.select(
        "row_id", *ORDER_LINE_KEY, *REQUIRED_COLUMNS, "profit_per_order"
    )
    eligible_profit = f"if({_MISSING_REQUIRED}, NULL, profit_per_order)"
    lines_df = with_columns(
        _cast_ids_to_long(projected_df), profit_per_order=eligible_profit
    )
    first_records_df = first_per_key(lines_df, ORDER_LINE_KEY)
    return first_records_df.filter("profit_per_order IS NOT NULL").select(
        "profit_per_order", "sales"
    )


def compute_exact_bounds(population_df: DataFrame) -> ProfitBounds:
    """Compute bounds from exact quartiles of a stored or cached `get_profit_population` result."""
    quartiles = compute_exact_quantiles(
        population_df, ["profit_per_order"], [0.25, 0.75]
    )
    return ProfitBounds(*quartiles["profit_per_order"])


def compute_approx_bounds(
    population_df: DataFrame, rank_error: float = 0.0002
) -> ProfitBounds:
    """Compute bounds in one pass from quartiles with a relative rank error up to `rank_error`."""
    approx_quartiles = percentile_approx(
        "profit_per_order", [0.25, 0.75], round(1 / rank_error)
    )
    return ProfitBounds(
        *(population_df.agg(approx_quartiles).first()[0] or (None, None))
    )


def compute_profit_bounds(raw_df: DataFrame) -> ProfitBounds:
    """Compute exact profit bounds for a raw table, shuffling only the ids and the profit."""
    with cached(get_profit_population(raw_df).select("profit_per_order")) as profits_df:
        return compute_exact_bounds(profits_df)


def compute_bounds_from_first_records(first_records_df: DataFrame) -> ProfitBounds:
    """Compute exact profit bounds from `get_first_records` output without deduplicating again."""
    complete_df = nullify_non_finite(first_records_df).filter(
        f"NOT ({_MISSING_REQUIRED})"
    )
    with cached(complete_df.select("profit_per_order")) as profits_df:
        return compute_exact_bounds(profits_df)


def build_profit_bounds_report(
    population_df: DataFrame, fences: ProfitBounds
) -> DataFrame:
    """Return one row with the bounds and the number of order lines each profit rule rejects."""
    profit = col("profit_per_order")
    lower = _double_literal(fences.lower_bound)
    upper = _double_literal(fences.upper_bound)
    within_bounds = profit.between(lower, upper)
    return population_df.agg(
        count("*").alias("value_count"),
        _double_literal(fences.q1).alias("q1"),
        _double_literal(fences.q3).alias("q3"),
        lower.alias("lower_bound"),
        upper.alias("upper_bound"),
        count_if(profit < lower).alias("below"),
        count_if(profit > upper).alias("above"),
        count_if(within_bounds & (profit >= col("sales"))).alias("bad_margin"),
        count_if(within_bounds & (profit < col("sales"))).alias("kept"),
    )


def validate_rows(raw_df: DataFrame, fences: ProfitBounds) -> DataFrame:
    """Return all raw rows with bigint ids, parsed dates and the first failed rule as `reason`."""
    lower = sql_literal(fences.lower_bound)
    upper = sql_literal(fences.upper_bound)
    reason = f"""
        CASE
            WHEN {_MISSING_REQUIRED} THEN 'missing_required'
            WHEN profit_per_order IS NULL THEN 'missing_profit'
            WHEN profit_per_order < {lower} OR profit_per_order > {upper} THEN 'profit_outlier'
            WHEN profit_per_order >= sales THEN 'bad_margin'
            WHEN order_date_parsed IS NULL OR shipping_date_parsed IS NULL THEN 'unparsed_date'
            WHEN NOT {DATES_VALID} THEN 'shipped_before_order'
        END
    """
    return with_columns(parse_dates(_cast_ids_to_long(raw_df)), reason=reason)


def validate_order_lines(raw_df: DataFrame, fences: ProfitBounds) -> DataFrame:
    """Apply `validate_rows` and keep only the first row of each order line."""
    return first_per_key(validate_rows(raw_df, fences), ORDER_LINE_KEY)


def conform_to_cleaned_schema(validated_df: DataFrame) -> DataFrame:
    """Convert validated rows to the cleaned layer's schema, keeping `reason`."""
    return with_columns(
        validated_df.drop("order_date", "shipping_date"),
        **{name: f"string({name})" for name in ORDER_LINE_KEY},
        payment_type=ACCEPTED_PAYMENT_TYPE,
        delivery_status_binary=DELIVERY_STATUS,
        delivery_time=DELIVERY_TIME,
        weather_join_key=WEATHER_JOIN_KEY,
    )


def survivors(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed all validation rules."""
    return validated_df.filter("reason IS NULL").drop("reason")


def clean_shipments(raw_df: DataFrame, fences: ProfitBounds | None = None) -> DataFrame:
    """Build the cleaned layer, one valid row per order line. Default bounds come from `raw_df`."""
    return survivors(
        conform_to_cleaned_schema(
            validate_order_lines(raw_df, fences or compute_profit_bounds(raw_df))
        )
    )


def get_rejected_shipments(raw_df: DataFrame, fences: ProfitBounds) -> DataFrame:
    """Return the raw rows rejected by cleaning, unmodified, each with the first rule it failed.

    For duplicates, `first_row_id` identifies the row selected by deduplication. Duplicate order
    lines are detected from the ids alone, and valid rows of other lines are filtered out before
    full rows are shuffled.
    """
    key_exprs = {f"_{name}": truncate_to_long(name) for name in ORDER_LINE_KEY}
    keyed_df = raw_df.withColumns(key_exprs)
    keys = list(key_exprs)
    lines_df = keyed_df.groupBy(*keys).agg(
        F.min("row_id").alias("first_row_id"), count("*").alias("copies")
    )
    duplicate_keys_df = materialize(lines_df.filter("copies > 1"))
    first_row_lookup = Lookup(
        duplicate_keys_df.drop("copies"),
        keys,
        find_hot_keys(duplicate_keys_df, keys, "copies"),
    )

    validated_df = validate_rows(
        keyed_df.withColumn("_received", struct(*raw_df.columns)), fences
    )
    raw_with_reason_df = validated_df.select("_received.*", *keys, "reason")
    flagged_df = flag_bloom_candidates(
        raw_with_reason_df, duplicate_keys_df, keys, "_repeated"
    )
    is_duplicate = col("row_id") != col("first_row_id")
    return (
        join_lookups(
            flagged_df.filter("_repeated OR reason IS NOT NULL"), first_row_lookup
        )
        .select(
            *raw_df.columns,
            when(is_duplicate, "duplicate").otherwise(col("reason")).alias("reason"),
            when(is_duplicate, col("first_row_id")).alias("first_row_id"),
        )
        .filter(col("reason").isNotNull())
    )


def build_cleaning_audit(raw_df: DataFrame, fences: ProfitBounds) -> DataFrame:
    """Return one row of input and rejection counts covering each cleaning stage."""
    audit_fields = struct(
        "reason", "order_date_parsed", "shipping_date_parsed", "payment_type"
    )
    lines_df = (
        validate_rows(raw_df, fences)
        .groupBy(*ORDER_LINE_KEY)
        .agg(min_by(audit_fields, "row_id").alias("first"), count("*").alias("copies"))
        .select("first.*", "copies")
    )
    reason = col("reason")
    reached_date_stage = reason.isNull() | reason.isin(*DATE_REASONS)
    rows_in = coalesce(F.sum("copies"), lit(0))

    def restrict_to_date_stage(value: Column) -> Column:
        return when(reached_date_stage, value)

    accepted_types = collect_set(restrict_to_date_stage(expr(ACCEPTED_PAYMENT_TYPE)))
    return lines_df.agg(
        rows_in.alias("rows_in"),
        (rows_in - count("*")).alias("duplicates"),
        count_if(reason == "missing_required").alias("missing_required"),
        count_if(reason.isin(*PROFIT_REASONS)).alias("profit_drops"),
        count(restrict_to_date_stage(col("order_date_parsed"))).alias(
            "order_dates_parsed"
        ),
        count(restrict_to_date_stage(col("shipping_date_parsed"))).alias(
            "shipping_dates_parsed"
        ),
        count_if(reason == "shipped_before_order").alias("negative_durations"),
        count_if(reason.isin(*DATE_REASONS)).alias("invalid_dates"),
        count_distinct(restrict_to_date_stage(col("payment_type"))).alias(
            "payment_types_before"
        ),
        size(accepted_types).cast("bigint").alias("payment_types_after"),
        count_if(reason.isNull()).alias("rows_out"),
    )


def _cast_ids_to_long(raw_df: DataFrame) -> DataFrame:
    """Like `normalize_ids`, but with bigint ids, which are cheaper to shuffle and sort."""
    id_exprs = {name: truncate_to_long(name) for name in ORDER_LINE_KEY}
    return nullify_non_finite(raw_df.withColumns(id_exprs))


def _double_literal(value: float | None) -> Column:
    return lit(value).cast("double")
