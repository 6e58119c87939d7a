"""Data quality checks. Each check reports whether its threshold is met and never fails the job."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from cargolens.functions.numbers import finite_or_null, is_true, nullify_non_finite
from cargolens.operators import cleaning, ingestion
from cargolens.operators.dimensions import DIMENSIONS, KEY_COLUMNS, TIME, Dimension
from cargolens.operators.star import StarSchema
from cargolens.schemas import (
    BIGINT,
    INT,
    ORDER_LINE_KEY,
    SOURCE_TYPES,
    TEXT,
    build_schema,
)
from cargolens.session import create_small_dataframe

# Minimum fraction of rows that must pass each check, as set by the data governance policy.
MIN_COMPLETENESS = 0.95
MIN_VALIDITY = 0.98
MIN_CONSISTENCY = 0.99

GATES = ("completeness", "validity", "consistency")
CRITICAL_COLUMNS = (*ORDER_LINE_KEY, *cleaning.REQUIRED_COLUMNS, "profit_per_order")

# Column constraints of the relational staging and warehouse tables: text lengths in code
# points, the smallest magnitude that overflows each decimal type, and the NOT NULL columns.
DEFAULT_TEXT_LIMIT = 50
TEXT_LIMITS = {
    "order_date": 255,
    "shipping_date": 255,
    "product_name": 255,
    "category_name": 100,
    "customer_city": 100,
    "customer_country": 100,
    "department_name": 100,
    "order_city": 100,
    "order_country": 100,
}
MAGNITUDE_LIMITS = {
    "order_item_discount_rate": 10.0,
    "order_item_profit_ratio": 10.0,
    "sales": 1e11,
    "sales_per_customer": 1e11,
    "profit_per_order": 1e11,
    "order_profit_per_order": 1e11,
    "order_item_discount": 1e11,
    "order_item_product_price": 1e11,
    "product_price": 1e11,
}
NOT_NULL_COLUMNS = (
    "customer_id",
    "product_card_id",
    "market",
    "payment_type",
    "shipping_mode",
)


def check_completeness(raw: DataFrame, minimum: float = MIN_COMPLETENESS) -> DataFrame:
    """Check the fraction of raw rows in which each critical column is populated."""
    aggregations = {
        name: {"row_count": count("*"), "filled": count_if(_is_filled(name))}
        for name in CRITICAL_COLUMNS
    }
    return _apply_threshold(
        _aggregate_checks(raw, "column_name", aggregations),
        "filled",
        "row_count",
        minimum,
    )


def check_validity(raw: DataFrame, minimum: float = MIN_VALIDITY) -> DataFrame:
    """Check each rule's pass rate on the raw rows, excluding rows missing that rule's inputs."""
    aggregations = {
        name: {"checked": count(rule), "valid": count_if(rule)}
        for name, rule in _validity_rules().items()
    }
    parsed_df = cleaning.parse_dates(nullify_non_finite(raw))
    return _apply_threshold(
        _aggregate_checks(parsed_df, "rule_name", aggregations),
        "valid",
        "checked",
        minimum,
    )


def check_consistency(
    star: StarSchema, enriched_df: DataFrame, minimum: float = MIN_CONSISTENCY
) -> DataFrame:
    """Run `check_key_consistency` and add an attribute agreement count per dimension.

    Dimensions keep only the first row per member, which can hide conflicting attributes.
    `agreeing` counts the enriched rows whose attributes match their dimension member. It does not
    affect `passed`.
    """
    return check_key_consistency(star, minimum).join(
        _compute_attribute_agreement(star, enriched_df).fillna(0), "dimension"
    )


def check_key_consistency(
    star: StarSchema, minimum: float = MIN_CONSISTENCY
) -> DataFrame:
    """Check key uniqueness and fact table referential integrity for each dimension."""
    key_counts_df = (
        _collect_key_usage(star)
        .groupBy("dimension", "key")
        .agg(F.sum("members").alias("members"), F.sum("facts").alias("facts"))
    )
    key_exists = col("key").isNotNull() & (col("members") > 0)
    metrics_df = key_counts_df.groupBy("dimension").agg(
        F.sum("members").alias("members"),
        (F.sum("members") - count_if(key_exists)).alias("repeated_keys"),
        F.sum("facts").alias("fact_rows"),
        F.sum(when(key_exists, col("facts")).otherwise(0)).alias("resolved"),
    )
    results_df = _apply_threshold(metrics_df, "resolved", "fact_rows", minimum)
    return results_df.withColumn("passed", col("passed") & (col("repeated_keys") == 0))


def run_raw_checks(raw: DataFrame) -> DataFrame:
    """Run the completeness and validity checks on the raw layer.

    Returns the columns `gate`, `item`, `checked`, `good`, `share` and `passed`.
    """
    completeness_df = _to_check_results("completeness", check_completeness(raw))
    return completeness_df.union(_to_check_results("validity", check_validity(raw)))


def run_star_checks(star: StarSchema) -> DataFrame:
    """Run the key consistency check, returning the same schema as `run_raw_checks`."""
    return _to_check_results(
        "consistency", check_key_consistency(star).drop("members", "repeated_keys")
    )


def run_export_checks(lines_df: DataFrame) -> DataFrame:
    """Check the completeness and validity of each export file. Supports streaming DataFrames."""
    flagged_df = lines_df.select(
        "file_name",
        "line_text",
        when(ingestion.is_data_line(), ingestion.matches_schema()).alias("ok"),
    )
    parseable_df = flagged_df.withColumn("line_text", when(col("ok"), col("line_text")))
    is_complete = reduce(and_, map(_is_filled, CRITICAL_COLUMNS))
    is_valid = reduce(and_, _validity_rules().values(), is_complete)
    counts_df = (
        cleaning.parse_dates(ingestion.parse_lines(parseable_df))
        .groupBy("file_name")
        .agg(
            count_if(col("ok")).alias("accepted"),
            count_if(~col("ok")).alias("rejected"),
            count_if(is_complete).alias("complete"),
            count_if(is_valid).alias("valid"),
        )
    )
    completeness_rate = try_divide("complete", "accepted")
    validity_rate = try_divide("valid", "complete")
    return counts_df.withColumns(
        {
            "completeness": completeness_rate,
            "validity": validity_rate,
            "completeness_passed": is_true(completeness_rate >= MIN_COMPLETENESS),
            "validity_passed": is_true(validity_rate >= MIN_VALIDITY),
        }
    )


def find_limit_violations(raw: DataFrame) -> DataFrame:
    """Return one row per raw value that violates a length, magnitude or NOT NULL constraint."""
    checks = [
        (
            name,
            "too_long",
            f"length({name}) > {TEXT_LIMITS.get(name, DEFAULT_TEXT_LIMIT)}",
        )
        for name, data_type in SOURCE_TYPES.items()
        if data_type == TEXT
    ]
    checks += [
        (name, "too_large", f"abs({name}) >= {x}D")
        for name, x in MAGNITUDE_LIMITS.items()
    ]
    checks += [(name, "missing", f"{name} IS NULL") for name in NOT_NULL_COLUMNS]
    column_names, violation_types, conditions = zip(*checks)
    failed_checks = array(
        *[expr(f"if({cond}, {i}, NULL)") for i, cond in enumerate(conditions)]
    )
    return (
        nullify_non_finite(raw)
        .select("row_id", explode(failed_checks).alias("check"))
        .filter(col("check").isNotNull())
        .select(
            "row_id",
            lit(list(column_names))[col("check")].alias("column_name"),
            lit(list(violation_types))[col("check")].alias("problem"),
        )
    )


def _is_filled(name: str) -> Column:
    return (
        is_true(col(name) != "")
        if SOURCE_TYPES[name] == TEXT
        else finite_or_null(name).isNotNull()
    )


def _validity_rules() -> dict[str, Column]:
    """Return the rules for rows with parsed dates. A rule is null if any input is missing."""

    def is_parseable(raw_col: str, parsed_value: Column) -> Column:
        return when(col(raw_col).isNotNull(), parsed_value.isNotNull())

    return {
        "margin": col("profit_per_order") < col("sales"),
        "order_date_format": is_parseable("order_date", col("order_date_parsed")),
        "shipping_date_format": is_parseable(
            "shipping_date", col("shipping_date_parsed")
        ),
        "date_order": col("shipping_date_parsed") >= col("order_date_parsed"),
        "payment_type": is_parseable(
            "payment_type", expr(cleaning.ACCEPTED_PAYMENT_TYPE)
        ),
    }


def _aggregate_checks(
    df: DataFrame, check_col: str, aggregations: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute the aggregates of all checks in one pass, and return one row per check."""
    check_structs = [
        struct(
            lit(check).alias(check_col),
            *[agg.alias(name) for name, agg in metrics.items()],
        )
        for check, metrics in aggregations.items()
    ]
    return df.agg(array(*check_structs).alias("checks")).select(inline("checks"))


def _apply_threshold(
    counts_df: DataFrame, passed_col: str, total_col: str, minimum: float
) -> DataFrame:
    pass_rate = try_divide(passed_col, total_col)
    return counts_df.withColumns(
        {"share": pass_rate, "passed": is_true(pass_rate >= minimum)}
    )


def _to_check_results(check_name: str, report_df: DataFrame) -> DataFrame:
    renamed_df = report_df.toDF("item", "checked", "good", "share", "passed")
    return renamed_df.select(lit(check_name).alias("gate"), "*")


def _collect_key_usage(star: StarSchema) -> DataFrame:
    """Return every key occurrence in the dimension and fact tables, scanning each table once."""
    keys = {name: f"'{name}', bigint({key})" for name, key in KEY_COLUMNS.items()}
    fact_keys_df = star.fact.selectExpr(
        f"stack({len(keys)}, {', '.join(keys.values())})", "0", "1"
    )
    dim_key_dfs = [
        star.tables[d].selectExpr(f"stack(1, {keys[d]})", "1", "0") for d in keys
    ]
    schema = build_schema(dimension=TEXT, key=BIGINT, members=INT, facts=INT)
    placeholder_df = create_small_dataframe(
        star.fact.sparkSession, [(name, None, 0, 0) for name in keys], schema
    )
    return reduce(DataFrame.union, [placeholder_df, fact_keys_df, *dim_key_dfs])


def _compute_attribute_agreement(star: StarSchema, enriched_df: DataFrame) -> DataFrame:
    """Compute `agreeing` per dimension. Date attributes cannot conflict, so they always match."""
    time_count_df = star.fact.agg(
        lit(TIME).alias("dimension"), count("*").alias("agreeing")
    )
    dim_count_dfs = [
        _count_matching_rows(d, star.tables[d.name], enriched_df) for d in DIMENSIONS
    ]
    return reduce(DataFrame.unionByName, dim_count_dfs, time_count_df)


def _count_matching_rows(
    dimension: Dimension, dim_df: DataFrame, enriched_df: DataFrame
) -> DataFrame:
    """Count source rows that match a dimension member by grouping both on all attributes."""
    attribute_counts_df = (
        dimension.describe(enriched_df)
        .withColumn("is_member", lit(False))
        .select(*dimension.columns, "is_member")
        .unionByName(dim_df.select(*dimension.columns, lit(True).alias("is_member")))
        .groupBy(*dimension.columns)
        .agg(
            count_if(~col("is_member")).alias("rows"),
            bool_or("is_member").alias("agrees"),
        )
    )
    match_count = F.sum(when(col("agrees"), col("rows")))
    return attribute_counts_df.agg(
        lit(dimension.name).alias("dimension"), match_count.alias("agreeing")
    )
