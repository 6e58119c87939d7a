"""Detect changes between two star schema loads, ignoring reassigned surrogate keys."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from cargolens.functions.sql_text import sql_literal
from cargolens.operators.dimensions import DIMENSIONS, TIME, TIME_TYPES
from cargolens.operators.lookups import flag_bloom_candidates
from cargolens.operators.star import FACT_TABLE, MEASURES, StarSchema
from cargolens.schemas import ORDER_LINE_KEY
from cargolens.sources.scratch import materialize


class LoadSnapshot(NamedTuple):
    """A star schema and the enriched rows it was loaded from."""

    star: StarSchema
    enriched: DataFrame


def diff_star_schemas(old: LoadSnapshot, new: LoadSnapshot) -> DataFrame:
    """Return one row for each fact or dimension member that was added, removed or changed.

    Facts are matched by order line and dimension members by natural key, output as JSON in
    `natural_key`. A foreign key counts as changed only if it references a different member.
    Comparisons are null-safe.
    """
    new_lines_df = _select_order_line_keys(new).withColumnRenamed(
        "row_id", "new_row_id"
    )
    matched_ids_df = materialize(
        _select_order_line_keys(old).join(new_lines_df, "line").drop("line")
    )
    old_tables = _build_comparison_tables(old, matched_ids_df.select("row_id"))
    new_tables = _build_comparison_tables(
        new, matched_ids_df.selectExpr("new_row_id AS row_id")
    )
    return reduce(
        DataFrame.unionByName,
        [_diff_table(name, old_tables[name], new_tables[name]) for name in old_tables],
    )


def _select_order_line_keys(snapshot: LoadSnapshot) -> DataFrame:
    return snapshot.enriched.selectExpr(
        "row_id", f"struct({', '.join(ORDER_LINE_KEY)}) AS line"
    )


def _build_comparison_tables(
    snapshot: LoadSnapshot, matched_ids_df: DataFrame
) -> dict[str, DataFrame]:
    """Prepare tables for the diff. Only facts in both loads need values and dimension lookups."""
    tables = snapshot.star.tables
    comparison_tables = {
        d.name: _project_for_comparison(
            tables[d.name], d.key, d.natural_key, _identity_mapping(d.attributes)
        )
        for d in DIMENSIONS
    }
    time_exprs = _identity_mapping(TIME_TYPES.keys() - {"date_key"})
    comparison_tables[TIME] = _project_for_comparison(
        tables[TIME], "date_key", ["order_date"], time_exprs
    )

    flagged_df = flag_bloom_candidates(
        snapshot.star.fact, matched_ids_df, ["row_id"], "_paired"
    )
    candidate_star = replace(
        snapshot.star, tables={**tables, FACT_TABLE: flagged_df.filter("_paired")}
    )
    facts_df = candidate_star.facts(
        *[name for d in DIMENSIONS for name in d.natural_key]
    ).unionByName(
        flagged_df.filter("NOT _paired").select("row_id"), allowMissingColumns=True
    )
    lines_df = _select_order_line_keys(snapshot)
    natural_key_exprs = {
        d.key: f"struct({', '.join(d.natural_key)})" for d in DIMENSIONS
    }
    value_exprs = natural_key_exprs | _identity_mapping(["date_key", *MEASURES])
    comparison_tables[FACT_TABLE] = _project_for_comparison(
        facts_df.join(lines_df, "row_id"), "row_id", ["line.*"], value_exprs
    )
    return comparison_tables


def _identity_mapping(columns: Sequence[str]) -> dict[str, str]:
    return {name: name for name in columns}


def _project_for_comparison(
    df: DataFrame,
    surrogate_key: str,
    natural_key: Sequence[str],
    value_exprs: Mapping[str, str],
) -> DataFrame:
    return df.selectExpr(
        f"struct({', '.join(natural_key)}) AS natural_key",
        f"bigint({surrogate_key}) AS key",
        *[f"{value_exprs[name]} AS {name}" for name in sorted(value_exprs)],
    )


def _diff_table(table_name: str, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    diff_exprs = [
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in old_df.columns[2:]
    ]
    changed_columns_sql = (
        f"array_compact(array({', '.join(['string(NULL)', *diff_exprs])}))"
    )
    return (
        old_df.alias("old")
        .join(new_df.alias("new"), "natural_key", "full")
        .selectExpr(
            f"{sql_literal(table_name)} AS table_name",
            "old.key AS old_key",
            "new.key AS new_key",
            "if(old.key IS NULL, 'added', if(new.key IS NULL, 'removed', 'changed')) AS change",
            f"if(change = 'changed', {changed_columns_sql}, array()) AS changed_columns",
            "to_json(natural_key, map('ignoreNullFields', 'false')) AS natural_key",
        )
        .filter("change != 'changed' OR size(changed_columns) > 0")
    )
