"""Copy a workspace for non-production use, with customer data masked."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    isnotnull,
    lit,
    when,
)

from cargolens.errors import ConfigurationError, MissingDataError
from cargolens.operators.masking import MASKING_RULES, mask_sensitive_columns
from cargolens.operators.star import STAR_TABLES
from cargolens.plans.warehouse import create_modelling_view
from cargolens.plans.workspace import Workspace
from cargolens.session import run_concurrently
from cargolens.sources.datasets import Dataset

# Only these tables are copied. The rest, such as rejected text lines and weather responses
# for exact coordinates, cannot be protected by column-level masking.
_COPIED_TABLES = ("raw", "cleaned", "enriched", *STAR_TABLES)


def publish_masked_copy(source: Workspace, target: Workspace, secret: str) -> None:
    """Publish masked copies of the source's staging and warehouse tables to the target."""
    if (
        source.warehouse.path == target.warehouse.path
        or source.dw.name == target.dw.name
    ):
        raise ConfigurationError(
            "a masked copy needs its own folder and catalog prefix"
        )
    releases = [layer.latest() for layer in _get_layers(source)]
    if not any(releases):
        raise MissingDataError(f"nothing has been published in {source.root}")

    drafts = [
        (r, layer.rebuild()) for r, layer in zip(releases, _get_layers(target)) if r
    ]
    copy_tasks = [
        partial(draft.write, name, mask_sensitive_columns(release.read(name), secret))
        for release, draft in drafts
        for name in _COPIED_TABLES
        if name in release.schemas
    ]
    run_concurrently(source.spark, copy_tasks)
    for release, draft in drafts:
        draft.publish(**release.notes | {"enriched_release": None})
    if target.warehouse.latest():
        create_modelling_view(target)


def build_masking_report(masked_workspace: Workspace) -> DataFrame:
    """Return the masking rule and value statistics for each sensitive column in a masked copy.

    `smallest_group` is the number of rows that share the column's rarest value. For a
    generalised location, it indicates the risk of re-identifying a customer.
    """
    count_dfs = [
        _value_counts(release.read(table), column).withColumn("table_name", lit(table))
        for release in filter(
            None, (layer.latest() for layer in _get_layers(masked_workspace))
        )
        for table in release.schemas
        for column in release.schema(table).names
        if column in MASKING_RULES
    ]
    rule_map = create_map(
        *[lit(text) for rule in MASKING_RULES.items() for text in rule]
    )
    non_null_count = when(col("is_value"), col("count"))
    return (
        reduce(DataFrame.unionByName, count_dfs)
        .groupBy(
            "table_name", "column_name", rule_map[col("column_name")].alias("rule")
        )
        .agg(
            F.sum("count").alias("row_count"),
            coalesce(F.sum(non_null_count), lit(0)).alias("masked_values"),
            count_if("is_value").alias("distinct_values"),
            F.min(non_null_count).alias("smallest_group"),
        )
    )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count the rows per distinct value of a column, without casting the values to strings."""
    counts_df = (
        df.groupBy(column).count().select("count", isnotnull(column).alias("is_value"))
    )
    return counts_df.withColumn("column_name", lit(column))


def _get_layers(workspace: Workspace) -> list[Dataset]:
    return [workspace.raw, workspace.cleaned, workspace.enriched, workspace.warehouse]
