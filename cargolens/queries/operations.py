"""Maintenance and disaster recovery drills: reset, resume, rollback, restore and masking."""

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from cargolens.operators import weather
from cargolens.operators.star import STAR_TABLES
from cargolens.plans import drills, masking, refresh, staging, warehouse
from cargolens.plans.workspace import Workspace
from cargolens.queries import inputs
from cargolens.sources.scratch import materialize


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the raw and star schema tables before and after a reset."""
    workspace = inputs.create_loaded_workspace(
        inputs.build_enriched_shipments(spark, data_dir)
    )
    staging.import_raw(workspace, inputs.read_raw_shipments(spark, data_dir))
    counts_before_df = materialize(_count_table_rows(workspace, "rows_before"))
    warehouse.reset(workspace)
    return counts_before_df.join(
        _count_table_rows(workspace, "rows_after"), ["layer", "table_name"]
    )


def resume_refresh_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a refresh that failed mid-load and report which attempt wrote each table."""
    workspace = Workspace.temporary(spark)
    landing_dir = inputs.write_exports_to_landing(spark, data_dir)
    service = inputs.create_weather_service(spark, data_dir)
    drills.simulate_failed_refresh(workspace, landing_dir, service, run_id="drill")
    refresh.run_refresh(workspace, landing_dir, service, run_id="drill")
    return refresh.build_table_inventory(workspace)


def rollback_failed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-market totals after a failed reload, when readers still see the previous load."""
    workspace = inputs.create_loaded_workspace(
        inputs.build_enriched_shipments(spark, data_dir)
    )
    landing_dir = inputs.write_exports_to_landing(spark, data_dir)
    service = inputs.create_weather_service(spark, data_dir)
    drills.simulate_failed_refresh(workspace, landing_dir, service, run_id="drill")
    facts_df = warehouse.read_star(workspace.warehouse).facts("market", "customer_id")
    return facts_df.groupBy("market_key", "market").agg(
        count("*").alias("shipments"),
        count_distinct("customer_id").alias("customers"),
        F.sum("sales").alias("total_sales"),
    )


def restore_warehouse_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a warehouse backup into an empty workspace and compare it with the original."""
    source_workspace = inputs.create_loaded_workspace(
        inputs.build_enriched_shipments(spark, data_dir), with_backup=True
    )
    restored_star = warehouse.restore_from_backup(
        Workspace.temporary(spark), source_workspace.backup("warehouse")
    )
    return warehouse.compare_stars(
        warehouse.read_star(source_workspace.warehouse), restored_star
    )


def mask_for_non_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a masked copy of staging and the warehouse, and report on each sensitive column.

    The masking secret is generated for this copy only and is not persisted.
    """
    source = Workspace.temporary(spark)
    target = Workspace.temporary(spark)
    cleaned_df = staging.clean(
        source, staging.import_raw(source, inputs.read_raw_shipments(spark, data_dir))
    )
    warehouse.load(
        source, source.enriched.store("enriched", weather.add_null_weather(cleaned_df))
    )
    masking.publish_masked_copy(source, target, secrets.token_hex(32))
    return masking.build_masking_report(target)


def _count_table_rows(workspace: Workspace, count_column: str) -> DataFrame:
    """Count the rows in each table, reading it by catalog name as a SQL client would."""
    tables = [("staging", "raw", workspace.staging)]
    tables += [("dw", table, workspace.dw) for table in STAR_TABLES]
    count_dfs = [
        namespace.read(table).agg(
            lit(layer).alias("layer"),
            lit(table).alias("table_name"),
            count("*").alias(count_column),
        )
        for layer, table, namespace in tables
    ]
    return reduce(DataFrame.unionByName, count_dfs)
