"""Data quality checks for the exports, the raw table and the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from cargolens.operators import ingestion, quality
from cargolens.operators.star import select_star_inputs
from cargolens.plans import warehouse
from cargolens.plans.workspace import Workspace
from cargolens.queries import inputs
from cargolens.sources.scratch import materialize
from cargolens.sources.tables import read_table


def completeness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each critical raw column is at least 95% complete."""
    return quality.check_completeness(inputs.read_raw_shipments(spark, data_dir))


def validity_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that at least 98% of raw rows pass each format and business rule."""
    return quality.check_validity(inputs.read_raw_shipments(spark, data_dir))


def consistency_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that stored dimension keys are unique and at least 99% of fact foreign keys resolve."""
    enriched_df = materialize(
        select_star_inputs(inputs.build_enriched_shipments(spark, data_dir))
    )
    return quality.check_consistency(
        warehouse.load(Workspace.temporary(spark), enriched_df), enriched_df
    )


def declared_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw values that violate the declared length, range or not-null constraints."""
    return quality.find_limit_violations(inputs.read_raw_shipments(spark, data_dir))


def infer_export_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each export column."""
    return ingestion.infer_types(read_table(spark, data_dir, "export_lines"))
