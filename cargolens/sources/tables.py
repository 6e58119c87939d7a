"""The input tables, stored as `<name>.parquet` in one folder."""

from pyspark.sql import DataFrame, SparkSession

from cargolens import schemas

INPUT_SCHEMAS = {
    "raw_shipments": schemas.RAW_SHIPMENTS,
    "export_lines": schemas.EXPORT_LINES,
    "weather_responses": schemas.WEATHER_RESPONSES,
    "weather_cache": schemas.WEATHER_CACHE,
    "scoring_requests": schemas.SCORING_REQUESTS,
    "prediction_log": schemas.PREDICTION_LOG,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))
