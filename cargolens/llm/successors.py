"""Compute `lead` over an entire table without a single-partition window."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    lead,
    lit,
    posexplode,
    spark_partition_id,
)

from cargolens.llm.columns import column, pack_row, unpack_row


def with_cyclic_lead(
    df: DataFrame, id_column: str, value_column: str, output_column: str
) -> DataFrame:
    """Add the next row's value by ascending integer id, wrapping from the last row to the first.

    Null ids sort first, and ties are broken by value. The values are shuffled once, into range
    partitions by id. The first row of each partition is also replicated to the previous partition.
    """
    sort_key = coalesce(column(id_column).cast("long"), lit(-(2**63)))
    keyed = pack_row(df, id=sort_key)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = keyed.select("id").distinct().repartitionByRange(num_partitions, "id")
    min_id_rows = (
        ids.groupBy(spark_partition_id()).agg(F.min("id").alias("id")).collect()
    )
    lower_bounds = np.unique(np.array([row.id for row in min_id_rows], np.int64))

    def assign_partitions(row_ids: pa.Array) -> pa.Array:
        partition = np.searchsorted(lower_bounds, row_ids.to_numpy(), side="right") - 1
        prev_partition = pa.array(
            (partition - 1) % len(lower_bounds),
            mask=lower_bounds[partition] != row_ids.to_numpy(),
        )
        return pa.StructArray.from_arrays(
            [partition, prev_partition], ["own", "before"]
        )

    assigned = keyed.withColumn(
        "to", arrow_udf(assign_partitions, "own long, before long")("id")
    )
    target_partitions = array_compact(array("to.own", "to.before")).cast("array<int>")
    replicated = assigned.select(
        "_row", "id", posexplode(target_partitions).alias("is_guest", "range")
    )
    value = col("_row")[value_column]
    next_value = lead(value).over(
        Window.partitionBy("range").orderBy("is_guest", "id", value)
    )
    paired = replicated.repartitionById(num_partitions, "range").withColumn(
        output_column, next_value
    )
    return unpack_row(paired.filter("is_guest = 0"), output_column)
