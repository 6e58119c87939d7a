"""Null-safe joins and lookups that handle key skew."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    when,
    xxhash64,
)

from cargolens.functions.sql_text import quote_identifier
from cargolens.sources.scratch import materialize

HOT_KEYS_PER_PARTITION = 10
MAX_HOT_KEYS = 20_000

# A table this small is no larger than the hot keys that a shuffle join would broadcast anyway.
ALWAYS_BROADCAST_BYTES = 32 * 1024

# A hash join cannot spill, so it is used only up to this on-disk size per shuffle partition.
HASHED_BYTES_PER_PARTITION = 2**22

# Keys per 64-bit Bloom filter word. Exceeding the capacity only raises the false positive rate.
KEYS_PER_FILTER_WORD = 4
MAX_FILTER_WORDS = 2**20


class Lookup(NamedTuple):
    """A lookup table with at most one row for each value of `keys`.

    `frequent` optionally holds a bounded set of precomputed hot keys.
    """

    table: DataFrame
    keys: Sequence[str]
    frequent: DataFrame | None = None


def join_on(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the join key columns from `rows`."""
    aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(
        f"{quote_identifier(key)} <=> {quote_identifier(alias)}"
        for key, alias in aliases.items()
    )
    joined = rows.join(other.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def without_keys(rows: DataFrame, known: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `known`, using a null-safe anti-join."""
    return join_on(rows, known.select(*keys).distinct(), keys, "left_anti")


def estimate_size_in_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a stored table."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(table: DataFrame) -> bool:
    """Whether the table's size is within the session's `autoBroadcastJoinThreshold`."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_in_bytes(table) <= max(threshold, ALWAYS_BROADCAST_BYTES)


def materialize_unless_small(table: DataFrame) -> DataFrame:
    """Materialize an aggregate for use in a lookup, unless it can already be broadcast.

    The optimizer assumes an aggregate is as large as its input. Materializing gives its real size.
    """
    return table if can_broadcast(table) else materialize(table)


def join_lookups(
    rows: DataFrame, *lookups: Lookup, identity: str = "row_id"
) -> DataFrame:
    """Left-join each lookup's non-key columns onto `rows` without dropping or duplicating rows.

    Tables within the broadcast threshold are broadcast. Larger ones use a shuffle join in which
    rows with hot keys are salted by `identity`, a column that is unique per row. Unless the hot
    keys are precomputed, finding them takes an extra pass over the key columns.
    """
    result = rows
    for table, keys, known_hot_keys in lookups:
        if can_broadcast(table):
            result = join_on(result, broadcast(table), keys, "left")
        else:
            hot_keys = (
                find_hot_keys(rows, keys) if known_hot_keys is None else known_hot_keys
            )
            result = _skew_join(result, table, keys, hot_keys, identity)
    return result


def flag_bloom_candidates(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Flag every row whose key is in a stored table, allowing a few false positives.

    Rows are tested against a broadcast Bloom filter of bounded size, so only flagged rows need to
    be shuffled for an exact join. Matching is null-safe, and both sides need the same key types.
    """
    word_count = min(MAX_FILTER_WORDS, table.count() // KEYS_PER_FILTER_WORD + 1)
    key_hash = f"xxhash64({', '.join(map(quote_identifier, keys))})"
    word_index = expr(f"pmod({key_hash} >> 18, {word_count})")
    bitmask = " | ".join(
        f"(1L << int(({key_hash} >> {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_filter = table.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    is_candidate = expr(f"(_bits | {bitmask}) <=> coalesce(_bits, 0)").alias(name)
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    return joined.select("*", is_candidate).drop("_word", "_bits")


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the n most frequent keys. Any other key accounts for less than 1/n of the rows.

    Rows are weighted by the `weight` column if given, and otherwise count once.
    """
    partition_count = _get_shuffle_partitions(rows)
    frequency = F.sum(weight) if weight else count("*")
    frequencies = rows.groupBy(*keys).agg(frequency.alias("_frequency"))
    most_frequent = frequencies.orderBy(desc("_frequency"), *keys)
    return most_frequent.limit(
        min(HOT_KEYS_PER_PARTITION * partition_count, MAX_HOT_KEYS)
    ).select(*keys)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _skew_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    identity: str,
) -> DataFrame:
    """Join hot keys with a broadcast of bounded size and all other keys with a salted shuffle.

    Non-hot rows and lookup rows are both salted by join key, so they still match. A constant salt
    would not work, because the optimizer can fold it out of the partitioning. Hot rows already have
    their values from the broadcast, so their salt only spreads them across partitions.

    If the lookup table is small enough per partition, a shuffle hash join avoids sorting the rows.
    """
    hot_aliases = {name: f"_hot_{name}" for name in table.columns if name not in keys}
    hot_lookup = join_on(
        hot_keys.hint("shuffle_hash"),
        table.withColumnsRenamed(hot_aliases),
        keys,
        "left",
    )
    flagged_rows = join_on(
        rows, broadcast(hot_lookup.withColumn("_is_hot", lit(True))), keys, "left"
    )

    key_hash = xxhash64(*[col(key).try_cast(rows.schema[key].dataType) for key in keys])
    salt = when(col("_is_hot"), xxhash64(identity)).otherwise(key_hash)
    salted_rows = flagged_rows.withColumn("_salt", salt)
    salted_table = table.withColumn("_salt", key_hash)
    if estimate_size_in_bytes(
        table
    ) <= HASHED_BYTES_PER_PARTITION * _get_shuffle_partitions(rows):
        salted_table = salted_table.hint("shuffle_hash")
    joined = join_on(salted_rows, salted_table, ["_salt", *keys], "left")
    lookup_columns = [
        coalesce(hot_alias, name).alias(name) for name, hot_alias in hot_aliases.items()
    ]
    return joined.select(*rows.columns, *lookup_columns)
