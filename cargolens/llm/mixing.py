"""Upsample and downsample documents so each source reaches its target share of tokens.

`compute_sampling_rates` derives a sampling rate for each source from its total size. `mix` then
emits each document floor(rate) times, plus once more if a hash of its id is below the fractional
part of the rate. As long as the rates table can be broadcast, only per-source sums are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
)

from cargolens.functions.draws import DEFAULT_SEED, random_uniform
from cargolens.llm.columns import column, pack_row, unpack_row
from cargolens.operators.lookups import (
    Lookup,
    join_lookups,
    join_on,
    materialize_unless_small,
)
from cargolens.operators.ordering import add_row_numbers
from cargolens.sources.scratch import materialize


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null text."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def compute_source_sizes(
    docs: DataFrame, size: Column, source_column: str = "source"
) -> DataFrame:
    """Return the total `source_size` of each `source`.

    A null source forms its own group. Null and negative sizes count as 0.
    """
    total = F.sum(greatest(size.cast("long"), lit(0))).alias("source_size")
    return materialize(docs.groupBy(column(source_column).alias("source")).agg(total))


def assign_cyclic_weights(sizes: DataFrame, period: int = 3) -> DataFrame:
    """Assign weights 1 to `period` round-robin to sources in code point order, nulls last."""
    numbered = add_row_numbers(
        sizes.select("source"), [asc_nulls_last("source")], "place", start=0
    )
    return numbered.select("source", (col("place") % period + 1).alias("weight"))


def compute_sampling_rates(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_repeats: float = 3.0,
) -> DataFrame:
    """Add each source's `target` size and sampling `rate` to the output of `compute_source_sizes`.

    `budget` defaults to the corpus size and is allocated in proportion to the `weight` of each
    `source` in `weights`. Targets are capped at `max_repeats` times the source size, and the excess
    is redistributed to the other sources. If every source is capped, the remaining budget is unused.
    Multiple weights for one source are summed. Sources that are empty or have no finite, positive
    weight get a target of 0.
    """
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
    source_weights = valid_weights.groupBy("source").agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    sources = materialize(
        join_on(sizes, source_weights, ["source"], "left").fillna({"weight": 0.0})
    )
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    cap = col("source_size") * float(max_repeats)
    target = least(cap, col("weight") * _solve_size_per_weight(sources, cap, budget))
    rate = least(
        coalesce(try_divide(target, "source_size"), lit(0.0)), lit(max_repeats)
    )
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _solve_size_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Find the target size per unit of weight by water-filling.

    The level rises until the uncapped sources absorb the budget left over by the capped ones.
    """
    level = 0.0
    while True:
        is_capped = cap <= col("weight") * level
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_level = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def with_best_draws(
    docs: DataFrame,
    rates: DataFrame,
    size: Column,
    num_draws: int = 16,
    id_column: str = "doc_id",
    source_column: str = "source",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `draw_number` to `rates`: the seeded draw that comes closest to each source's target.

    Sampling variance can leave a source of 50 documents a third off its target. This extra pass is
    unnecessary for sources with many thousands of documents.
    """
    joined = _join_rates(
        docs, rates.select("source", "rate"), id_column, source_column, size=size
    )
    sampled_sizes = [
        F.sum(col("size") * _num_copies(lit(i), seed)) for i in range(num_draws)
    ]
    errors = array(
        *[F.abs(total - F.sum("size") * F.max("rate")) for total in sampled_sizes]
    )
    best_draw = (
        (array_position(errors, array_min(errors)) - 1).cast("int").alias("draw_number")
    )
    return materialize(
        join_on(rates, joined.groupBy("source").agg(best_draw), ["source"], "left")
    )


def mix(
    docs: DataFrame,
    rates: DataFrame,
    id_column: str = "doc_id",
    source_column: str = "source",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Resample documents at their source's `rate`, preserving all columns.

    Sampling depends only on the seed, the id and the optional `draw_number` in `rates`, so it is
    deterministic across reruns and task retries. Rows with the same id, including null, get the
    same draw. Sources without a rate are dropped. Empty texts are sampled like any other, and empty
    input produces empty output.
    """
    draw_expr = (
        "draw_number" if "draw_number" in rates.columns else "int(NULL) AS draw_number"
    )
    joined = _join_rates(
        docs, rates.selectExpr("source", "rate", draw_expr), id_column, source_column
    )
    copies = array_repeat(lit(True), _num_copies(col("draw_number"), seed))
    return unpack_row(joined.withColumn("copy", explode(copies)))


def _join_rates(
    docs: DataFrame,
    rates: DataFrame,
    id_column: str,
    source_column: str,
    **extra_columns: Column
) -> DataFrame:
    packed = pack_row(
        docs, id=column(id_column), source=column(source_column), **extra_columns
    )
    return join_lookups(
        packed, Lookup(materialize_unless_small(rates), ["source"]), identity="id"
    )


def _num_copies(draw_number: Column, seed: int) -> Column:
    draw = random_uniform(struct("id", draw_number), seed, "mix")
    return floor("rate").cast("int") + (draw < col("rate") % 1).cast("int")
