"""Class balance, stratified splitting and synthetic oversampling of labelled rows.

Rows need a unique `row_id` and a 0/1 `is_delayed`. Every random choice is a hash of the seed and a
row's ID, so reruns and task retries give the same result under any partitioning.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from cargolens.functions.draws import (
    DEFAULT_SEED,
    random_choice,
    random_uniform,
    random_sort_key,
)
from cargolens.functions.sql_text import with_columns
from cargolens.operators.features import TARGET
from cargolens.operators.lookups import Lookup, join_lookups
from cargolens.operators.neighbours import find_nearest_neighbours
from cargolens.operators.ordering import add_row_numbers
from cargolens.sources.scratch import materialize

TEST_FRACTION = Fraction(3, 10)
NUM_FOLDS = 5
NUM_NEIGHBOURS = 5

# An approximate search with this tolerance still finds nearly all true neighbours of shipment rows.
APPROX_SEARCH_TOLERANCE = 0.5


@dataclass(frozen=True)
class ClassSizes:
    """The number of rows in each class. Indexing by label gives that class's size."""

    on_time: int
    delayed: int

    @classmethod
    def of(cls, df: DataFrame) -> "ClassSizes":
        return cls(*df.agg(*_class_counts()).first())

    def __getitem__(self, label: int) -> int:
        return (self.on_time, self.delayed)[label]

    @property
    def total(self) -> int:
        return self.on_time + self.delayed

    @property
    def minority(self) -> int:
        """The minority class label. Ties resolve to the delayed class."""
        return int(self.delayed <= self.on_time)

    def weight(self) -> Column:
        """Return sample weights that balance the classes, or 1.0 if either class is empty."""
        ratio = self.on_time / self.delayed if self.on_time and self.delayed else 1.0
        return when(col(TARGET) == 1, ratio).otherwise(1.0)

    def share(self, fraction: Fraction) -> "ClassSizes":
        """Return the class sizes for a stratified sample of `fraction` of the rows.

        The sample size is rounded up and allocated by the largest remainder method.
        """
        sample_size = math.ceil(self.total * fraction)
        on_time, remainder = divmod(sample_size * self.on_time, max(1, self.total))
        if remainder and 2 * remainder >= self.total:
            on_time += 1
        return ClassSizes(on_time, sample_size - on_time)


def compute_class_balance(df: DataFrame) -> DataFrame:
    """Return the row count, percentage and balancing weight of each non-empty class."""
    on_time = col("on_time")
    delayed = col("delayed")
    class_stats = [
        struct(
            lit(label).alias(TARGET),
            row_count.alias("row_count"),
            try_divide(100 * row_count, on_time + delayed).alias("percent"),
            weight.alias("weight"),
        )
        for label, row_count, weight in [
            (0, on_time, lit(1.0)),
            (1, delayed, try_divide(on_time, delayed)),
        ]
    ]
    counts_df = df.agg(*_class_counts())
    return counts_df.select(inline(array(*class_stats))).filter(col("row_count") > 0)


def stratified_split(
    df: DataFrame,
    test_fraction: Fraction = TEST_FRACTION,
    folds: int = NUM_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `subset` ('train' or 'test') with exact per-class counts, and a `fold` for training rows.

    Each class is shuffled. Its first rows go to the test set and the rest are assigned to folds
    round-robin. The result is backed by a materialized table, so it is cheap to read repeatedly.
    """
    sort_keys = [TARGET, random_sort_key(col("row_id"), seed, "split"), "row_id"]
    numbered_df = add_row_numbers(df, sort_keys, "_place_in_deck", start=0)
    class_sizes = ClassSizes.of(numbered_df)
    test_sizes = class_sizes.share(test_fraction)

    train_offset = when(col(TARGET) == 0, test_sizes.on_time).otherwise(
        class_sizes.on_time + test_sizes.delayed
    )
    train_index = col("_place_in_deck") - train_offset
    return numbered_df.select(
        *df.columns,
        when(train_index < 0, "test").otherwise("train").alias("subset"),
        when(train_index >= 0, train_index % folds).cast("int").alias("fold"),
    )


def find_minority_neighbours(
    df: DataFrame,
    feature_cols: Sequence[Column | str],
    k: int = NUM_NEIGHBOURS,
    slack: float = 0.0,
) -> DataFrame:
    """Find the k nearest neighbours within the minority class, using unscaled `feature_cols`."""
    minority_df = df.filter(col(TARGET) == ClassSizes.of(df).minority)
    return find_nearest_neighbours(
        _to_feature_vectors(minority_df, feature_cols), k, slack
    )


def generate_smote_samples(
    df: DataFrame,
    feature_cols: Sequence[Column | str],
    interpolated_cols: Sequence[str],
    k: int = NUM_NEIGHBOURS,
    seed: int = DEFAULT_SEED,
    slack: float = APPROX_SEARCH_TOLERANCE,
    codes: int = 0,
) -> DataFrame:
    """Generate the synthetic rows needed to balance the classes with SMOTE (Chawla et al., 2002).

    Each sample is interpolated by a random fraction `gap` between a minority row (its parent) and
    one of that row's k nearest neighbours over `feature_cols`. Columns not in `interpolated_cols`,
    such as indicators, are copied from the parent. Parents are chosen round-robin in shuffled
    order. Interpolation needs two rows, so a smaller minority class yields no samples.

    Neighbours are searched for parents only, with `slack` and `codes` as in
    `find_nearest_neighbours`. `df` is read several times, so it should be materialized.
    """
    spark = df.sparkSession
    class_sizes = ClassSizes.of(df)
    minority_count = class_sizes[class_sizes.minority]
    num_samples = class_sizes.total - 2 * minority_count if minority_count >= 2 else 0
    minority_df = df.filter(
        (col(TARGET) == class_sizes.minority) & lit(num_samples > 0)
    )

    sort_keys = [random_sort_key(col("row_id"), seed, "parents"), "row_id"]
    vectors_df = add_row_numbers(
        _to_feature_vectors(minority_df, feature_cols), sort_keys, "turn", start=0
    )
    is_parent = col("turn") < num_samples
    neighbours_df = materialize(
        find_nearest_neighbours(vectors_df, k, slack, codes=codes, asking=is_parent)
    )
    sample_no = col("id")
    num_neighbours = max(1, min(k, minority_count - 1))
    draws_df = spark.range(1, num_samples + 1).select(
        sample_no.alias("sample_no"),
        ((sample_no - 1) % max(1, minority_count)).alias("turn"),
        (random_choice(sample_no, seed, "neighbour", num_neighbours) + 1).alias(
            "neighbour_rank"
        ),
        random_uniform(sample_no, seed, "gap").alias("gap"),
    )
    pairs_df = draws_df.join(vectors_df.filter(is_parent).drop("vector"), "turn").join(
        neighbours_df, ["row_id", "neighbour_rank"]
    )
    neighbour_values_df = minority_df.select(
        col("row_id").alias("neighbour_row_id"),
        struct(*interpolated_cols).alias("neighbour"),
    )
    with_neighbour_df = join_lookups(
        pairs_df,
        Lookup(neighbour_values_df, ["neighbour_row_id"]),
        identity="sample_no",
    )
    with_parent_df = with_neighbour_df.join(minority_df, "row_id")
    interpolation_exprs = {
        name: f"{name} + gap * (neighbour.{name} - {name})"
        for name in interpolated_cols
    }
    return with_columns(with_parent_df, **interpolation_exprs).select(
        "sample_no",
        TARGET,
        col("row_id").alias("parent_row_id"),
        "neighbour_row_id",
        "gap",
        *[name for name in df.columns if name not in ("row_id", TARGET)],
    )


def _class_counts() -> list[Column]:
    label = col(TARGET)
    return [
        count_if(label == 0).alias("on_time"),
        count_if(label == 1).alias("delayed"),
    ]


def _to_feature_vectors(
    df: DataFrame, feature_cols: Sequence[Column | str]
) -> DataFrame:
    return df.select(
        "row_id", array(*feature_cols).cast("array<double>").alias("vector")
    )
