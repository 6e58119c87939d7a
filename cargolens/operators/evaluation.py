"""Evaluation metrics for delay predictions.

The metrics take outcomes: rows with a `score`, the predicted probability of delay, and `actual`,
which is 1 for a delayed shipment and 0 otherwise. `by` names the grouping columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
)

from cargolens.functions.dates import utc_date
from cargolens.operators.features import encode_delay_target
from cargolens.operators.lookups import join_on
from cargolens.sources.scratch import materialize

DELAY_THRESHOLD = 0.5

# The cells of a confusion matrix as (actual, predicted).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

_COUNT_COLUMNS = ("positives", "negatives", "ordered", "doubtful")


def predicted_class(score: Column) -> Column:
    """Return 1 if the score exceeds `DELAY_THRESHOLD`, 0 if not, and null for a null score."""
    return (score > DELAY_THRESHOLD).cast("int")


def deduplicate_predictions(prediction_log: DataFrame) -> DataFrame:
    """Deduplicate the log by `prediction_id`. Rows with the same ID are exact duplicates."""
    return prediction_log.dropDuplicates(["prediction_id"])


def get_logged_outcomes(prediction_log: DataFrame) -> DataFrame:
    """Return deduplicated predictions. `score` and `actual` are null unless both are valid."""
    actual = when(col("score").between(0, 1), encode_delay_target("label"))
    outcomes = prediction_log.select(
        "prediction_id",
        "model_version",
        utc_date("scored_at").alias("day"),
        when(actual.isNotNull(), col("score")).alias("score"),
        actual.alias("actual"),
    )
    return deduplicate_predictions(outcomes)


def get_valid_outcomes(prediction_log: DataFrame) -> DataFrame:
    """Return the distinct predictions that have a valid probability and a known outcome."""
    actual = encode_delay_target("label")
    valid_predictions = prediction_log.filter(
        col("score").between(0, 1) & actual.isNotNull()
    )
    outcomes = valid_predictions.select(
        "prediction_id", "model_version", "score", actual.alias("actual")
    )
    return outcomes.distinct()


def classification_metrics(outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts and derived metrics. Also supports streaming DataFrames.

    Precision, recall and F1 treat delayed as the positive class, and `rmse` is computed on the
    predicted probability. `predictions` counts all rows and `row_count` counts labelled rows;
    the metrics are null if there are no labelled rows.
    """
    score, actual = col("score"), col("actual")
    counts = outcomes.groupBy(*by).agg(
        count("*").alias("predictions"),
        count(actual).alias("row_count"),
        *[
            count_if(
                (actual == true_label) & (predicted_class(score) == predicted_label)
            ).alias(name)
            for name, (true_label, predicted_label) in CONFUSION_CELLS.items()
        ],
        sqrt(avg((score - actual) * (score - actual))).alias("rmse"),
        avg(score).alias("mean_score"),
        avg(actual).alias("delay_rate"),
    )
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return when(
            col("row_count") > 0, coalesce(try_divide(numerator, denominator), lit(0.0))
        )

    return counts.withColumns(
        {
            "accuracy": safe_divide(tp + tn, col("row_count")),
            "precision": safe_divide(tp, tp + fp),
            "recall": safe_divide(tp, tp + fn),
            "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
        }
    )


def confusion_matrix(outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return four rows per group, one per (actual, predicted) pair, including zero counts."""
    cells = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            col(name).alias("row_count"),
        )
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return classification_metrics(outcomes, by).select(*by, inline(array(*cells)))


def roc_auc(outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact area under the ROC curve, or null if a class is absent.

    AUC is the fraction of positive-negative pairs that the scores rank correctly, with ties
    counting half. Pairs are counted without a cross join. Distinct scores are range-partitioned
    and aggregated in parallel, so no task processes all the scores of a large group.
    """
    partitioned_counts = (
        _count_by_score_level(outcomes, by, col("score"))
        .repartitionByRange(*by, "level")
        .withColumn("range", spark_partition_id())
    )
    return _compute_auc(
        _merge_level_counts(
            _merge_level_counts(partitioned_counts, [*by, "range"]), by
        ),
        by,
    )


def estimated_roc_auc(
    outcomes: DataFrame, by: Sequence[str], tolerance: float = 0.004, bins: int = 2**14
) -> DataFrame:
    """Approximate `roc_auc` within `tolerance`, using a histogram instead of sorting the scores.

    Only pairs within a bin of unequal scores can be miscounted, which bounds the error. Groups
    whose scores are too close together to meet the tolerance fall back to the exact computation.
    """
    bin_counts = _count_by_score_level(outcomes, by, floor(col("score") * bins))
    totals = materialize(_merge_level_counts(bin_counts, by))
    exceeds_tolerance = col("doubtful") / 2 > tolerance * _pair_count()
    estimates = _compute_auc(totals.filter(~exceeds_tolerance), by)
    fallback_groups = totals.filter(exceeds_tolerance).select(*by)
    if fallback_groups.isEmpty():
        return estimates
    fallback_outcomes = (
        join_on(outcomes, fallback_groups, by, "left_semi") if by else outcomes
    )
    return estimates.unionByName(roc_auc(fallback_outcomes, by))


def _pair_count() -> Column:
    return col("positives").cast("double") * col("negatives")


def _count_by_score_level(
    outcomes: DataFrame, by: Sequence[str], level: Column
) -> DataFrame:
    """Count each class per score level. Pairs within a level are ties and add 0.5 to `ordered`."""
    counts = outcomes.groupBy(*by, level.alias("level")).agg(
        count_if(col("actual") == 1).alias("positives"),
        count_if(col("actual") == 0).alias("negatives"),
        (F.min("score") < F.max("score")).alias("mixed"),
    )
    ambiguous_pairs = when(col("mixed"), _pair_count()).otherwise(0.0)
    return counts.withColumns(
        {"ordered": _pair_count() / 2, "doubtful": ambiguous_pairs}
    )


def _merge_level_counts(level_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge counts of disjoint score levels. A positive outranks all lower-level negatives."""
    lower_levels = Window.partitionBy(*keys).orderBy("level")
    lower_levels = lower_levels.rowsBetween(Window.unboundedPreceding, -1)
    negatives_below = coalesce(F.sum("negatives").over(lower_levels), lit(0))
    return (
        level_counts.withColumn(
            "ordered",
            col("ordered") + col("positives").cast("double") * negatives_below,
        )
        .groupBy(*keys)
        .agg(
            F.min("level").alias("level"),
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
        )
    )


def _compute_auc(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    auc = try_divide("ordered", _pair_count())
    return totals.select(*by, "positives", "negatives", auc.alias("auc"))
