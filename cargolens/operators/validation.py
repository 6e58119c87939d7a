"""Cross-validation, hyperparameter search and backtesting on held-out data."""

import datetime
import itertools
import random
import statistics
from collections import ChainMap, defaultdict
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cargolens.functions.dates import format_year_month
from cargolens.functions.draws import DEFAULT_SEED
from cargolens.operators.evaluation import classification_metrics, roc_auc
from cargolens.operators.model import (
    BoostingSettings,
    DelayModel,
    TrainingSet,
    fit_delay_model,
)
from cargolens.operators.sampling import NUM_FOLDS, ClassSizes
from cargolens.schemas import BOOLEAN, DOUBLE, INT, build_schema
from cargolens.session import cached, run_concurrently, create_small_dataframe
from cargolens.sources.scratch import materialize

# Candidate values for the hyperparameter search.
SEARCH_SPACE = {
    "trees": (500, 700, 1000),
    "max_depth": (6, 8, 10),
    "learning_rate": (0.01, 0.03, 0.05),
    "subsample": (0.5, 0.6, 0.7),
    "feature_share": (0.3, 0.4),
    "min_leaf_rows": (1, 3),
}
REPORTED_SETTINGS = {
    "trees": INT,
    "max_depth": INT,
    "learning_rate": DOUBLE,
    "subsample": DOUBLE,
    "feature_share": DOUBLE,
}


@dataclass(frozen=True)
class RandomSearchConfig:
    """Configuration for a seeded random search. `parallelism` is the number of concurrent fits.

    With `max_rows`, each fit uses a sample of about that many rows. Scoring always uses all rows.
    """

    space: Mapping[str, Sequence[float]] = field(default_factory=lambda: SEARCH_SPACE)
    candidates: int = 50
    folds: int = NUM_FOLDS
    seed: int = DEFAULT_SEED
    parallelism: int = 4
    max_rows: int | None = None

    def draw(self) -> list[BoostingSettings]:
        """Sample candidates from the search space without replacement."""
        grid = list(itertools.product(*self.space.values()))
        sampled = random.Random(self.seed).sample(grid, min(self.candidates, len(grid)))
        return [
            BoostingSettings(**dict(zip(self.space, c)), seed=self.seed)
            for c in sampled
        ]


# A reduced search for quick experiments, with a hundredth of the trees and half the depth.
QUICK_SEARCH = RandomSearchConfig(
    space={**SEARCH_SPACE, "trees": (5, 7, 10), "max_depth": (3, 4, 5)},
    candidates=2,
    folds=2,
)


@dataclass(frozen=True)
class Trial:
    """A candidate's hyperparameters and its F1 score for the delayed class on each fold."""

    settings: BoostingSettings
    f1_by_fold: Sequence[float]

    @property
    def mean_f1(self) -> float:
        return statistics.fmean(self.f1_by_fold)


def get_training_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter(col("subset") == "train")


def get_test_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter(col("subset") == "test")


def cross_validate(train_df: DataFrame, config: RandomSearchConfig) -> list[Trial]:
    """Score every candidate on each held-out `fold`, after fitting it on the other folds.

    Each fold's training set is built once. Candidates that differ only in their number of trees
    share a single fit: the largest model is trained and then truncated for the others.
    """
    spark = train_df.sparkSession
    folds = range(config.folds)
    candidates = config.draw()
    candidate_groups = defaultdict(list)
    for candidate in sorted(candidates, key=lambda settings: -settings.trees):
        candidate_groups[replace(candidate, trees=0)].append(candidate)

    def build_training_set(fold: int) -> TrainingSet:
        return TrainingSet.of(
            train_df.filter(col("fold") != fold), max_rows=config.max_rows
        )

    def compute_f1(model: DelayModel, fold: int) -> float:
        predictions_df = model.outcomes(train_df.filter(col("fold") == fold))
        return classification_metrics(predictions_df, by=[]).first()["f1"] or 0.0

    def fit_and_score(
        group: Sequence[BoostingSettings], fold: int
    ) -> dict[tuple, float]:
        largest_model = training_sets[fold].fit(group[0])
        return {
            (c, fold): compute_f1(largest_model.first_trees(c.trees), fold)
            for c in group
        }

    training_sets = run_concurrently(
        spark, [partial(build_training_set, fold) for fold in folds]
    )
    with ExitStack() as stack:
        for training_set in training_sets:
            stack.enter_context(cached(training_set.examples))
        tasks = [
            partial(fit_and_score, group, fold)
            for fold in folds
            for group in candidate_groups.values()
        ]
        scores = ChainMap(*run_concurrently(spark, tasks, config.parallelism))
    return [Trial(c, [scores[c, fold] for fold in folds]) for c in candidates]


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest mean F1. Ties resolve to the earliest trial."""
    return max(trials, key=lambda trial: trial.mean_f1)


def build_trial_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Build a table of cross-validation results with one row per candidate and fold."""
    best_trial = select_best_trial(trials)
    rows = [
        (
            index,
            fold,
            *get_reported_settings(trial.settings).values(),
            f1,
            trial.mean_f1,
            trial is best_trial,
        )
        for index, trial in enumerate(trials)
        for fold, f1 in enumerate(trial.f1_by_fold)
    ]
    schema = build_schema(
        candidate=INT,
        fold=INT,
        **REPORTED_SETTINGS,
        f1=DOUBLE,
        mean_f1=DOUBLE,
        best=BOOLEAN
    )
    return create_small_dataframe(spark, rows, schema)


def get_reported_settings(settings: BoostingSettings) -> dict[str, float]:
    return {name: getattr(settings, name) for name in REPORTED_SETTINGS}


def compute_loss_curve(model: DelayModel, split_df: DataFrame) -> DataFrame:
    """Compute log loss per boosting round: class-weighted for training, unweighted for test."""
    spark = split_df.sparkSession
    train_df = get_training_rows(split_df)
    train_losses, test_losses = run_concurrently(
        spark,
        [
            lambda: model.log_losses(train_df, ClassSizes.of(train_df).weight()),
            lambda: model.log_losses(get_test_rows(split_df), lit(1.0)),
        ],
    )
    best_index = test_losses.index(min(test_losses))
    rows = [
        (i + 1, *losses, i == best_index)
        for i, losses in enumerate(zip(train_losses, test_losses))
    ]
    schema = build_schema(round=INT, train_loss=DOUBLE, test_loss=DOUBLE, best=BOOLEAN)
    return create_small_dataframe(spark, rows, schema)


def backtest(
    labelled_df: DataFrame, cutoff: datetime.date, settings: BoostingSettings
) -> DataFrame:
    """Train on shipments before `cutoff`, and evaluate by month on those from that date onward.

    This is how the model is used in practice, so it shows drift that a random split hides.
    """
    shipping_date = col("shipping_date_parsed")
    model = fit_delay_model(labelled_df.filter(shipping_date < cutoff), settings)
    predictions_df = model.outcomes(labelled_df.filter(shipping_date >= cutoff))
    month = format_year_month("shipping_date_parsed").alias("month")
    scores_df = materialize(predictions_df.select(month, "score", "actual"))
    return (
        classification_metrics(scores_df, ["month"])
        .join(roc_auc(scores_df, ["month"]), "month")
        .select(
            "month",
            "row_count",
            col("positives").alias("delayed"),
            "tp",
            "fp",
            "accuracy",
            "f1",
            col("auc").alias("roc_auc"),
        )
    )
