"""Select the random forest hyperparameters and calibration method by cross-validation."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.rounding import integer_divide
from ebbtide.ml.calibration import CALIBRATORS
from ebbtide.ml.evaluation import compute_metrics_by_group
from ebbtide.ml.model import Forest, ModelSettings, TrainingSet
from ebbtide.ml.split import Split, stratified_split, with_class_rank
from ebbtide.operators.frames import union_by_name
from ebbtide.session import checkpoint, run_concurrently

HYPERPARAMETER_COLUMNS = ("trees", "depth", "min_leaf_rows", "calibration")

# Every Nth training row of a fold is used for calibration, matching the final model's 60:20 split.
_CALIBRATION_STRIDE = 4


class _Fold:
    """A cross-validation fold of the ranked labeled rows, encoded once for all candidates."""

    def __init__(
        self,
        ranked: DataFrame,
        fold_index: int,
        n_folds: int,
        base_settings: ModelSettings,
    ):
        rank = F.col("class_rank")
        split_name = (
            F.when(rank % n_folds == fold_index, "validation")
            .when(
                integer_divide(rank, n_folds) % _CALIBRATION_STRIDE == 0, "calibration"
            )
            .otherwise("fit")
        )
        with_split_name = ranked.withColumn("split_name", split_name)
        self.number = fold_index
        self.split = Split.of(with_split_name, "fit", "calibration", "validation")
        self.training_set = TrainingSet.of(self.split, base_settings)

    def predict(self, candidates: Sequence[ModelSettings]) -> DataFrame:
        """Return this fold's validation predictions for candidates that differ only in depth.

        Trees grow level by level, so the deepest forest can be truncated to obtain the others.
        """
        forest = self.training_set.grow(
            max(candidates, key=lambda settings: settings.depth)
        )
        return union_by_name(
            self._calibrated(forest, settings) for settings in candidates
        )

    def _calibrated(self, forest: Forest, settings: ModelSettings) -> DataFrame:
        """Return one candidate's validation predictions for each calibration method."""
        raw_scores = forest.vote(
            self.split.part("calibration", "validation"), settings.depth
        )
        predictions = checkpoint(
            raw_scores.selectExpr("split_name", "is_churn", "forest_prob AS churn_prob")
        )
        return union_by_name(
            calibrator.fit(predictions.filter("split_name = 'calibration'"))
            .apply(
                predictions.filter("split_name = 'validation'"),
                "churn_prob",
                "calibrated_prob",
            )
            .selectExpr(
                f"{settings.trees} AS trees",
                f"{settings.depth} AS depth",
                f"{settings.min_leaf_rows} AS min_leaf_rows",
                f"'{method}' AS calibration",
                f"{self.number} AS fold",
                "is_churn",
                "calibrated_prob AS churn_prob",
            )
            for method, calibrator in CALIBRATORS.items()
        )


def _cross_validate(
    folds: Sequence[_Fold], candidates: Sequence[ModelSettings]
) -> DataFrame:
    candidate_groups: dict[ModelSettings, list[ModelSettings]] = {}
    # Schedule the largest forests first to avoid stragglers.
    for settings in sorted(candidates, key=lambda settings: -settings.trees):
        candidate_groups.setdefault(replace(settings, depth=0), []).append(settings)
    jobs = [
        partial(fold.predict, group)
        for group, fold in product(candidate_groups.values(), folds)
    ]
    predictions = union_by_name(
        run_concurrently(folds[0].split.rows.sparkSession, *jobs)
    )
    return checkpoint(
        compute_metrics_by_group(predictions, [*HYPERPARAMETER_COLUMNS, "fold"])
        .groupBy(*HYPERPARAMETER_COLUMNS)
        .agg(
            F.sum("pairs").alias("validation_rows"),
            F.avg("brier").alias("mean_brier"),
            F.stddev("brier").alias("stddev_brier"),
            F.avg("roc_auc").alias("mean_roc_auc"),
            F.avg("average_precision").alias("mean_average_precision"),
        )
    )


def tune_hyperparameters(
    features: DataFrame,
    tree_counts: Sequence[int] = (50, 200),
    depths: Sequence[int] = (6, 18),
    leaf_sizes: Sequence[int] = (25, 50),
    n_folds: int = 3,
    base_settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Return one row per candidate, ranked by mean Brier score; ``is_selected`` marks the best.

    The Brier score rewards both ranking and calibration. The grid search tries every combination
    with both calibration methods; the default grid includes the model's default settings. Folds
    are stratified, each fits its own feature encoding, and the model's test set is excluded.
    """
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {n_folds}")
    train_rows = stratified_split(features, seed=base_settings.seed).filter(
        "split_name <> 'test'"
    )
    ranked = checkpoint(
        with_class_rank(train_rows.select(*features.columns), base_settings.seed)
    )
    folds = run_concurrently(
        features.sparkSession,
        *[
            partial(_Fold, ranked, fold_index, n_folds, base_settings)
            for fold_index in range(n_folds)
        ],
    )

    candidates = [
        replace(base_settings, trees=trees, depth=depth, min_leaf_rows=leaf_size)
        for trees, depth, leaf_size in sorted(
            set(product(tree_counts, depths, leaf_sizes))
        )
    ]
    results = _cross_validate(folds, candidates)
    rank = F.row_number().over(Window.orderBy("mean_brier", *HYPERPARAMETER_COLUMNS))
    return results.select(
        rank.alias("candidate_rank"), "*", (rank == 1).alias("is_selected")
    )
