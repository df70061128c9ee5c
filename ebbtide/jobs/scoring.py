"""Train and persist the churn model, and maintain ``customer_risk_scores``."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.jobs.reporting import log_summary, timestamp_literal
from ebbtide.ml import evaluation
from ebbtide.ml.model import (
    ChurnModel,
    ModelSettings,
    grow_forest,
    train,
    training_split,
)
from ebbtide.operators import risk
from ebbtide.operators.validation import require_no_violations, count_rows_per_key
from ebbtide.session import checkpoint, run_concurrently
from ebbtide.warehouse import Warehouse


@contextmanager
def _replacing_scores(
    warehouse: Warehouse, scored: DataFrame, scored_at: datetime | None
) -> Iterator[DataFrame]:
    scored_at_col = timestamp_literal(scored_at).alias("scored_at")
    scores_df = scored.select("msno", "churn_prob", "risk_score", scored_at_col)
    with warehouse.table("customer_risk_scores").replacing(scores_df) as staged_df:
        yield staged_df


def _validate_scores(warehouse: Warehouse, scores_df: DataFrame) -> None:
    key_counts_df = count_rows_per_key(
        {"scores": scores_df, "customers": warehouse.read("customers")}
    )
    invalid_keys_df = key_counts_df.filter("scores > 1 OR scores > customers")
    require_no_violations(
        invalid_keys_df, "scored ids that are repeated or belong to no customer"
    )
    require_no_violations(
        scores_df.filter("churn_prob IS NULL"), "customers without a probability"
    )
    log_summary(
        "score band",
        risk.summarize_bands(risk.assign_score_bands(scores_df)).orderBy("band"),
    )


def _get_latest_model_dir(warehouse: Warehouse) -> str:
    model_store = warehouse.folder("churn_model")
    return model_store.location(model_store.existing_versions()[-1].number)


def load_model(warehouse: Warehouse) -> ChurnModel:
    """Load the latest saved model version."""
    return ChurnModel.load(warehouse.spark, _get_latest_model_dir(warehouse))


def get_holdout_metrics(warehouse: Warehouse) -> DataFrame:
    """Return the holdout evaluation metrics for the latest saved model."""
    return warehouse.spark.read.parquet(f"{_get_latest_model_dir(warehouse)}/quality")


def _log_holdout_metrics(scored: DataFrame, model_dir: str) -> None:
    metrics_df = evaluation.evaluate_holdout(
        scored, scored.filter("split_name = 'test'")
    )
    metrics_df.write.parquet(f"{model_dir}/quality")
    stored_df = scored.sparkSession.read.schema(metrics_df.schema).parquet(
        f"{model_dir}/quality"
    )
    log_summary("held-out quality", stored_df)
    log_summary("held-out class", evaluation.build_classification_report(stored_df))


def _train_and_predict(
    warehouse: Warehouse, settings: ModelSettings
) -> tuple[ChurnModel, DataFrame]:
    """Train a model, reusing one forest prediction per customer for calibration and scoring."""
    features_df = warehouse.read("customer_features")
    split = training_split(features_df, settings)
    forest = grow_forest(split, settings)
    columns = ("msno", "is_churn", "split_name", "forest_prob")
    predictions_df = checkpoint(
        forest.vote(split.with_unlabeled(features_df)).select(*columns)
    )
    calibration_df = predictions_df.filter("split_name = 'calibration'")
    model = ChurnModel.calibrated_on(forest, calibration_df, settings.calibration)
    return model, model.score_votes(predictions_df).drop("forest_prob")


def _publish_model_and_scores(
    warehouse: Warehouse,
    model: ChurnModel,
    settings: ModelSettings,
    scored: DataFrame,
    scored_at: datetime | None,
) -> None:
    """Write and validate the model and scores, then commit the model before its scores."""
    with (
        _replacing_scores(warehouse, scored, scored_at) as staged_df,
        warehouse.folder("churn_model").new_version(
            notes=asdict(settings)
        ) as model_dir,
    ):
        run_concurrently(
            warehouse.spark,
            lambda: _validate_scores(warehouse, staged_df),
            lambda: model.save(warehouse.spark, model_dir),
            lambda: _log_holdout_metrics(scored, model_dir),
            lambda: log_summary("importance", model.forest.importances()),
        )


def train_and_score(
    warehouse: Warehouse,
    settings: ModelSettings = ModelSettings(),
    scored_at: datetime | None = None,
) -> DataFrame:
    """Train on ``customer_features``, log holdout metrics, and persist the model and scores.

    Returns every customer's label, split, probability and score.
    """
    model, scored_df = _train_and_predict(warehouse, settings)
    _publish_model_and_scores(warehouse, model, settings, scored_df, scored_at)
    return scored_df


def promote_if_better(
    warehouse: Warehouse,
    settings: ModelSettings = ModelSettings(),
    scored_at: datetime | None = None,
) -> DataFrame:
    """Train a challenger model and promote it only if it outperforms the production scores.

    The comparison uses the challenger's test rows that have a production score, and the decision
    is appended to ``model_promotions``. Returns every customer's label, split, prior and challenger
    probabilities, and the production probability and score after the decision.
    """
    prior_df = warehouse.read("customer_risk_scores").selectExpr(
        "msno", "churn_prob AS prior_prob"
    )
    model, scored_df = _train_and_predict(warehouse, settings)
    comparison_df = scored_df.join(prior_df, "msno", "left").selectExpr(
        "msno", "is_churn", "split_name", "prior_prob", "churn_prob AS challenger_prob"
    )
    test_df = comparison_df.filter("split_name = 'test' AND prior_prob IS NOT NULL")
    decision_df = checkpoint(evaluation.evaluate_challenger(test_df))
    if promoted := decision_df.first().promoted:
        _publish_model_and_scores(warehouse, model, settings, scored_df, scored_at)
    audit_df = decision_df.withColumn("decided_at", timestamp_literal(scored_at))
    log_summary("promotion", warehouse.table("model_promotions").append(audit_df))
    production_df = warehouse.read("customer_risk_scores").select(
        "msno", "churn_prob", "risk_score"
    )
    return comparison_df.withColumn("promoted", F.lit(promoted)).join(
        production_df, "msno", "left"
    )


def rescore(warehouse: Warehouse, scored_at: datetime | None = None) -> DataFrame:
    """Score ``customer_features`` with the latest saved model and return the score changes."""
    scores_table = warehouse.table("customer_risk_scores")
    previous_df = scores_table.read() if scores_table.exists() else None
    scored_df = load_model(warehouse).score(warehouse.read("customer_features"))
    with _replacing_scores(warehouse, scored_df, scored_at) as current_df:
        _validate_scores(warehouse, current_df)
    return risk.compare_scores(
        current_df, current_df.limit(0) if previous_df is None else previous_df
    )


def backtest(
    features_df: DataFrame,
    train_window: date,
    test_window: date,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Train on one materialized ``churn_window`` and score a later one without refitting."""

    def get_window_features(window_start: date) -> DataFrame:
        return features_df.filter(F.col("churn_window") == window_start)

    model = train(training_split(get_window_features(train_window), settings), settings)
    scored_df = model.score(get_window_features(test_window))
    predictions_df = checkpoint(scored_df.select("msno", "is_churn", "churn_prob"))
    log_summary(
        f"backtest on {test_window}", evaluation.compute_ranking_metrics(predictions_df)
    )
    return predictions_df
