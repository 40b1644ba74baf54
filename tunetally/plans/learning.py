"""Model training jobs. Evaluation metrics and results are logged and written to the output directory."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tunetally.models.automation import classify_accounts
from tunetally.models.evaluation import EvaluationResult
from tunetally.models.hourly import TrainTestSplit, forecast_totals, predict_chart
from tunetally.models.promotion import detect_promotion
from tunetally.models.recommendations import recommend
from tunetally.models.rhythms import cluster_rhythms
from tunetally.operators.shares import extract_account_shares
from tunetally.plans.common import resolve_output_folder
from tunetally.sources.tables import Tables
from tunetally.sources.versions import publish

HOURLY_CUT_OFF = datetime(2024, 3, 1, 12, tzinfo=UTC)
RECOMMENDATION_CUT_OFF = datetime(2024, 3, 1, 18, tzinfo=UTC)

_log = logging.getLogger(__name__)


def _report_and_get_predictions(result: EvaluationResult, output_dir: str) -> DataFrame:
    report = publish(result.report, f"{output_dir}/report", "json").first()
    _log.info("%s: model %s, baseline %s (saved in %s/report)", *report, output_dir)
    return result.predictions


def forecast_artist_hours(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut_off: datetime = HOURLY_CUT_OFF,
) -> DataFrame:
    """Train a model to forecast each artist's next hourly total, and evaluate it on the 12 hours from the cut-off."""
    result = forecast_totals(
        Tables(spark, data_dir).stored_shares, TrainTestSplit(cut_off)
    )
    return _report_and_get_predictions(result, resolve_output_folder(spark, output))


def predict_chart_entries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut_off: datetime = HOURLY_CUT_OFF,
    training_hours: int | None = None,
) -> DataFrame:
    """Predict each artist's probability of ranking in the next hour's top 20, evaluating from the cut-off onward.

    The classifier is trained on all earlier hours, or on the latest ``training_hours`` of them if set.
    """
    result = predict_chart(
        Tables(spark, data_dir).stored_shares, TrainTestSplit(cut_off, training_hours)
    )
    return _report_and_get_predictions(result, resolve_output_folder(spark, output))


def recommend_artists(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut_off: datetime = RECOMMENDATION_CUT_OFF,
) -> DataFrame:
    """Recommend ten new artists to each account, and evaluate the recommendations against its later shares."""
    tables = Tables(spark, data_dir)
    result = recommend(
        extract_account_shares(tables.posts, tables.track_catalog), cut_off
    )
    return _report_and_get_predictions(result, resolve_output_folder(spark, output))


def cluster_artist_rhythms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artists by their time-of-day share distribution to distinguish regional audiences."""
    return cluster_rhythms(Tables(spark, data_dir).stored_shares)


def detect_coordinated_sharing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag automated and coordinated accounts, and compare the all-time top 20 with and without them."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    result = detect_promotion(
        extract_account_shares(tables.posts, tables.track_catalog)
    )
    publish(result.accounts, f"{output_dir}/flagged_accounts")
    _log.info(
        "Accounts beyond %s are saved in %s/flagged_accounts", result.limits, output_dir
    )
    return result.leaderboard


def classify_automated_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier on moderator labels to predict the probability that each campaign account is automated."""
    tables = Tables(spark, data_dir)
    result = classify_accounts(
        extract_account_shares(tables.campaign_posts, tables.track_catalog),
        tables.account_labels,
    )
    return _report_and_get_predictions(result, resolve_output_folder(spark, output))
