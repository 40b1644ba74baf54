"""One-hour-ahead forecasts of an artist's share total and probability of charting."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    exp,
    expm1,
    first,
    forall,
    greatest,
    lag,
    lead,
    least,
    lit,
    log1p,
    posexplode,
    sequence,
    sqrt,
    timestamp_seconds,
    try_divide,
    when,
)

from tunetally.functions.times import HOUR, to_epoch_seconds, period_index
from tunetally.models.evaluation import EvaluationResult, build_score_report
from tunetally.operators.leaderboard import compute_artist_totals
from tunetally.operators.ranking import get_top_k_per_group
from tunetally.settings import CHART_LENGTH
from tunetally.sources.workspace import materialize

# Lookback windows for artist features, in hours relative to the target hour.
_LOOKBACKS = {
    "last_hour": (-1, -1),
    "last_3_hours": (-3, -1),
    "last_8_hours": (-8, -1),
    "yesterday": (-25, -23),
    "ever": (Window.unboundedPreceding, -1),
}
_DETAILED_HOURS = 25
_RIDGE_PENALTY = 0.001


@dataclass(frozen=True)
class TrainTestSplit:
    """A time-based split: train on the hours before ``cut_off`` and test on the ``test_hours`` starting at it.

    Training uses all earlier hours unless ``training_hours`` limits it to that many of the most recent ones.
    """

    cut_off: datetime
    training_hours: int | None = None
    test_hours: int = 12

    @property
    def first_test_hour(self) -> int:
        return to_epoch_seconds(self.cut_off) // HOUR


def forecast_totals(shares: DataFrame, split: TrainTestSplit) -> EvaluationResult:
    """Forecast each test hour's total, one hour ahead, for every artist seen before the cut-off.

    The model is a log-scale ridge regression on the activity levels from each lookback window. The baseline
    repeats the previous hour's total.
    """
    log_levels = [log1p(f"level_{name}") for name in _LOOKBACKS]
    features = [*log_levels, *(level * level for level in log_levels)]
    examples = materialize(
        _build_activity_features(_aggregate_hourly(shares, split), split)
        .filter(col("first_hour") < split.first_test_hour)
        .select(
            "artist", "hour", "actual", "last_hour", array(*features).alias("features")
        )
    )
    training, test = _split_train_test(
        examples.withColumn("label", log1p("actual")), split
    )
    predicted = col("last_hour").cast("double")
    if _has_distinct_labels(training):
        log_prediction = _linear_score(
            LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(training)
        )
        # Cap the forecast, since an artist has at most one row per second.
        predicted = expm1(least(greatest(log_prediction, lit(0.0)), log1p(lit(HOUR))))
    scored = test.withColumn("predicted", predicted)

    def rmsle(prediction_col: str) -> Column:
        return sqrt(avg(F.pow(log1p(prediction_col) - col("label"), 2)))

    return EvaluationResult(
        scored.select("artist", _hour_start(), "actual", "predicted"),
        build_score_report(
            scored,
            "root mean squared log error",
            rmsle("predicted"),
            rmsle("last_hour"),
        ),
    )


def predict_chart(
    shares: DataFrame, split: TrainTestSplit, k: int = CHART_LENGTH
) -> EvaluationResult:
    """Predict the probability that an artist shared in one hour ranks in the top ``k`` in the next.

    The model is a logistic regression on the artist's activity levels relative to the previous chart's lowest
    total, and on how often it has charted recently. The baseline predicts an unchanged chart.
    """
    hourly = _aggregate_hourly(shares, split)
    # Small enough to broadcast: at most ``k`` artists for each hour of the split.
    charts = (
        get_top_k_per_group(hourly, ["hour"], k)
        .groupBy("hour")
        .agg(
            collect_list("artist").alias("chart"), F.min("total_count").alias("lowest")
        )
    )
    window = Window.partitionBy("artist").orderBy("hour")
    charted = col("charted").cast("double")
    margins = [
        log1p(f"level_{name}") - log1p(lag("lowest").over(window))
        for name in _LOOKBACKS
    ]
    chart_rates = [
        F.sum(charted).over(window.rangeBetween(-hours, -1)) / hours
        for hours in (1, 3, 8)
    ]
    examples = materialize(
        _build_activity_features(hourly, split)
        .join(broadcast(charts), "hour", "left")
        .withColumn("charted", array_contains("chart", col("artist")).eqNullSafe(True))
        .withColumns(
            {
                "charted_before": lag("charted").over(window),
                "features": array(*margins, *chart_rates),
            }
        )
        .filter((col("last_hour") > 0) & col("charted_before").isNotNull())
        .select("artist", "hour", "charted_before", "charted", "features")
    )
    training, test = _split_train_test(examples.withColumn("label", charted), split)
    probability = col("charted_before").cast("double")
    if _has_distinct_labels(training):
        log_odds = _linear_score(
            LogisticRegression(regParam=_RIDGE_PENALTY, maxIter=30, tol=1e-5).fit(
                training
            )
        )
        probability = 1 / (1 + exp(-log_odds))
    predictions = test.select(
        "artist",
        _hour_start(),
        "charted_before",
        "charted",
        probability.alias("probability"),
    )

    def brier_score(probability_col: str) -> Column:
        return avg(F.pow(col(probability_col).cast("double") - charted, 2))

    report = build_score_report(
        predictions,
        "Brier score",
        brier_score("probability"),
        brier_score("charted_before"),
    )
    return EvaluationResult(predictions, report)


def _aggregate_hourly(shares: DataFrame, split: TrainTestSplit) -> DataFrame:
    """Compute totals per artist and hour, collapsing any history not needed at hourly granularity into one bucket."""
    hour = period_index("created_at", HOUR)
    if split.training_hours is not None:
        hour = greatest(
            hour,
            lit(split.first_test_hour - split.training_hours - _DETAILED_HOURS - 1),
        )
    return materialize(
        compute_artist_totals(
            shares.filter(hour < split.first_test_hour + split.test_hours),
            hour.alias("hour"),
        )
    )


def _build_activity_features(hourly: DataFrame, split: TrainTestSplit) -> DataFrame:
    """Build one row per artist and hour, from the artist's first hour on, with the ``actual`` total and a ``level``
    per lookback window: the artist's fraction of traffic in that window times the previous hour's overall traffic.

    Levels use earlier hours only and are null in an artist's first hour. The rows per artist and the traffic
    table scale with the number of hours covered (under 9,000 a year), not with the number of shares.
    """
    last_test_hour = split.first_test_hour + split.test_hours - 1

    def with_lookbacks(totals: DataFrame) -> DataFrame:
        window = Window.partitionBy("artist").orderBy("hour")
        # Fill gaps by expanding each row to cover the inactive hours that follow it.
        spans = totals.select(
            "artist",
            "total_count",
            first("hour").over(window).alias("first_hour"),
            sequence(
                "hour", lead("hour", 1, last_test_hour + 1).over(window) - 1
            ).alias("hours"),
        )
        hours = spans.select("*", posexplode("hours").alias("silence", "hour"))
        actual = when(col("silence") == 0, col("total_count")).otherwise(0)
        dense = hours.select("artist", "first_hour", "hour", actual.alias("actual"))
        return dense.withColumns(
            {
                name: F.sum("actual").over(window.rangeBetween(*bounds))
                for name, bounds in _LOOKBACKS.items()
            }
        )

    global_totals = hourly.groupBy("hour").agg(
        lit("").alias("artist"), F.sum("total_count").alias("total_count")
    )
    traffic = with_lookbacks(global_totals).select(
        "hour", *(col(name).alias(f"all_{name}") for name in _LOOKBACKS)
    )

    def ratio(name: str) -> Column:
        return try_divide(coalesce(name, col("ever") * 0), col(f"all_{name}"))

    levels = {
        f"level_{name}": coalesce(ratio(name), ratio("ever")) * col("all_last_hour")
        for name in _LOOKBACKS
    }
    return with_lookbacks(hourly).join(broadcast(traffic), "hour").withColumns(levels)


def _split_train_test(
    examples: DataFrame, split: TrainTestSplit
) -> tuple[DataFrame, DataFrame]:
    """Return the training set, with features as a vector, and the test set. Rows with null features are dropped."""
    valid = examples.filter(forall("features", lambda feature: feature.isNotNull()))
    test_start = split.first_test_hour
    training = valid.filter(col("hour") < test_start)
    if split.training_hours is not None:
        training = training.filter(col("hour") >= test_start - split.training_hours)
    return training.withColumn("features", array_to_vector("features")), valid.filter(
        col("hour") >= test_start
    )


def _linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return the model's linear predictor as a column expression that Spark compiles with the rest of the query."""
    terms = (
        col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))


def _has_distinct_labels(training: DataFrame) -> bool:
    """Check for at least two distinct labels. With fewer, no model can be fit and callers fall back to the baseline."""
    return bool(training.agg(F.min("label") < F.max("label")).first()[0])


def _hour_start() -> Column:
    return timestamp_seconds(col("hour") * HOUR).alias("hour_start")
