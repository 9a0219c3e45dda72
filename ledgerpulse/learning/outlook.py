"""Per-user predictions of churn, spend and plan upgrades over the coming weeks.

Each job builds features at the start of every earlier period, trains on those periods' outcomes,
and scores users at the start of the holdout period. It saves the `model` and a `quality` table of
holdout metrics under `output`.
"""

from datetime import date

from pyspark.ml import Predictor
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.functions.bands import plan_tier
from ledgerpulse.functions.numbers import flag, sum_money
from ledgerpulse.learning.features import build_daily_features
from ledgerpulse.learning.training import (
    DEFAULT_HOLDOUT,
    LABEL_COLUMN,
    PREDICTION_COLUMN,
    Holdout,
    SavedModel,
    build_classifier,
    evaluate_classifier,
    evaluate_regression,
)
from ledgerpulse.operators.plan_periods import build_plan_history
from ledgerpulse.sources.bank import Bank, Source
from ledgerpulse.sources.workspace import materialize, resolve_output_folder

KEY_COLUMNS = ["user_id", "day"]
# The regression target is this root of spend, which extrapolates more stably than a logarithm.
SPEND_ROOT = 4


def _period_starts(bank: Bank, holdout: Holdout) -> list[date]:
    """Return the start dates of the holdout and all earlier equal-length periods with activity."""
    periods = bank.activity.select(
        _period_start_column("created_date", holdout)
    ).distinct()
    training_periods = periods.where(F.col("day") < holdout.start).collect()
    return [holdout.start, *sorted((row.day for row in training_periods), reverse=True)]


def _period_start_column(time_column: str, holdout: Holdout) -> Column:
    start = F.lit(holdout.start)
    period_index = F.floor(F.datediff(time_column, start) / holdout.days).cast("int")
    return F.date_add(start, period_index * holdout.days).alias("day")


def _spend_by_period(bank: Bank, holdout: Holdout) -> DataFrame:
    by_period = bank.activity.groupBy(
        "user_id", _period_start_column("created_date", holdout)
    )
    return by_period.agg(sum_money("amount_usd").alias("actual_amount"))


def _train_and_score(
    estimator: Predictor,
    examples: DataFrame,
    features: list[str],
    holdout: Holdout,
    output_dir: str,
) -> DataFrame:
    examples = materialize(examples)
    model = SavedModel(examples.sparkSession, f"{output_dir}/model")
    model.train(estimator, examples.where(F.col("day") < holdout.start), features)
    return model.score(examples.where(F.col("day") == holdout.start))


def _save_metrics(metrics: DataFrame, output_dir: str) -> None:
    SavedModel(metrics.sparkSession, f"{output_dir}/model").report(
        metrics, f"{output_dir}/quality"
    )


def churn_prediction(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    holdout: Holdout = DEFAULT_HOLDOUT,
) -> DataFrame:
    """Predict the probability of no holdout activity for users active in the previous period."""
    bank = Bank.open(spark, source)
    output_dir = resolve_output_folder(spark, output, "churn-prediction")
    users, features = build_daily_features(bank, _period_starts(bank, holdout))
    examples = (
        users.where(F.col("idle_days") <= holdout.days)
        .join(_spend_by_period(bank, holdout), KEY_COLUMNS, "left")
        .withColumn(LABEL_COLUMN, flag(F.isnull("actual_amount")))
    )
    scored = _train_and_score(
        build_classifier(), examples, features, holdout, output_dir
    )
    _save_metrics(evaluate_classifier(scored), output_dir)
    return scored.select("user_id", LABEL_COLUMN, PREDICTION_COLUMN).toDF(
        "user_id", "went_silent", "churn_probability"
    )


def future_spend_model(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    holdout: Holdout = DEFAULT_HOLDOUT,
) -> DataFrame:
    """Predict each user's typical holdout spend, alongside their actual completed spend."""
    bank = Bank.open(spark, source)
    output_dir = resolve_output_folder(spark, output, "future-spend")
    users, features = build_daily_features(bank, _period_starts(bank, holdout))
    examples = (
        users.join(_spend_by_period(bank, holdout), KEY_COLUMNS, "left")
        .fillna({"actual_amount": 0})
        .withColumn(
            LABEL_COLUMN, F.greatest("actual_amount", F.lit(0)) ** (1 / SPEND_ROOT)
        )
    )
    estimator = LinearRegression(solver="normal", regParam=0.001)
    root_predictions = _train_and_score(
        estimator, examples, features, holdout, output_dir
    )
    scored = root_predictions.withColumn(
        PREDICTION_COLUMN, F.greatest(PREDICTION_COLUMN, F.lit(0)) ** SPEND_ROOT
    )
    _save_metrics(evaluate_regression(scored, "actual_amount"), output_dir)
    return scored.select(
        "user_id", "actual_amount", F.col(PREDICTION_COLUMN).alias("predicted_amount")
    )


def _build_upgrade_labels(
    bank: Bank, holdout: Holdout, period_starts: list[date]
) -> DataFrame:
    """Label users on the lowest tier just before each period by whether they upgraded during it."""
    plan_history = build_plan_history(bank.users, bank.table("user_updates"))
    tier = plan_tier(F.col("plan"))
    period_start = F.col("day").cast("timestamp_ntz")
    plan_started = F.isnull("valid_from") | (F.col("valid_from") < period_start)
    plan_not_ended = F.isnull("valid_to") | (F.col("valid_to") >= period_start)
    starts_in_period = _period_start_column("valid_from", holdout) == F.col("day")
    return (
        plan_history.withColumn("day", F.explode(F.lit(period_starts)))
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.bool_or((tier == 1) & plan_started & plan_not_ended).alias("eligible"),
            F.max(flag((tier > 1) & starts_in_period)).alias(LABEL_COLUMN),
        )
        .where("eligible")
    )


def plan_upgrade_model(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    holdout: Holdout = DEFAULT_HOLDOUT,
) -> DataFrame:
    """Predict the probability that each standard-plan user upgrades in the holdout period."""
    bank = Bank.open(spark, source)
    output_dir = resolve_output_folder(spark, output, "plan-upgrades")
    period_starts = _period_starts(bank, holdout)
    users, features = build_daily_features(bank, period_starts)
    examples = users.join(
        _build_upgrade_labels(bank, holdout, period_starts), KEY_COLUMNS
    )
    scored = _train_and_score(
        build_classifier(), examples, features, holdout, output_dir
    )
    _save_metrics(evaluate_classifier(scored), output_dir)
    return scored.select("user_id", LABEL_COLUMN, PREDICTION_COLUMN).toDF(
        "user_id", "upgraded", "upgrade_probability"
    )
