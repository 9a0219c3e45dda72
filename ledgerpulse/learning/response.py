"""Response and uplift models for transactions that follow a notification."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.functions.dates import TICK, timestamp_ntz_literal
from ledgerpulse.functions.numbers import flag, ratio
from ledgerpulse.learning.features import FeatureSet, build_point_in_time_features
from ledgerpulse.learning.training import (
    DEFAULT_HOLDOUT,
    LABEL_COLUMN,
    PREDICTION_COLUMN,
    Holdout,
    SavedModel,
    build_classifier,
    evaluate_classifier,
)
from ledgerpulse.operators.joins import union_all
from ledgerpulse.operators.sequences import add_next_event_time, join_totals_as_of
from ledgerpulse.operators.skew import join_lookup
from ledgerpulse.sources.bank import Bank, Source
from ledgerpulse.sources.workspace import materialize, resolve_output_folder

RESPONSE_WINDOW = timedelta(hours=24)
# One control observation (no notification) is sampled per user in each interval of this many days.
CONTROL_INTERVAL_DAYS = 30
# Width, in percentage points, of the predicted uplift bands used for holdout evaluation.
UPLIFT_BAND_POINTS = 5


def _build_labelled_features(
    bank: Bank, observations: DataFrame, holdout: Holdout
) -> FeatureSet:
    """Add features and a label for whether a transaction followed within `RESPONSE_WINDOW`."""
    responded = flag(F.col("next_at") <= F.col("created_date") + RESPONSE_WINDOW)
    with_next_event = add_next_event_time(observations, bank.activity, bank.hot_users)
    labelled = with_next_event.withColumn(LABEL_COLUMN, responded).drop("next_at")
    examples, features = build_point_in_time_features(
        bank, materialize(labelled), holdout.end
    )
    return FeatureSet(materialize(examples), features)


def _is_label_known_by(cutoff: date) -> Column:
    """Return whether an observation's label is determined by transactions before `cutoff`."""
    return F.col("created_date") + RESPONSE_WINDOW < timestamp_ntz_literal(cutoff)


def _is_held_out(holdout: Holdout) -> Column:
    return (
        F.col("created_date") >= timestamp_ntz_literal(holdout.start)
    ) & _is_label_known_by(holdout.end)


def notification_response_model(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    holdout: Holdout = DEFAULT_HOLDOUT,
) -> DataFrame:
    """Predict the probability of a transaction within a day of each holdout notification.

    Notifications from the last day are excluded because their response window extends past the
    holdout period. Saves the `model` and the `quality` table under `output`.
    """
    bank = Bank.open(spark, source)
    output_dir = resolve_output_folder(spark, output, "notification-response")
    categorical_columns = ("reason", "channel")
    examples, features = _build_labelled_features(
        bank, bank.before(holdout.end).sends(*categorical_columns), holdout
    )
    model = SavedModel(spark, f"{output_dir}/model")
    model.train(
        build_classifier(),
        examples.where(_is_label_known_by(holdout.start)),
        features,
        categorical_columns,
    )
    scored = model.score(examples.where(_is_held_out(holdout)))
    model.report(evaluate_classifier(scored), f"{output_dir}/quality")
    return scored.select(
        "user_id",
        F.col("created_date").alias("notified_at"),
        *categorical_columns,
        F.col(LABEL_COLUMN).alias("responded"),
        F.col(PREDICTION_COLUMN).alias("response_probability"),
    )


def _sample_timestamps(users: DataFrame, until: date) -> DataFrame:
    """Sample one timestamp per user in every `CONTROL_INTERVAL_DAYS` since signup, using a hash."""
    block_seconds = CONTROL_INTERVAL_DAYS * 86_400
    last_block = F.floor(
        F.datediff(F.lit(until), "created_date") / CONTROL_INTERVAL_DAYS
    )
    offset = F.col("block") * block_seconds + F.pmod(
        F.xxhash64("user_id", "block"), block_seconds
    )
    sample_time = F.col("created_date") + F.lit(timedelta(seconds=1)) * offset
    return (
        users.where(last_block >= 0)
        .withColumn("block", F.explode(F.sequence(F.lit(0), last_block)))
        .select("user_id", sample_time.alias("created_date"))
        .where(F.col("created_date") < timestamp_ntz_literal(until))
    )


def build_treatment_control_samples(bank: Bank, until: date) -> DataFrame:
    """Build comparable treatment (`notified` = 1) and control (0) observations before `until`.

    Keeps observations with no other notification within a day on either side, for users present in
    both arms. Each user's two arms have equal total `weight`, so differences in how often users
    were notified do not bias the comparison.
    """
    history = bank.before(until)
    hot_users = bank.hot_users
    event_time = F.col("created_date")
    sends = materialize(history.sends())
    signups = history.users.select("user_id", event_time.alias("joined_at"))
    sends_since_signup = join_lookup(sends, signups, hot_users, "inner").where(
        event_time >= F.col("joined_at")
    )
    arms = _sample_timestamps(history.users, until), sends_since_signup.drop(
        "joined_at"
    )
    observations = union_all(
        arm.withColumn("notified", F.lit(n)) for n, arm in enumerate(arms)
    )

    window_bounds = F.create_map(
        F.lit(1),
        event_time - RESPONSE_WINDOW,
        F.lit(-1),
        event_time + RESPONSE_WINDOW + TICK,
    )
    deltas = sends.select(
        "user_id", F.explode(window_bounds).alias("nearby", "created_date")
    )
    with_counts = join_totals_as_of(observations, deltas, {"nearby": F.sum}, hot_users)
    isolated = materialize(
        with_counts.where(F.zeroifnull("nearby") == F.col("notified")).drop("nearby")
    )
    propensities = isolated.groupBy("user_id").agg(F.avg("notified").alias("share"))
    samples = join_lookup(
        isolated, propensities.where("share > 0 AND share < 1"), hot_users, "inner"
    )
    return samples.withColumn("weight", F.abs(F.col("notified") - F.col("share"))).drop(
        "share"
    )


def _add_treatment_features(feature_set: FeatureSet, treatment: Column) -> FeatureSet:
    """Add the treatment indicator and its feature interactions, so the effect can vary by user."""
    terms = {"treatment": treatment}
    terms |= {
        f"treatment_{name}": treatment * F.col(name) for name in feature_set.features
    }
    return FeatureSet(
        feature_set.rows.withColumns(terms), [*feature_set.features, *terms]
    )


def _evaluate_uplift(scored: DataFrame) -> DataFrame:
    """Compute observed uplift (treatment minus control response rate) per predicted uplift band."""

    def response_rate(in_arm: Column) -> Column:
        weight = F.when(in_arm, F.col("weight"))
        return ratio(F.sum(weight * F.col(LABEL_COLUMN)), F.sum(weight))

    is_notified = F.col("notified") == 1
    band = (
        F.floor(F.col("uplift") * 100 / UPLIFT_BAND_POINTS) * UPLIFT_BAND_POINTS / 100
    )
    return scored.groupBy(band.alias("uplift_from")).agg(
        F.count_if(is_notified).alias("nb_notified"),
        F.count_if(~is_notified).alias("nb_quiet"),
        F.avg("uplift").alias("predicted_uplift"),
        (response_rate(is_notified) - response_rate(~is_notified)).alias(
            "observed_uplift"
        ),
    )


def notification_uplift(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    holdout: Holdout = DEFAULT_HOLDOUT,
    min_uplift: float = 0.02,
) -> DataFrame:
    """Estimate each user's uplift from a notification sent at the end of the holdout period.

    Trains a single model (an S-learner) on `build_treatment_control_samples` to predict the
    probability of a transaction within a day, then scores each user with and without a
    notification. Notifications were not randomised, so the difference is causal only to the extent
    that the features explain treatment assignment; `campaign_readout` can confirm it.

    Saves the `model` and the `quality` table under `output`.
    """
    bank = Bank.open(spark, source)
    output_dir = resolve_output_folder(spark, output, "notification-uplift")
    notified = F.col("notified")
    users_to_score = bank.users.select(
        "user_id", timestamp_ntz_literal(holdout.end).alias("created_date")
    )
    observations = union_all(
        [build_treatment_control_samples(bank, holdout.end), users_to_score]
    )
    examples, features = _build_labelled_features(bank, observations, holdout)

    model = SavedModel(spark, f"{output_dir}/model")
    training_set = FeatureSet(
        examples.where(_is_label_known_by(holdout.start)), features
    )
    # Few features modify the treatment effect, so use lasso to zero out the other interactions.
    lasso = build_classifier().setElasticNetParam(1.0).setWeightCol("weight")
    model.train(lasso, *_add_treatment_features(training_set, notified))

    scored = examples.where(_is_held_out(holdout) | notified.isNull())
    for treatment, name in enumerate(["baseline_probability", "notified_probability"]):
        counterfactual = _add_treatment_features(
            FeatureSet(scored, features), F.lit(treatment)
        )
        scored = model.score(counterfactual.rows).withColumnRenamed(
            PREDICTION_COLUMN, name
        )
    scored = scored.withColumn(
        "uplift", F.col("notified_probability") - F.col("baseline_probability")
    )

    model.report(
        _evaluate_uplift(scored.where(notified.isNotNull())), f"{output_dir}/quality"
    )
    return scored.where(notified.isNull()).select(
        "user_id",
        "baseline_probability",
        "notified_probability",
        "uplift",
        (F.col("uplift") >= min_uplift).alias("should_notify"),
    )
