"""Model training, persistence and evaluation on an out-of-time holdout period."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel, Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.functions.numbers import ratio, sum_or_zero
from ledgerpulse.operators.ranking import add_cumulative_counts
from ledgerpulse.sources.files import Journal
from ledgerpulse.sources.tables import store

LABEL_COLUMN = "label"
PREDICTION_COLUMN = "prediction"

# Categorical features are hashed into this many buckets, so unseen values need no special handling.
CATEGORY_SLOTS = 512
# Number of bins used to rank probabilities. Each is sorted independently; the ranking is exact.
PROBABILITY_BINS = 10_000


@dataclass(frozen=True)
class Holdout:
    """An evaluation period of `days` days from `start`, which must be excluded from training."""

    start: date = date(2019, 3, 17)
    days: int = 60

    @property
    def end(self) -> date:
        """The exclusive end date of the period."""
        return self.start + timedelta(days=self.days)


DEFAULT_HOLDOUT = Holdout()


def build_classifier() -> LogisticRegression:
    """Build a lightly regularised logistic regression, which yields calibrated probabilities."""
    return LogisticRegression(family="binomial", regParam=0.003, maxIter=50, tol=1e-4)


class SavedModel:
    """The latest model version saved under `path`. Earlier versions are retained."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._journal = Journal(spark, f"{path}/_journal")

    def train(
        self,
        estimator: Predictor,
        train_df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str] = (),
    ) -> None:
        """Fit and save a pipeline that predicts `label`. With no training rows, it predicts 0."""
        stages, input_cols = [], list(numeric_cols)
        if categorical_cols:
            hasher = FeatureHasher(
                numFeatures=CATEGORY_SLOTS, inputCols=list(categorical_cols)
            )
            stages = [hasher.setOutputCol("hashed")]
            input_cols = [*numeric_cols, "hashed"]
        stages += [
            VectorAssembler(inputCols=input_cols, outputCol="features"),
            estimator,
        ]
        num_examples = train_df.count()
        if not num_examples:
            stages = [
                SQLTransformer(
                    statement=f"SELECT *, 0D AS {PREDICTION_COLUMN} FROM __THIS__"
                )
            ]
        folder = uuid.uuid4().hex
        Pipeline(stages=stages).fit(train_df).save(f"{self._path}/{folder}")
        self._journal.add(
            {
                "folder": folder,
                "features": [*numeric_cols, *categorical_cols],
                "examples": num_examples,
            }
        )

    def report(self, metrics: DataFrame, path: str) -> None:
        """Save evaluation metrics, adding the training set size (possibly 0) as `nb_examples`."""
        num_examples = F.lit(self._journal.latest["examples"]).cast("long")
        store(metrics.withColumn("nb_examples", num_examples), path)

    def score(self, df: DataFrame) -> DataFrame:
        """Load the model and add `prediction`; for a classifier, the probability of label 1."""
        if not self._journal.latest:
            raise FileNotFoundError(f"no model has been trained at {self._path}")
        model = PipelineModel.load(f"{self._path}/{self._journal.latest['folder']}")
        scored = model.transform(df)
        if "probability" in scored.columns:
            scored = scored.withColumn(
                PREDICTION_COLUMN, vector_to_array(F.col("probability"))[1]
            )
        return scored.select(*df.columns, PREDICTION_COLUMN)


def evaluate_classifier(scored: DataFrame) -> DataFrame:
    """Return one row with the row count, positive `label` rate, mean `prediction` and ROC AUC."""
    label = F.col(LABEL_COLUMN)
    positives = F.col("positives")
    negatives = F.col("negatives")
    counts_by_score = scored.groupBy(PREDICTION_COLUMN).agg(
        F.sum(label).cast("double").alias("positives"),
        F.sum(1 - label).cast("double").alias("negatives"),
        F.sum(PREDICTION_COLUMN).alias("expected"),
    )
    num_rows = sum_or_zero(positives + negatives)
    concordant_pairs = F.sum(positives * (F.col("below") + negatives / 2))
    score_bin = F.floor(F.col(PREDICTION_COLUMN) * PROBABILITY_BINS)
    return add_cumulative_counts(
        counts_by_score, [], [PREDICTION_COLUMN], score_bin, weight="negatives"
    ).agg(
        num_rows.cast("long").alias("nb_rows"),
        ratio(F.sum(positives), num_rows).alias("true_rate"),
        ratio(F.sum("expected"), num_rows).alias("mean_probability"),
        ratio(concordant_pairs, F.sum(positives) * F.sum(negatives)).alias(
            "area_under_roc"
        ),
    )


def evaluate_regression(scored: DataFrame, label_col: str) -> DataFrame:
    """Return one row with the row count, the MAE of `prediction` and the MAE of a zero baseline."""
    return scored.agg(
        F.count("*").alias("nb_rows"),
        F.avg(F.abs(F.col(PREDICTION_COLUMN) - F.col(label_col))).alias(
            "mean_absolute_error"
        ),
        F.avg(F.abs(label_col)).alias("error_of_predicting_zero"),
    )
