"""Churn driver analysis using logistic regression odds ratios."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.functions.bands import plan_tier
from ledgerpulse.functions.dates import days_between
from ledgerpulse.functions.numbers import clamp, flag
from ledgerpulse.learning.features import account_features
from ledgerpulse.plans.customers import Customers
from ledgerpulse.settings import DEFAULT_DATES, ReportingDates
from ledgerpulse.sources.bank import Source
from ledgerpulse.sources.workspace import materialize, create_small_dataframe

MAX_NEWTON_STEPS = 100


def fit_ridge_logistic(
    df: DataFrame, label_column: str, features: Sequence[str]
) -> np.ndarray:
    """Fit an L2-regularised logistic regression and return the intercept and coefficients.

    Maximises the log-likelihood minus half the sum of squared coefficients; the intercept is not
    penalised. With so few features, Newton's method reaches full precision in about seven passes
    over the data, while MLlib's gradient method takes over a hundred to get close.
    """
    num_terms = len(features) + 1
    x = F.array(F.lit(1.0), *features)
    by_term = df.select(
        F.col(label_column).alias("y"), x.alias("x"), F.posexplode(x).alias("i", "x_i")
    )
    margin = F.col("margin")
    y = F.col("y")
    x_i = F.col("x_i")
    probability = 1 / (1 + F.exp(-margin))
    dot_product = sum(F.col("x")[j] * F.col("weights")[j] for j in range(num_terms))
    aggregations = [
        F.sum(
            F.greatest(margin, F.lit(0)) + F.log1p(F.exp(-F.abs(margin))) - y * margin
        ),
        F.sum((probability - y) * x_i),
        *(
            F.sum(probability * (1 - probability) * x_i * F.col("x")[j])
            for j in range(num_terms)
        ),
    ]
    penalty = np.diag([0.0] + [1.0] * len(features))

    weights = np.zeros(num_terms)
    step = np.zeros(num_terms)
    best_loss = math.inf
    for _ in range(MAX_NEWTON_STEPS):
        candidate = weights + step
        with_weights = by_term.withColumn("weights", F.lit(candidate.tolist()))
        totals = (
            with_weights.withColumn("margin", dot_product)
            .groupBy("i")
            .agg(*aggregations)
        )
        # Row i holds i, the loss, element i of the gradient, and row i of the Hessian.
        stats = np.array(sorted(totals.collect()))
        loss = stats[0, 1] + candidate @ penalty @ candidate / 2
        if loss > best_loss * (1 + 1e-9):
            step /= 2
            continue
        weights, best_loss = candidate, loss
        step = -np.linalg.solve(stats[:, 3:] + penalty, stats[:, 2] + penalty @ weights)
        # Convergence is quadratic: the remaining error is about the square of the step size.
        if np.abs(step).max() < 1e-6:
            return weights + step
    raise ArithmeticError(f"no convergence in {MAX_NEWTON_STEPS} steps")


def _churn_features(dates: ReportingDates) -> dict[str, Column]:
    tier = plan_tier(F.col("plan"))
    return {
        "premium": flag(tier == 2),
        "metal": flag(tier == 3),
        **account_features(),
        "foreign_share": clamp(F.zeroifnull("ratio_international"), 0.0, 1.0),
        "years_observed": days_between("subscription_date", F.lit(dates.cutoff)) / 365,
    }


def churn_drivers(
    spark: SparkSession, source: Source, *, dates: ReportingDates = DEFAULT_DATES
) -> DataFrame:
    """Estimate each feature's churn odds ratio, controlling for the other features.

    Fits a logistic regression on users who have ever transacted, with a standard normal prior on
    every coefficient except the intercept. Returns no rows unless both classes are present.
    """
    customers = Customers(spark, source, dates)
    features = _churn_features(dates)
    active_users = customers.profile.dropna(
        subset=["subscription_date", "last_action_date"]
    )
    examples = materialize(
        customers.with_churn(active_users)
        .withColumns(features)
        .select("churned", *features)
    )
    num_users, num_churned = examples.agg(
        F.count("*"), F.count_if(F.col("churned") == 1)
    ).first()

    rows = []
    if 0 < num_churned < num_users:
        coefficients = zip(
            ["intercept", *features],
            fit_ridge_logistic(examples, "churned", list(features)),
        )
        rows = [
            (term, math.exp(coefficient), num_users)
            for term, coefficient in coefficients
        ]
    return create_small_dataframe(
        spark, rows, "term string, odds_ratio double, nb_users long"
    )
