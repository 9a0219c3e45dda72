"""Tests that lazy and eager engagement scoring produce the same scores."""

import random

import pytest

from ledgerpulse.operators.scoring import score_engagement, score_when_read
from ledgerpulse.sources.workspace import create_small_dataframe, write_scratch
from tests.support import assert_tables_equal

FEATURES_SCHEMA = """
    user_id long, consecutive_notification long, receptive_notif_in_hours long,
    nb_trans_life_time double, type_of_card long
"""


def generate_random_users() -> list[tuple]:
    rng = random.Random(5)
    frequencies = [None, -3.5, *(round(rng.expovariate(1), 2) for _ in range(9))]
    choices = [5, 1, 0, -2, -5], [5, 3, 1, -3, -5, None], frequencies, [1, 2, 3, None]
    return [(user_id, *map(rng.choice, choices)) for user_id in range(400)]


POPULATIONS = {
    "varied": generate_random_users(),
    "highest_has_no_frequency": [
        (1, 5, 5, None, 3),
        (2, 5, 5, 1.0, 3),
        (3, 0, 1, 9.0, 1),
    ],
    "all_alike": [(user_id, 5, 1, 0.1, 2) for user_id in range(3)],
    "no_known_plan": [(1, 5, 1, 0.1, None), (2, 0, 3, 0.7, None)],
    "alone": [(1, 5, 1, 0.1, 2)],
    "empty": [],
}


@pytest.mark.parametrize("population", POPULATIONS)
def test_lazy_scoring_matches_eager_scoring(spark, population):
    features = create_small_dataframe(spark, POPULATIONS[population], FEATURES_SCHEMA)
    assert_tables_equal(score_when_read(features), score_engagement(features))


def test_lazy_scoring_scales_to_exact_bounds_in_two_passes(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    features = write_scratch(
        create_small_dataframe(
            spark, generate_random_users(), FEATURES_SCHEMA
        ).coalesce(1)
    )
    scored_rows = score_when_read(
        features.mapInArrow(count_rows, features.schema)
    ).collect()
    scores = {row.engagement_score for row in scored_rows} - {None}
    assert (min(scores), max(scores), rows_read.value) == (0, 100, 2 * len(scored_rows))
