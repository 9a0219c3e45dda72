"""Tests for approximate aggregates, sampling and Markov attribution against reference results."""

import math
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pytest import approx

from ledgerpulse import Bank
from ledgerpulse.definitions import render_sql
from ledgerpulse.operators import chains
from ledgerpulse.reports import campaigns, estimates, journeys
from ledgerpulse.sources.workspace import create_small_dataframe
from tests.banks import generate_dirty_tables
from tests.support import (
    collect_by_key,
    collect_records,
    run_sql,
    sample_folder,
    write_bank,
)


@pytest.fixture(params=["untidy", "sample"])
def folder(request, untidy_bank):
    return untidy_bank if request.param == "untidy" else sample_folder("sf0.1")


def run_sql_by_key(sql: str, folder: str) -> dict:
    """Run a query and return its last column, keyed by a tuple of the other columns."""
    rows = (tuple(row.values()) for row in collect_records(run_sql(sql, folder)))
    return {row[:-1]: row[-1] for row in rows}


def assert_quantile(
    estimate, values: list, probability: float, tolerance: float
) -> None:
    assert estimate in values
    assert (
        sum(value < estimate for value in values) / len(values)
        <= probability + tolerance
    )
    assert (
        sum(value <= estimate for value in values) / len(values)
        >= probability - tolerance
    )


def test_active_users_from_sketches(spark, folder):
    expected = run_sql_by_key(
        f"""
        SELECT grain, if(grain = 'all', NULL, date_trunc(grain, paid.created_date))::DATE, country,
               [count(*), count(DISTINCT user_id)]
        FROM ({render_sql("dated_activity")}) paid LEFT JOIN bank_users USING (user_id),
             unnest(['day', 'month', 'all']) grains (grain)
        GROUP BY ALL
        """,
        folder,
    )
    actual = {
        row[:3]: row[3:]
        for row in estimates.approx_active_users(spark, folder).collect()
    }
    assert actual.keys() == expected.keys()
    for key, (transaction_count, user_count) in expected.items():
        assert actual[key] == (transaction_count, approx(user_count, rel=0.05, abs=2))


def test_merged_batch_sketches_match_full_load(spark, untidy_bank):
    bank = Bank.open(spark, untidy_bank)
    is_odd = F.col("transaction_id") % 2 == 1
    odd_df, even_df, full_df = (
        estimates.build_daily_user_sketches(bank.where(predicate, "bank_transactions"))
        for predicate in (is_odd, ~is_odd, F.lit(True))
    )
    merged_df = estimates.estimate_active_users_from_sketches(odd_df.union(even_df))
    assert set(merged_df.collect()) == set(
        estimates.estimate_active_users_from_sketches(full_df).collect()
    )


def test_gap_percentiles(spark, folder):
    gaps_by_key = run_sql_by_key(
        f"""
        SELECT plan, date_trunc('month', created_date)::DATE, list(gap)
        FROM ({render_sql("activity_gaps")}) JOIN bank_users USING (user_id)
        WHERE gap NOTNULL GROUP BY ALL
        """,
        folder,
    )
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_gap_percentiles(spark, folder).collect()
    }
    assert actual.keys() == gaps_by_key.keys()
    for key, (count, *quantiles) in actual.items():
        assert count == len(gaps_by_key[key])
        for estimate, probability in zip(quantiles, (0.5, 0.8, 0.95), strict=True):
            assert_quantile(estimate, gaps_by_key[key], probability, 1e-9)


def test_amount_quantiles(spark, folder):
    amounts_by_key = run_sql_by_key(
        f"""
        SELECT country, is_international, list(amount_usd)
        FROM ({render_sql("tag_cross_border")}) WHERE amount_usd NOTNULL GROUP BY ALL
        """,
        folder,
    )
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_amount_quantiles(spark, folder).collect()
    }
    assert actual.keys() == amounts_by_key.keys()
    for key, amounts in amounts_by_key.items():
        assert actual[key][:3] == (len(amounts), min(amounts), max(amounts))
        for estimate, probability in zip(
            actual[key][3:], (0.5, 0.9, 0.99), strict=True
        ):
            assert_quantile(estimate, amounts, probability, 0.002)


def test_quantiles_of_large_amounts_preserve_decimal_precision(spark, tmp_path):
    amounts = [Decimal(f"9999999999999999.{cents}") for cents in (97, 98, 99)]
    payment = {"transactions_state": "COMPLETED", "ea_merchant_country": "FRA"}
    folder = write_bank(
        tmp_path,
        bank_transactions=[payment | {"amount_usd": amount} for amount in amounts],
        country_code=[{"alpha_3_code": "FRA"}],
    )
    actual = estimates.approx_amount_quantiles(spark, folder).first()
    assert [actual.p50_amount, actual.p99_amount] == amounts[1:]


def test_audience_overlap(spark, folder):
    sql = "SELECT reason, list(user_id) FROM notifications WHERE user_id NOTNULL GROUP BY ALL"
    audiences = {
        name: set(ids)
        for (name,), ids in run_sql_by_key(sql, folder).items()
        if name is not None
    }
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_audience_overlap(spark, folder).collect()
    }
    assert sorted(actual) == list(combinations(sorted(audiences), 2))
    for (a, b), estimated_sizes in actual.items():
        union_size = len(audiences[a] | audiences[b])
        intersection_size = len(audiences[a] & audiences[b])
        assert estimated_sizes == approx(
            (union_size, intersection_size), abs=0.05 * union_size
        )


def test_control_group_samples_ten_percent_of_each_stratum(spark, untidy_bank):
    strata = run_sql_by_key(
        f"""
        SELECT country, plan, list(user_id ORDER BY user_id)
        FROM bank_users JOIN ({render_sql("churn_status")}) USING (user_id)
        WHERE churned = 0 GROUP BY ALL
        """,
        untidy_bank,
    )
    rows_by_stratum = defaultdict(list)
    for row in sorted(campaigns.control_group_sample(spark, untidy_bank).collect()):
        rows_by_stratum[row.country, row.plan].append(row)
    assert {
        key: [row.user_id for row in rows] for key, rows in rows_by_stratum.items()
    } == strata
    for rows in rows_by_stratum.values():
        control_size = math.ceil(len(rows) / 10)
        assert {(row.stratum_size, row.control_size) for row in rows} == {
            (len(rows), control_size)
        }
        assert sum(row.in_control for row in rows) == control_size


def test_control_group_sampling_is_deterministic_and_uniform(spark):
    users_df = spark.range(20_000).selectExpr(
        "id AS user_id", "'FR' AS country", "'METAL' AS plan"
    )

    def sample_control_ids(df, seed: int) -> set[int]:
        control_df = campaigns.assign_control_group(df, seed=seed).where("in_control")
        return {row.user_id for row in control_df.collect()}

    control_ids = sample_control_ids(users_df, 42)
    assert len(control_ids) == 2000
    assert control_ids == sample_control_ids(
        users_df.orderBy(F.desc("user_id")).repartition(3), 42
    )
    assert len(control_ids & sample_control_ids(users_df, 43)) < 300
    assert sum(user_id < 10_000 for user_id in control_ids) == approx(
        1000, abs=2.5 * math.sqrt(2000)
    )


def journey_paths(tables: dict) -> list[list]:
    """Return each journey's states: 0 (start), its reasons, then 1 (converted) or -1 (lost)."""
    payment_times = defaultdict(list)
    for row in tables["bank_transactions"]:
        if row["transactions_state"] == "COMPLETED" and row["created_date"]:
            payment_times[row["user_id"]].append(row["created_date"])
    touchpoints = {
        (row["user_id"], row["created_date"], row["reason"])
        for row in tables["notifications"]
    }
    reasons_by_journey = defaultdict(list)
    for user_id, sent_at, reason in sorted(
        touchpoint for touchpoint in touchpoints if None not in touchpoint
    ):
        reasons_by_journey[
            user_id,
            min((t for t in payment_times[user_id] if t > sent_at), default=None),
        ].append(reason)
    return [
        [0, *path, 1 if converted_at else -1]
        for (_, converted_at), path in reasons_by_journey.items()
    ]


def markov_conversion_probability(
    paths: list[list], removed_state: str | None
) -> float:
    transition_counts = Counter(
        transition for path in paths for transition in pairwise(path)
    )
    outgoing_counts = Counter(state for path in paths for state in path[:-1])
    state_probs, conversion_prob = {0: 1.0}, 0.0
    for _ in range(1000):
        next_probs = defaultdict(float)
        for (origin, target), count in transition_counts.items():
            if target != removed_state:
                next_probs[target] += (
                    state_probs.get(origin, 0) * count / outgoing_counts[origin]
                )
        state_probs = next_probs
        conversion_prob = conversion_prob + next_probs[1]
    return conversion_prob


@pytest.mark.parametrize("states", [10, 1000])
def test_removal_probabilities_for_small_and_large_chains(spark, states):
    """Each state in the ring moves to won, lost, itself or the next state with probability 1/4."""
    transitions = [("start", str(n), 1 / states) for n in range(states)]
    for n in range(states):
        transitions += [
            (str(n), target, 0.25)
            for target in ("won", "lost", str(n), str((n + 1) % states))
        ]
    transitions_df = create_small_dataframe(
        spark, transitions, "origin string, target string, chance double"
    )
    result_df = chains.compute_removal_probabilities(transitions_df, "start", "won")
    probabilities = collect_by_key(result_df, "state", "with_it", "without_it")
    hitting_prob = sum(3.0**-steps for steps in range(states)) / states
    assert [probabilities[str(n)] for n in range(states)] == [
        approx((0.5, (1 - hitting_prob) / 2))
    ] * states


def test_cycle_with_low_exit_probability_is_solved_exactly(spark):
    epsilon = 1e-12
    transitions = [
        ("start", "a", 0.5),
        ("start", "won", 0.25),
        ("start", "dead end", 0.25),
    ]
    transitions += [
        ("a", "b", 1 - epsilon),
        ("a", "won", epsilon),
        ("b", "a", 1 - epsilon),
        ("b", "lost", epsilon),
    ]
    transitions += [("dead end", "lost", 1.0)]
    transitions_df = create_small_dataframe(
        spark, transitions, "origin string, target string, chance double"
    )
    result_df = chains.compute_removal_probabilities(transitions_df, "start", "won")
    probabilities = collect_by_key(result_df, "state", "with_it", "without_it")
    assert probabilities["a"] == approx((0.5, 0.25), abs=1e-11) == probabilities["b"]
    assert probabilities["dead end"][0] == probabilities["dead end"][1]


def test_removal_effects_match_iterative_reference(spark, untidy_bank, as_if_huge):
    paths = journey_paths(generate_dirty_tables())
    baseline_prob = markov_conversion_probability(paths, None)
    result_df = journeys.notification_removal_effect(spark, untidy_bank)
    actual = collect_by_key(result_df, *result_df.columns)
    assert actual.keys() == {reason for path in paths for reason in path[1:-1]}
    for reason, values in actual.items():
        prob_after_removal = markov_conversion_probability(paths, reason)
        assert values == approx(
            (
                sum(reason in path for path in paths),
                baseline_prob,
                prob_after_removal,
                1 - prob_after_removal / baseline_prob,
            )
        )


def test_non_converting_reason_has_zero_removal_effect(spark, tmp_path):
    touchpoints = [
        (1, 1, "A"),
        (1, 2, "B"),
        (1, 3, "A"),
        (2, 1, "A"),
        (2, 2, "DEAD"),
        (2, 3, "DEAD"),
    ]
    payment = {
        "user_id": 1,
        "created_date": "2019-01-09",
        "transactions_state": "COMPLETED",
    }
    folder = write_bank(
        tmp_path,
        bank_transactions=[payment],
        notifications=[
            {"user_id": user_id, "created_date": f"2019-01-0{day}", "reason": reason}
            for user_id, day, reason in touchpoints
        ],
    )
    effects = collect_by_key(
        journeys.notification_removal_effect(spark, folder), "reason", "removal_effect"
    )
    assert effects == {"A": approx(1), "B": approx(1 / 3), "DEAD": 0}
