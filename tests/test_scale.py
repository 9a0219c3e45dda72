"""Test the operators that mitigate data skew and the physical plans they produce."""

import random
import re
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ledgerpulse.functions.dates import timestamp_ntz_literal
from ledgerpulse.jobs import discover_jobs
from ledgerpulse.operators import sequences
from ledgerpulse.operators.churn import activity_gaps
from ledgerpulse.operators.ranking import add_cumulative_counts, median
from ledgerpulse.operators.sequences import join_totals_as_of
from ledgerpulse.operators.skew import HotKeys, explode_range, join_lookup
from ledgerpulse.operators.timeline import previous_event
from ledgerpulse.operators.trees import resolve_hierarchy
from ledgerpulse.settings import TASK_ROWS
from ledgerpulse.sources.workspace import materialize, create_small_dataframe
from ledgerpulse.upkeep.export import number_events
from tests.support import (
    assert_matches_sql_definition,
    at,
    collect_by_key,
    physical_plan,
    settings,
)

JOBS = discover_jobs()
TRANSACTION_SCAN_PATTERN = r"FileScan parquet \[[^]]*transactions_"


@pytest.fixture
def fixed_partitions(spark, as_if_huge):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        yield


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def generate_skewed_events(spark, num_rows: int = 24_000):
    """Generate events where 50% belong to user 0 and 10% have a null user ID."""
    row_id = F.col("id")
    user_id = F.when(row_id % 2 == 0, 0).when(row_id % 10 != 1, row_id % 3000)
    event_time = F.lit("2019-01-01").cast("timestamp_ntz") + F.make_dt_interval(
        mins=row_id.cast("int")
    )
    return spark.range(num_rows, numPartitions=16).select(
        user_id.alias("user_id"), event_time.alias("created_date")
    )


def test_detects_hot_keys(spark, as_if_huge):
    assert HotKeys.of(generate_skewed_events(spark)).values == [0, None]


def test_hot_keys_exceed_average_partition_size_by_default(spark):
    events_df = generate_skewed_events(spark, 1_000_000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert HotKeys.of(events_df).values == [0]
        assert HotKeys.of(generate_skewed_events(spark, 50_000)).values == []
        with settings(spark, {"spark.sql.shuffle.partitions": 40}):
            assert HotKeys.of(events_df).values == [0, None]


def test_hot_key_detection_skips_small_tables(spark):
    assert HotKeys.of(generate_skewed_events(spark)).values == []


def test_lookup_join_distributes_hot_keys_and_preserves_rows(spark, fixed_partitions):
    events_df = generate_skewed_events(spark)
    lookup_df = spark.range(2000).select(
        F.col("id").alias("user_id"), F.lit("x").alias("value")
    )
    joined_df = join_lookup(events_df, lookup_df)
    baseline_df = events_df.join(lookup_df, "user_id", "left")
    assert sorted(joined_df.collect(), key=str) == sorted(
        baseline_df.collect(), key=str
    )
    assert max_partition_fraction(baseline_df) > 0.5
    assert max_partition_fraction(joined_df) < 0.3


def test_previous_event_distributes_hot_key_across_partitions(spark, fixed_partitions):
    assert (
        max_partition_fraction(previous_event(generate_skewed_events(spark)).dropna())
        < 0.2
    )


@pytest.mark.parametrize("size", [10_000, 30_000])
def test_sort_partition_size_stays_bounded_as_timeline_grows(spark, as_if_huge, size):
    timeline_df = spark.range(size).select(
        (F.col("id") % (size // 10)).alias("user_id"),
        (
            timestamp_ntz_literal(at("2019-01-01"))
            + F.make_dt_interval(secs=F.col("id"))
        ).alias("created_date"),
        F.lit("FEE").alias("transactions_type"),
        F.lit(None).cast("string").alias("reason"),
    )
    with settings(spark, {TASK_ROWS: 1000}):
        partition_counts_df = (
            materialize(activity_gaps(timeline_df))
            .groupBy(F.spark_partition_id())
            .count()
        )
        sizes = [row_count for _, row_count in partition_counts_df.collect()]
    assert sum(sizes) == size and max(sizes) < 1500


def test_churn_under_options_is_independent_of_task_size(
    spark, untidy_bank, as_if_huge
):
    with settings(spark, {TASK_ROWS: 300}):
        df = JOBS["churn_under_options"](spark, untidy_bank)
        assert "REPARTITION_BY_NUM" in physical_plan(df)
        assert_matches_sql_definition(df, "churn_under_options", untidy_bank)


def test_as_of_join_distributes_probes_with_identical_timestamps(spark, as_if_huge):
    payout_time = F.lit("2019-01-09").cast("timestamp_ntz")
    probes_df = spark.range(24_000, numPartitions=16).select(
        "id", F.lit(0).cast("long").alias("user_id"), payout_time.alias("created_date")
    )
    facts_df = generate_skewed_events(spark).withColumn("events", F.lit(1))
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, small_partition_conf):
        joined_df = join_totals_as_of(probes_df, facts_df, {"events": F.sum}).where(
            "events = 5761"
        )
        assert joined_df.count() == 24_000
        assert max_partition_fraction(joined_df.checkpoint()) < 0.3


def test_explode_range_distributes_large_range_across_partitions(
    spark, fixed_partitions
):
    exploded_df = explode_range(
        create_small_dataframe(spark, [(1001,)], "n long"), F.col("n"), "i", chunk=10
    )
    assert sorted(row.i for row in exploded_df.collect()) == list(range(1, 1002))
    assert max_partition_fraction(exploded_df) < 0.3


def test_number_events_distributes_duplicates_across_partitions(
    spark, fixed_partitions
):
    numbered_df = number_events(generate_skewed_events(spark).select("user_id"))
    rows = numbered_df.collect()
    assert [row.event_number for row in rows] == list(range(1, 24_001))
    user_ids = [-1 if row.user_id is None else row.user_id for row in rows]
    assert user_ids == sorted(user_ids)
    assert max_partition_fraction(numbered_df) < 0.3


@pytest.mark.parametrize("backwards", [False, True])
def test_as_of_totals_match_brute_force_join(spark, backwards):
    rng = random.Random(3)
    timestamps = [
        at("2019-01-01") + timedelta(minutes=20 * step) for step in range(25)
    ] + [None]
    probes, facts = (
        [(rng.choice([1, 2, 3, None]), rng.choice(timestamps), n) for n in range(150)]
        for _ in range(2)
    )
    key_schema = "user_id long, created_date timestamp_ntz"
    actual_df = join_totals_as_of(
        create_small_dataframe(spark, probes, f"{key_schema}, probe long"),
        create_small_dataframe(spark, facts, f"{key_schema}, total long").withColumn(
            "least", F.col("total")
        ),
        {"total": F.sum, "least": F.min},
        HotKeys.listed([1, None]),
        backwards=backwards,
    )

    def compute_expected(user_id, as_of):
        user_facts = [
            (t, value)
            for u, t, value in facts
            if user_id and as_of and t and u == user_id
        ]
        matched_values = [
            value
            for t, value in user_facts
            if (t >= as_of if backwards else t <= as_of)
        ]
        return (
            (sum(matched_values), min(matched_values))
            if matched_values
            else (None, None)
        )

    assert collect_by_key(actual_df, "probe", "total", "least") == {
        n: compute_expected(u, t) for u, t, n in probes
    }


@pytest.mark.parametrize("binned", [False, True])
def test_medians_from_counts(spark, binned):
    rng = random.Random(5)
    groups = {
        name: [rng.randrange(-20, 20) for _ in range(name or 7)]
        for name in (1, 2, 50, None)
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    counts_df = (
        create_small_dataframe(spark, rows, "name long, x long")
        .groupBy("name", "x")
        .count()
    )
    cumulative_df = add_cumulative_counts(
        counts_df, ["name"], ["x"], F.floor(F.col("x") / 8) if binned else None
    )
    actual = collect_by_key(
        cumulative_df.groupBy("name").agg(median("x").alias("median")), "name", "median"
    )
    assert actual == {
        name: statistics.median(values) for name, values in groups.items()
    }


def test_resolve_hierarchy_handles_deep_chains_stars_and_cycles(spark):
    chain = [(n, n - 1) for n in range(1, 301)]
    star = [(1000, None)] + [(1000 + n, 1000) for n in range(1, 51)]
    cycles = [(2000, 2000), (2001, 2002), (2002, 2003), (2003, 2001), (2004, 2003)]
    hierarchy_df = resolve_hierarchy(
        create_small_dataframe(spark, chain + star + cycles, "node long, parent long")
    )
    expected = {n: (1, n - 1, 300 - n) for n, _ in chain}
    expected |= {n: (1000, 1, 0) for n, _ in star} | {1000: (1000, 0, 50)}
    expected |= {n: (None, None, None) for n, _ in cycles}
    assert collect_by_key(hierarchy_df, *hierarchy_df.columns) == expected


@pytest.mark.parametrize(
    "name",
    [
        "user_dash",
        "churners",
        "engagement_score_kpi",
        "trailing_activity",
        "notification_before_after",
    ],
)
def test_plan_avoids_unscalable_operators_and_broadcasts_only_country_codes(
    spark, untidy_bank, as_if_huge, name
):
    plan = physical_plan(JOBS[name](spark, untidy_bank))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python|Pandas", plan)
    assert all(
        "alpha_3_code" in join for join in re.findall("BroadcastHashJoin.*", plan)
    )


@pytest.mark.parametrize(
    ("name", "most"), [("trailing_activity", 4), ("last_touch_attribution", 2)]
)
def test_each_side_of_hot_key_split_scans_transactions_once(
    spark, untidy_bank, fixed_partitions, monkeypatch, name, most
):
    plans = []

    def capture_plan(df):
        plans.append(physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(sequences, "materialize", capture_plan)
    plans.append(physical_plan(JOBS[name](spark, untidy_bank)))
    assert len(plans) == 2
    assert len(re.findall(TRANSACTION_SCAN_PATTERN, "".join(plans))) <= most


def test_engagement_score_kpi_scans_transactions_twice(spark, untidy_bank):
    plan = physical_plan(JOBS["engagement_score_kpi"](spark, untidy_bank))
    assert len(re.findall(TRANSACTION_SCAN_PATTERN, plan)) == 2


def test_as_of_self_join_distributes_events_with_identical_timestamps(
    spark, fixed_partitions
):
    payout_df = generate_skewed_events(spark).withColumn(
        "created_date", timestamp_ntz_literal(at("2019-01-01"))
    )
    totals_df = join_totals_as_of(
        payout_df, payout_df.withColumn("seen", F.lit(1)), {"seen": F.sum}
    )
    assert totals_df.where("user_id = 0 AND seen = 12000").count() == 12_000
    assert max_partition_fraction(totals_df.where("user_id = 0 AND seen > 0")) < 0.5


def test_ratio_amount_uses_predicate_pushdown_and_column_pruning(spark, untidy_bank):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = physical_plan(JOBS["ratio_amount"](spark, untidy_bank))
    assert "EqualTo(transactions_state,COMPLETED)" in plan
    assert not re.search("description|loaded_at|created_date", plan)


def test_user_dash_scans_transactions_once(spark, untidy_bank):
    plan = physical_plan(JOBS["user_dash"](spark, untidy_bank))
    assert len(re.findall(r"FileScan parquet \[[^]]*transactions_state", plan)) == 1


def test_cadence_and_responses_share_one_shuffle(spark, untidy_bank):
    plan = physical_plan(JOBS["notification_receptiveness"](spark, untidy_bank))
    assert plan.count("Exchange") == 1


def test_top_engaged_users_applies_group_limit_before_shuffle(spark, untidy_bank):
    plan = physical_plan(JOBS["top_engaged_users"](spark, untidy_bank))
    assert re.search("WindowGroupLimit.*Partial", plan)
