"""Tests that every job with a SQL definition returns the same result as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerpulse.definitions import list_sql_names
from ledgerpulse.jobs import discover_jobs
from ledgerpulse.plans.run import MODELS
from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_sql_definition,
    sample_folder,
    settings,
)

JOBS = discover_jobs()
SQL_DEFINED_JOBS = [name for name in JOBS if name in list_sql_names()]

# Together, these jobs cover every code path with special handling for hot keys.
HOT_KEY_SPLIT_JOBS = [
    "transactions_devices",
    "previous_event",
    "gap_quintiles",
    "churners",
    "engagement_score_kpi",
    "monthly_churn_snapshots",
    "incremental_churners",
    "nightly_refresh",
    "feature_drift",
    "source_checks",
    "plan_history",
    "activation_funnel",
    "trailing_activity",
    "transition_matrix",
    "notification_conversion",
    "notification_before_after",
    "last_touch_attribution",
    "response_by_streak",
    "spend_by_plan_held",
    "referral_trees",
    "campaign_readout",
    "stream_ratio_amount",
    "stream_notification_fatigue",
    "stream_notification_answers",
]
# These jobs trigger Spark actions while building their query plans.
EAGER_JOBS = [
    "run_all_models",
    "monthly_engagement_scores",
    "sorted_timeline_export",
    "incremental_user_dash",
    "merge_transaction_updates",
    "erase_closed_accounts",
    "audit_erasure",
    "kpi_correlations",
    "clipped_engagement_score",
    "rolling_active_users",
    "referral_trees",
    "stream_inactivity_alerts",
]
CASES = {
    "untidy": SQL_DEFINED_JOBS,
    "hot_keys_split": HOT_KEY_SPLIT_JOBS,
    "sample": MODELS,
    "empty": EAGER_JOBS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, untidy_bank, empty_bank):
    """Run the selected cases concurrently in separate sessions and yield their futures.

    On small inputs, run time is dominated by query planning, which uses only one core.
    """

    def assert_job_matches(case: str, name: str) -> None:
        session = spark.newSession()
        synthetic_folder = empty_bank if case == "empty" else untidy_bank
        folder = sample_folder() if case == "sample" else synthetic_folder
        with settings(session, LARGE_SCALE_CONF if case == "hot_keys_split" else {}):
            assert_matches_sql_definition(JOBS[name](session, folder), name, folder)

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    cases = [(params["case"], params["name"]) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(assert_job_matches, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("case", "name"), [(case, name) for case in CASES for name in CASES[case]]
)
def test_job_matches_sql_definition(comparisons, case, name):
    comparisons[case, name].result()
