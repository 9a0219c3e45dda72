"""Test rerunning jobs into the same output directory after their source data changes."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from ledgerpulse.jobs import discover_jobs
from ledgerpulse.plans.models import CHURN_COLUMNS, USER_DASH_COLUMNS
from ledgerpulse.sources.tables import StoredTable
from tests.banks import generate_dirty_tables
from tests.support import assert_matches_sql_definition, write_bank

JOBS = discover_jobs()
# These jobs' return values depend on row arrival time, so compare their stored tables instead.
STORED_OUTPUTS = {
    "incremental_user_dash": ("", "user_dash", USER_DASH_COLUMNS),
    "incremental_churners": ("/churners", "churners", CHURN_COLUMNS),
}
RERUN_JOBS = [
    "churn_restatement",
    *STORED_OUTPUTS,
    "run_all_models",
    "merge_transaction_updates",
    "merge_user_updates",
    "plan_history",
    "load_transaction_lines",
    "sorted_timeline_export",
]


def make_earlier_snapshot() -> dict[str, list[dict]]:
    """Return the dirty tables with every third row dropped and some user attributes changed."""
    tables = generate_dirty_tables()
    snapshot = {name: rows[1::3] + rows[2::3] for name, rows in tables.items()}
    for user in snapshot["bank_users"][:9]:
        user.update(country="US", plan="METAL", created_date=datetime(2018, 8, 1))
    return snapshot | {"country_code": tables["country_code"]}


def make_divergent_snapshot() -> dict[str, list[dict]]:
    """Return the dirty tables with updated, deleted and transient users, and events edited in place."""
    tables = generate_dirty_tables()
    users = tables["bank_users"]
    transient_user = {"user_id": 777, "created_date": datetime(2019, 1, 1)}
    for user in users[:20]:
        user.update(country="US", created_date=datetime(2018, 8, 1))
    tables["bank_users"] = [*users[:-10], transient_user]
    for row in tables["bank_transactions"]:
        if row["transaction_id"] % 9 == 0:
            row.update(
                created_date=datetime(2019, 5, 15), transactions_state="COMPLETED"
            )
    for row in tables["bank_transactions"] + tables["notifications"]:
        if row["user_id"] is None:
            row.update(user_id=888)
    tables["notifications"].append(transient_user | {"loaded_at": datetime(2017, 1, 1)})
    return tables


@pytest.fixture(scope="module")
def reruns(request, spark, tmp_path_factory):
    """Run the selected jobs in a thread pool and yield their futures by job name."""

    def check_reruns(name: str, base_dir) -> None:
        session = spark.newSession()
        output = f"{base_dir}/out"
        JOBS[name](
            session,
            write_bank(base_dir / "raw", **make_earlier_snapshot()),
            output=output,
        )
        round_trip_snapshots = (
            [make_divergent_snapshot(), generate_dirty_tables()]
            if name in STORED_OUTPUTS
            else []
        )
        for tables in (generate_dirty_tables(), *round_trip_snapshots):
            # Overwrite every source file at the same path.
            source = write_bank(base_dir / "raw", **tables)
            df = JOBS[name](session, source, output=output)
            definition = name
            if name in STORED_OUTPUTS:
                path_suffix, definition, columns = STORED_OUTPUTS[name]
                df = StoredTable(session, output + path_suffix).read().select(*columns)
            assert_matches_sql_definition(df, definition, source)
        if name == "incremental_churners":
            deletions_df = (
                StoredTable(session, f"{output}/changes")
                .read()
                .where("churned IS NULL")
            )
            assert {row.user_id for row in deletions_df.collect()} >= {None, 777, 888}

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    job_names = [params["name"] for params in selected_params]
    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(check_reruns, name, tmp_path_factory.mktemp("rerun"))
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", RERUN_JOBS)
def test_reruns_match_full_rebuild(reruns, name):
    reruns[name].result()
