"""Tests for how the notification fatigue stream partitions large micro-batches."""

import re

from ledgerpulse.settings import TASK_ROWS
from ledgerpulse.sources.tables import StoredTable
from ledgerpulse.streaming.fatigue import stream_notification_fatigue
from tests.support import assert_matches_sql_definition, physical_plan, settings


def test_events_are_repartitioned_by_task_size_before_sorting(
    spark, untidy_bank, as_if_huge, monkeypatch
):
    plans, original_upsert = [], StoredTable.upsert

    def record_plan_and_upsert(table, df, *args, **kwargs):
        plans.append(physical_plan(df))
        return original_upsert(table, df, *args, **kwargs)

    monkeypatch.setattr(StoredTable, "upsert", record_plan_and_upsert)
    with settings(spark, {TASK_ROWS: 200}):
        scores_df = stream_notification_fatigue(spark, untidy_bank)
    assert_matches_sql_definition(scores_df, "stream_notification_fatigue", untidy_bank)
    assert re.search(
        r"Sort \[user_id.*\n.*Exchange .*user_id.*REPARTITION_BY_NUM", plans[0]
    )
