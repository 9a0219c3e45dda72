"""Test the shuffle and write cost of applying change feeds to the full dataset."""

import re

from ledgerpulse.settings import TASK_ROWS
from ledgerpulse.sources.tables import StoredTable
from ledgerpulse.upkeep.restatement import churn_restatement
from tests.support import assert_matches_sql_definition, physical_plan, settings


def test_transactions_are_shuffled_and_written_once(
    spark, untidy_bank, as_if_huge, monkeypatch
):
    plans = []
    original_replace_partitions = StoredTable.replace_partitions

    def capture_plan(table, df, *args, **kwargs):
        plans.append(physical_plan(df))
        original_replace_partitions(table, df, *args, **kwargs)

    monkeypatch.setattr(StoredTable, "replace_partitions", capture_plan)
    with settings(spark, {TASK_ROWS: 300}):
        assert_matches_sql_definition(
            churn_restatement(spark, untidy_bank), "churn_restatement", untidy_bank
        )
    assert len(plans) == 1
    assert re.search(r"SortMergeJoin .*\n.*Sort .*\n.*HashAggregate", plans[0])
