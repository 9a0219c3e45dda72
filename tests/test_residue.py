"""Test that the erasure audit finds residual data for closed accounts in every storage location."""

import shutil
from urllib.parse import unquote, urlparse

import pytest
from pyspark.errors import AnalysisException

from ledgerpulse.sources.tables import StoredTable
from ledgerpulse.sources.workspace import create_small_dataframe
from ledgerpulse.upkeep.erasure import ErasedCopies, erase_closed_accounts
from ledgerpulse.upkeep.residue import audit_erasure
from tests.support import collect_by_key, write_bank

FINDING_COLUMNS = ("own_rows", "invitee_rows", "places", "erased")


def change(update_id: int, user_id: int, change_type: str = "DELETE") -> dict:
    return {
        "update_id": update_id,
        "user_id": user_id,
        "changed_at": "2019-01-01",
        "change_type": change_type,
    }


def test_audit_finds_rows_hidden_from_readers(spark, tmp_path):
    feed = [
        *(change(user_id, user_id) for user_id in range(1, 8)),
        change(8, 7, "UPSERT"),
    ]
    source = write_bank(tmp_path / "raw", user_updates=feed)
    storage_dir = f"{tmp_path}/stored"

    def write_parquet(subdir: str, schema: str, *rows: tuple) -> None:
        create_small_dataframe(spark, rows, schema).coalesce(1).write.parquet(
            f"{storage_dir}/{subdir}"
        )

    users_df = create_small_dataframe(spark, [(1,), (7,)], "user_id long")
    table = StoredTable(spark, storage_dir)
    table.upsert(users_df, ["user_id"])
    table.upsert(users_df.limit(0), ["user_id"], retired=users_df.where("user_id = 1"))
    assert table.read().collect() == [(7,)]
    write_parquet(
        "export/_replaced/one/.staged",
        "user_id long, plan string",
        (2, "METAL"),
        (2, None),
    )
    write_parquet(
        "users/_temporary/0",
        "referred_by long, user_id long",
        (3, 9),
        (None, None),
        (2, 2),
    )
    write_parquet("quarantine", "raw_line string", ("x, 4 ,cut",), ("4",), (None,))
    write_parquet(
        "failing_rows", "row string", ('{"user_id": 5, "referred_by": 3}',), ("{",)
    )

    report = audit_erasure(spark, source, folders=[storage_dir])
    assert collect_by_key(report, "user_id", *FINDING_COLUMNS) == {
        1: (2, 0, 2, False),
        2: (3, 1, 2, False),
        3: (0, 2, 2, False),
        4: (1, 0, 1, False),
        5: (1, 0, 1, False),
        6: (0, 0, 0, True),
    }
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        audit_erasure(spark, source, folders=[storage_dir, f"{tmp_path}/mistyped"])


def test_audit_passes_only_after_superseded_directories_are_removed(spark, tmp_path):
    tables = {
        "bank_users": [
            {"user_id": 1},
            {"user_id": 2, "referred_by": 1},
            {"user_id": 3},
        ],
        "devices": [{"user_id": user_id} for user_id in (1, 2, 3)],
    }
    copies_dir, retained_dir, output = (
        f"{tmp_path}/{name}" for name in ("copies", "kept", "audit")
    )
    for feed in ([change(1, 3)], [change(1, 3), change(2, 1)]):
        source = write_bank(tmp_path / f"raw{len(feed)}", user_updates=feed, **tables)
        erase_closed_accounts(spark, source, output=copies_dir)

    report = audit_erasure(spark, source, folders=[copies_dir], output=output)
    assert collect_by_key(report, "user_id", "own_rows", "invitee_rows") == {
        1: (2, 1),
        3: (0, 0),
    }
    superseded_dirs = ErasedCopies(spark, copies_dir).superseded()
    for row in StoredTable(spark, f"{output}/residue").read().collect():
        assert unquote(urlparse(row.place).path).startswith(tuple(superseded_dirs))

    def ignore_superseded(directory: str, names: list[str]) -> list[str]:
        return [name for name in names if f"{directory}/{name}" in superseded_dirs]

    shutil.copytree(copies_dir, retained_dir, ignore=ignore_superseded)
    report = audit_erasure(spark, source, folders=[retained_dir])
    assert collect_by_key(report, "user_id", "erased") == {1: True, 3: True}
    assert collect_by_key(
        ErasedCopies(spark, retained_dir).bank().users, "user_id", "referred_by"
    ) == {2: None}
