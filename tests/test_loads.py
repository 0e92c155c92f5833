"""Test the invariants, idempotency and failure atomicity of loads and table rewrites."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from layerwarden import ParquetOrigin, StoredTable, Table, TechnicalColumns
from layerwarden.jobs import all_jobs, core
from layerwarden.operators import increments
from layerwarden.operators.profile import profile_columns
from layerwarden.operators.versions import (
    latest_version,
    get_versionable_rows,
    get_unversionable_rows,
)
from layerwarden.plans import intake, loads, maintenance
from layerwarden.sources.stored import UpsertTable
from tests import clients
from tests.awkward_warehouse import BATCH_TIMESTAMPS, HISTORY_TIMESTAMPS
from tests.clients import EARLIER_LOADS, LAST_LOAD, SNAPSHOT
from tests.support import to_multiset, index_by_key, create_df, march_datetime

KEY_COLUMNS = ["id"]
NULL_KEY_ROW = (None, "Nobody", None, None, march_datetime(11), 3)


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name, origin=None: StoredTable(spark, tmp_path / name, origin)


@pytest.fixture
def history(spark, stored):
    return stored("history", clients.history(spark, EARLIER_LOADS))


def test_failed_write_leaves_table_unchanged(spark, stored, tmp_path):
    table = stored("t")
    table.append(spark.range(3), "first")
    failing_df = spark.range(100).select(
        F.when(F.col("id") < 99, 1).otherwise(F.raise_error("late"))
    )
    with pytest.raises(PySparkException, match="late"):
        table.replace(spark.range(5), "second", quarantine=failing_df.toDF("n"))
    assert table.read().count() == 3
    assert [path.name for path in (tmp_path / "t").iterdir()] == [
        "00000001-append-first"
    ]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, stored):
    table = stored("t")
    table.append(spark.range(3), "first")
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id > 0"))
    table.append(spark.range(7, 8), "third")
    assert to_multiset(snapshot_df) == to_multiset([(0,), (1,), (2,)])
    assert to_multiset(stored("t").read()) == to_multiset([(1,), (2,), (7,)])


def test_append_matches_columns_by_name(spark, stored):
    table = stored("t", create_df(spark, "a bigint, b bigint", [(1, 2)]))
    table.append(create_df(spark, "b int, a int", [(4, 3)]), "swapped")
    assert to_multiset(table.read()) == to_multiset([(1, 2), (3, 4)])
    with pytest.raises(ValueError, match="cannot append"):
        table.append(create_df(spark, "a int", [(5,)]), "narrow")


def test_compaction_preserves_upserts(spark, tmp_path):
    table = UpsertTable(spark, tmp_path / "t", ["k"], compact_after=2)
    batches = [
        [(1, 1), (None, 1)],
        [(1, 2), (2, 2)],
        [(2, -1), (None, 3)],
        [(3, -1)],
        [(3, 5)],
    ]
    for batch_id, rows in [*enumerate(batches), (0, batches[0])]:
        table.upsert(
            create_df(spark, "k int, v int", rows),
            batch_id,
            delete_where=F.col("v") < 0,
        )
    assert to_multiset(table.read()) == to_multiset([(1, 2), (None, 3), (3, 5)])


def test_append_batch_is_idempotent(spark, history):
    rows = [*SNAPSHOT, NULL_KEY_ROW]
    loads.append_batch(history, clients.staging(spark, rows), KEY_COLUMNS)
    loads.append_batch(history, clients.staging(spark, rows[::-1]), KEY_COLUMNS)
    active_rows = [row for row in LAST_LOAD if row[-1] == 0]
    assert to_multiset(history.read()) == to_multiset(
        [*EARLIER_LOADS, *active_rows, (*NULL_KEY_ROW, 0)]
    )


def test_incremental_delta_is_empty_after_appending_latest_batch(
    spark, stored, awkward_dir
):
    offers_df, staging_df = core.read_pair(spark, awkward_dir, "offer")
    batch_df = get_versionable_rows(staging_df, core.OFFER_KEY)
    history = stored("history", increments.get_rows_before_batch(offers_df, batch_df))
    assert not increments.incremental_delta(
        history.read(), batch_df, core.OFFER_KEY
    ).isEmpty()
    loads.append_batch(history, batch_df, core.OFFER_KEY)
    assert increments.incremental_delta(
        history.read(), batch_df, core.OFFER_KEY
    ).isEmpty()


def test_snapshot_load_is_idempotent_and_passes_reconciliation(spark, history):
    snapshot_df = clients.staging(spark)
    first_result = to_multiset(loads.load_snapshot(history, snapshot_df, KEY_COLUMNS))
    assert (
        to_multiset(loads.load_snapshot(history, snapshot_df, KEY_COLUMNS))
        == first_result
    )
    assert to_multiset(history.read()) == to_multiset([*EARLIER_LOADS, *LAST_LOAD])
    assert (
        increments.reconcile(history.read(), snapshot_df, KEY_COLUMNS)
        .first()
        .is_consistent
    )


def test_snapshot_load_is_not_published_when_reconciliation_fails(spark, stored):
    rows = [*EARLIER_LOADS, (1, "Ann", "Riga", None, march_datetime(20), 4, 0)]
    history = stored("history", clients.history(spark, rows))
    with pytest.raises(loads.VerificationError):
        loads.load_snapshot(history, clients.staging(spark), KEY_COLUMNS)
    assert to_multiset(history.read()) == to_multiset(rows)


def test_resumed_backlog_replay_matches_single_run(spark, stored, awkward_dir):
    offers_df, backlog_df = core.read_pair(spark, awkward_dir, "offer")
    single_run_table = stored("at_once", offers_df)
    resumed_table = stored("in_steps", offers_df)
    changes = to_multiset(
        loads.replay_backlog(single_run_table, backlog_df, core.OFFER_KEY)
    )
    partial_changes_df = loads.replay_backlog(
        resumed_table, backlog_df, core.OFFER_KEY, through=BATCH_TIMESTAMPS[1]
    )
    assert {row.tech_load_ts for row in partial_changes_df.collect()} == set(
        BATCH_TIMESTAMPS[:2]
    )
    for _ in range(2):
        assert (
            to_multiset(loads.replay_backlog(resumed_table, backlog_df, core.OFFER_KEY))
            == changes
        )
    assert to_multiset(resumed_table.read()) == to_multiset(single_run_table.read())
    assert resumed_table.read().count() == offers_df.count() + changes.total()
    assert to_multiset(resumed_table.side_table("quarantine")) == to_multiset(
        get_unversionable_rows(backlog_df, core.OFFER_KEY)
    )


def test_backlog_replay_applies_only_new_snapshots(spark, history):
    new_rows = [(1, "Ann", "Riga", None, march_datetime(12), 4)]
    loads.replay_backlog(history, clients.staging(spark), KEY_COLUMNS)
    assert to_multiset(history.read()) == to_multiset([*EARLIER_LOADS, *LAST_LOAD])
    changes_df = loads.replay_backlog(
        history, clients.staging(spark, [*SNAPSHOT, *new_rows]), KEY_COLUMNS
    )
    assert to_multiset(
        changes_df.filter("tech_job_id = 4").select("id", "change_type")
    ) == to_multiset(
        [(1, "update"), (2, "delete"), (3, "delete"), (5, "delete"), (7, "delete")]
    )
    assert history.read().count() == len(EARLIER_LOADS) + len(LAST_LOAD) + 5


def test_upsert_batch_is_idempotent(spark, stored):
    target = stored("current")
    loads.upsert_batch(
        target, clients.staging(spark, [row[:-1] for row in EARLIER_LOADS]), KEY_COLUMNS
    )
    batch_df = clients.staging(spark, [*SNAPSHOT, NULL_KEY_ROW])
    loads.upsert_batch(target, batch_df, KEY_COLUMNS)
    merged = index_by_key(target.read(), "id")
    assert (merged[1].merge_action, merged[1].tech_load_ts) == (
        "kept",
        march_datetime(1),
    )
    assert (merged[2].merge_action, merged[7].merge_action) == ("updated", "inserted")

    loads.upsert_batch(target, batch_df, KEY_COLUMNS)
    assert index_by_key(target.read(), "id") == merged
    assert to_multiset(target.side_table("quarantine")) == to_multiset(
        [(*NULL_KEY_ROW, "null_key")]
    )


def test_deduplicate_accounts_for_all_rows_and_is_idempotent(
    spark, stored, awkward_dir
):
    balances_df = core.read(spark, awkward_dir, "ods_balance")
    table = stored("t", balances_df)
    key_columns = core.HISTORY_KEYS["ods_balance"]
    removed_df = maintenance.deduplicate(table, key_columns)
    assert to_multiset(table.read()) + to_multiset(
        removed_df.drop("reason")
    ) == to_multiset(balances_df)
    assert maintenance.deduplicate(table, key_columns).collect() == []


def test_compaction_preserves_point_in_time_state(spark, stored, awkward_dir):
    def get_state_as_of(df, as_of_ts):
        versions_df = get_versionable_rows(df, core.BALANCE_KEY).filter(
            f"tech_load_ts <= '{as_of_ts}'"
        )
        return to_multiset(
            latest_version(versions_df, core.BALANCE_KEY).drop(
                "tech_load_ts", "tech_job_id"
            )
        )

    balances_df = core.read(spark, awkward_dir, "ods_balance")
    table = stored("t", balances_df)
    maintenance.compact(table, core.BALANCE_KEY)
    compacted_df = table.read()
    assert compacted_df.count() < balances_df.count()
    for as_of_ts in HISTORY_TIMESTAMPS[::3]:
        assert get_state_as_of(compacted_df, as_of_ts) == get_state_as_of(
            balances_df, as_of_ts
        )
    maintenance.compact(table, core.BALANCE_KEY)
    assert to_multiset(table.read()) == to_multiset(compacted_df)


def test_rollback_is_idempotent(spark, stored):
    manual_row = (2, "Bob", "Nice", "", march_datetime(2), None, 0)
    table = stored(
        "t", clients.history(spark, [*EARLIER_LOADS, *LAST_LOAD, manual_row])
    )
    summary = index_by_key(maintenance.roll_back(table, 3, KEY_COLUMNS), "id")
    assert (summary[2].remaining_rows, summary[2].restored.city) == (3, "Paris")
    assert summary[7].restored is None
    assert index_by_key(maintenance.roll_back(table, 3, KEY_COLUMNS), "id") == summary
    assert to_multiset(table.read()) == to_multiset([*EARLIER_LOADS, manual_row])
    assert to_multiset(table.side_table("quarantine").drop("reason")) == to_multiset(
        LAST_LOAD
    )


def test_rolled_back_batch_can_be_reloaded_and_rolled_back_again(spark, history):
    for _ in range(2):
        loads.load_snapshot(history, clients.staging(spark), KEY_COLUMNS)
        assert to_multiset(history.read()) == to_multiset([*EARLIER_LOADS, *LAST_LOAD])
        maintenance.roll_back(history, 3, KEY_COLUMNS)
        assert to_multiset(history.read()) == to_multiset(EARLIER_LOADS)


@pytest.mark.parametrize("load", [loads.load_snapshot, loads.replay_backlog])
def test_load_supports_custom_technical_columns_without_job_id(spark, stored, load):
    def use_custom_tech_columns(df):
        column_mapping = {"tech_load_ts": "loaded_at", "tech_is_deleted": "is_gone"}
        return df.drop("tech_job_id").withColumnsRenamed(column_mapping)

    history = stored(
        "history", use_custom_tech_columns(clients.history(spark, EARLIER_LOADS))
    )
    tech = TechnicalColumns(stamp="loaded_at", deleted="is_gone")
    load(
        history, use_custom_tech_columns(clients.staging(spark)), KEY_COLUMNS, tech=tech
    )
    assert to_multiset(history.read()) == to_multiset(
        use_custom_tech_columns(clients.history(spark))
    )


def test_repair_encoding_changes_only_malformed_values(spark, stored):
    # Synthetic malformed bytes, alongside valid text that already contains replacement characters.
    valid = "a��".encode()
    malformed = b"a\xff\xfe\xef\xbf\xbdb"
    table = stored(
        "t",
        create_df(
            spark, "id int, body binary", [(1, valid), (2, malformed), (3, None)]
        ),
    )
    originals_df = maintenance.repair_encoding(table, ["body"], ["id"])
    assert to_multiset(originals_df) == to_multiset([(2, "body", malformed, 7, "a�b")])
    assert to_multiset(table.read()) == to_multiset(
        [(1, valid), (2, "a�b".encode()), (3, None)]
    )


def test_landed_files_are_staged_only_once(spark, stored, awkward_dir):
    lines_df = core.read(spark, awkward_dir, "landed_balance")
    single_run_table = stored("at_once")
    incremental_table = stored("in_steps")
    intake.stage_landed_files(single_run_table, lines_df, core.BALANCE_EXTRACT)
    for landed_df in (lines_df.filter("file_name = 'mixed.txt'"), lines_df, lines_df):
        intake.stage_landed_files(incremental_table, landed_df, core.BALANCE_EXTRACT)
    assert to_multiset(incremental_table.read()) == to_multiset(single_run_table.read())
    rejected_df = incremental_table.side_table("quarantine")
    assert to_multiset(rejected_df) == to_multiset(
        single_run_table.side_table("quarantine")
    )
    assert to_multiset(rejected_df.drop("reject_reason")) <= to_multiset(lines_df)


@pytest.mark.parametrize(("bad_rows", "passes"), [(1, True), (2, False)])
def test_batch_is_published_with_at_most_one_percent_invalid_rows(
    spark, stored, bad_rows, passes
):
    valid_rows = [
        (n % 50, "Ann", "", "", march_datetime(1 + n // 50), 1)
        for n in range(100 - bad_rows)
    ]
    too_long_row = (1, "Иван", "", "", march_datetime(9), 1)
    batch = Table(
        "STG_X",
        "t",
        clients.staging(spark, valid_rows + [too_long_row] * bad_rows),
        ("id",),
    )
    published_table = stored("published")
    results_table = stored("verdicts")
    for _ in range(2):
        result = intake.validate_and_publish_batch(
            batch, {"name": 7, "city": None}, published_table, results_table
        ).first()
    assert (result.published, result.accepted_rows, published_table.exists()) == (
        passes,
        50,
        passes,
    )
    assert to_multiset(results_table.side_table("quarantine")) == to_multiset(
        [(*too_long_row, "too_long")] * bad_rows
    )
    if passes:
        assert to_multiset(published_table.read()) == to_multiset(valid_rows[-50:])


@pytest.mark.parametrize(
    "job",
    ["history_append", "snapshot_backlog_replay", "snapshot_load_with_tombstones"],
)
def test_loaded_history_is_complete_when_reopened_by_path(
    spark, data_dir, tmp_path, job
):
    result_count = all_jobs()[job](spark, data_dir, str(tmp_path)).count()
    (table_dir,) = tmp_path.iterdir()
    prior_df, staging_df = core.read_pair(
        spark, data_dir, table_dir.name.removeprefix("ods_")
    )
    prior_df = (
        increments.get_rows_before_batch(prior_df, staging_df)
        if "tombstones" in job
        else prior_df
    )
    all_rows = to_multiset(StoredTable(spark, table_dir).read())
    assert to_multiset(prior_df) < all_rows
    assert all_rows.total() == result_count + (
        0 if job == "history_append" else prior_df.count()
    )


def test_origin_is_pinned_on_first_write(spark, stored, tmp_path):
    source_path = f"{tmp_path}/old rows"
    df = spark.range(4).selectExpr("id", "int(id % 2) AS part")
    df.write.partitionBy("part").parquet(source_path)
    origins = {
        "linked": ParquetOrigin.of(spark, source_path, "id < 2"),
        "copied": df.filter("id < 2"),
    }
    for name, origin in origins.items():
        stored(name, origin).append(df.filter("id = 3"), "first")
    df.write.mode("append").partitionBy("part").parquet(source_path)
    for table in (stored("linked"), stored("copied"), stored("copied", df)):
        assert to_multiset(table.read()) == to_multiset([(0, 0), (1, 1), (3, 1)])


def test_rolled_back_backlog_can_be_replayed(spark, history):
    for _ in range(2):
        assert loads.replay_backlog(
            history, clients.staging(spark), KEY_COLUMNS
        ).count() == len(LAST_LOAD)
        assert to_multiset(history.read()) == to_multiset([*EARLIER_LOADS, *LAST_LOAD])
        maintenance.roll_back(history, 3, KEY_COLUMNS)
        assert to_multiset(history.read()) == to_multiset(EARLIER_LOADS)
