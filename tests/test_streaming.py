"""Streaming tests that feed out-of-order increments, with a stop or simulated crash after each."""

import random

import pyarrow.parquet as pq
import pytest

from layerwarden import StoredTable
from layerwarden.jobs import all_jobs, core, streams
from layerwarden.operators.versions import get_unversionable_rows
from layerwarden.sources.files import read_file_stream
from layerwarden.streaming.loads import (
    append_changed_versions,
    maintain_current_state,
    match_increments,
)
from layerwarden.streaming.runner import STATE_DEFAULTS, StreamOutput
from tests import awkward_warehouse, clients
from tests.support import (
    assert_same_rows,
    to_multiset,
    index_by_key,
    march_datetime,
    run_named_sql,
)

STREAMED_TABLES = {
    "stream_load_monitor": ["ods_balance", "stg_balance"],
    "stream_column_checks": ["ods_filing"],
    "stream_duplicate_keys": ["ods_holder"],
    "stream_latest_version": ["ods_holder"],
    "stream_history_append": ["stg_balance"],
    "stream_increment_matching": ["ods_balance", "stg_balance"],
    "stream_landing_validation": ["landed_balance"],
    "stream_load_sessions": ["ods_balance"],
}
NUM_INCREMENTS = 3


def delete_last_commit(output_dir):
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in output_dir.glob("_*checkpoint/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_incrementally(spark, name, source_dir, output_dir):
    tables = awkward_warehouse.generate_tables(seed=1)
    streamed_tables = {table: tables.pop(table) for table in STREAMED_TABLES[name]}
    awkward_warehouse.write(tables, source_dir)
    for increment in range(NUM_INCREMENTS):
        for table, rows in streamed_tables.items():
            shuffled_indices = random.Random(table).sample(range(len(rows)), len(rows))
            table_dir = source_dir / f"{table}.parquet"
            table_dir.mkdir(exist_ok=True)
            increment_rows = rows.take(shuffled_indices[increment::NUM_INCREMENTS])
            pq.write_table(increment_rows, table_dir / f"{increment}.parquet")
        result_df = all_jobs()[name](spark, str(source_dir), str(output_dir))
        if increment == 1:
            delete_last_commit(output_dir)
    return result_df


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_result_is_independent_of_order_batching_and_restarts(
    spark, name, awkward_dir, tmp_path_factory
):
    source_dir = tmp_path_factory.mktemp("source")
    output_dir = tmp_path_factory.mktemp("output")
    result_df = run_incrementally(spark, name, source_dir, output_dir)
    expected = run_named_sql(awkward_dir, name)
    assert_same_rows(result_df, expected)

    if name == "stream_latest_version":
        null_key_df = core.read(spark, awkward_dir, "ods_holder").filter(
            "holder_id IS NULL"
        )
        assert to_multiset(
            spark.read.parquet(f"{output_dir}/quarantine").drop("reason")
        ) == to_multiset(null_key_df)
    if name == "stream_landing_validation":
        rejected_count = sum(
            file["data_lines"] - file["good_lines"] for file in expected
        )
        quarantine_df = spark.read.parquet(f"{output_dir}/quarantine")
        assert (
            len(index_by_key(quarantine_df, "file_name", "line_no")) == rejected_count
        )
    if name == "stream_history_append":
        unversionable_df = get_unversionable_rows(
            core.read(spark, awkward_dir, "stg_balance"), core.BALANCE_KEY
        )
        quarantine_df = StoredTable(spark, output_dir / "versions").side_table(
            "quarantine"
        )
        assert to_multiset(quarantine_df) == to_multiset(unversionable_df)


@pytest.mark.parametrize("table", streams.SCHEMAS)
def test_declared_schemas_match_stored_schemas(spark, data_dir, table):
    stream_df = read_file_stream(
        spark, core.table_path(data_dir, table), streams.SCHEMAS[table]
    )
    assert stream_df.dtypes == core.read(spark, data_dir, table).dtypes


def test_running_job_ignores_late_versions_of_deleted_keys(spark, tmp_path):
    def append_rows(*rows):
        clients.history(spark, rows).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/in"
        )

    append_rows(
        (1, "Ann", "", "", march_datetime(2), 1, 0),
        (2, "Bob", "", "", march_datetime(2), 1, 0),
    )
    versions_df = read_file_stream(spark, f"{tmp_path}/in", clients.HISTORY_SCHEMA)
    output = StreamOutput(f"{tmp_path}/out", every="0 seconds")
    job = maintain_current_state(versions_df, ["id"], output)
    try:
        assert all(spark.conf.get(name, None) is None for name in STATE_DEFAULTS)
        job.queries[0].processAllAvailable()
        assert sorted(index_by_key(job.read(), "id")) == [1, 2]
        for row in (
            (1, "Ann", "", "", march_datetime(5), 3, 1),
            (1, "Late", "", "", march_datetime(4), 2, 0),
        ):
            append_rows(row)
            job.queries[0].processAllAvailable()
            assert sorted(index_by_key(job.read(), "id")) == [2]
    finally:
        job.stop()


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_without_input_files_returns_empty_result(
    spark, name, awkward_dir, tmp_path
):
    tables = awkward_warehouse.generate_tables(seed=1)
    for table in STREAMED_TABLES[name]:
        del tables[table]
        (tmp_path / f"{table}.parquet").mkdir()
    awkward_warehouse.write(tables, tmp_path)
    result_df = all_jobs()[name](spark, str(tmp_path))
    assert (result_df.columns, result_df.collect()) == (
        list(run_named_sql(awkward_dir, name)[0]),
        [],
    )


def corrupt_logged_batches(log_dir, batch_ids):
    """Corrupt the Parquet files logged by the given batches so that reading them fails."""
    files = [
        file
        for batch_id in batch_ids
        for file in log_dir.glob(f"*-batch-{batch_id}-*/rows/*.parquet")
    ]
    assert files
    for file in files:
        file.write_bytes(b"made-up damage")


def test_late_version_is_merged_without_reading_older_log_batches(spark, tmp_path):
    def run_increment(*versions):
        rows = [(1, "Ann", city, "", march_datetime(day), 1) for day, city in versions]
        clients.staging(spark, rows).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/in"
        )
        staged_df = read_file_stream(spark, f"{tmp_path}/in", clients.STAGING_SCHEMA)
        output = StreamOutput(f"{tmp_path}/out")
        job = append_changed_versions(
            staged_df, clients.staging(spark, []), ["id"], output
        )
        return sorted(row.tech_load_ts.day for row in job.finish().collect())

    run_increment((1, "Oslo"), (2, "Rome"))
    run_increment((3, "Rome"), (4, "Bern"))
    assert run_increment((20, "Riga"), (21, "Riga")) == [1, 2, 4, 20]
    corrupt_logged_batches(tmp_path / "out/versions", [0, 1])
    assert run_increment((10, "Bern"), (15, "Riga"), (22, "Oslo")) == [1, 2, 4, 15, 22]


def test_staged_key_is_matched_without_reading_older_log_batches(spark, tmp_path):
    def run_increment(**days_by_layer):
        for layer, days in days_by_layer.items():
            df = clients.staging(
                spark, [(1, "", "", "", march_datetime(day), 1) for day in days]
            )
            df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{layer}")
        layer_dfs = (
            read_file_stream(spark, f"{tmp_path}/{layer}", clients.STAGING_SCHEMA)
            for layer in days_by_layer
        )
        result = (
            match_increments(*layer_dfs, ["id"], StreamOutput(f"{tmp_path}/out"))
            .finish()
            .first()
        )
        return result.staged_ts.day, result.loaded

    assert run_increment(staged=[1], history=[1, 2]) == (1, 1)
    assert run_increment(staged=[], history=[1, 9, 9]) == (1, 2)
    corrupt_logged_batches(tmp_path / "out/stamps", [0])
    assert run_increment(staged=[9, 2], history=[9]) == (9, 3)
