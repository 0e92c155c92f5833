import pytest
from pyspark.sql import functions as F

from layerwarden.jobs import core
from layerwarden.operators import changes, increments, timeline
from layerwarden.operators.versions import latest_version
from tests import clients
from tests.clients import EARLIER_LOADS, LAST_LOAD, SNAPSHOT
from tests.support import to_multiset, create_df, march_datetime

KEY_COLUMNS = ["id"]


def counts(spark, history_rows, staged_rows):
    """Return the insert, update, delete and loaded row counts, followed by the consistency flag."""
    history = clients.history(spark, history_rows)
    staging = clients.staging(spark, staged_rows)
    return tuple(increments.reconcile(history, staging, KEY_COLUMNS).first())


def test_detects_and_reconciles_client_changes(spark):
    history = clients.history(spark)
    staging = clients.staging(spark)
    inserts = increments.detect_inserts(history, staging, KEY_COLUMNS)
    assert to_multiset(
        inserts.select("id", "insert_kind", "deleted_ts")
    ) == to_multiset([(5, "revived", march_datetime(5)), (7, "new", None)])
    assert to_multiset(
        increments.detect_updates(history, staging, KEY_COLUMNS, shown=["city"])
    ) == to_multiset(
        [(2, "city", march_datetime(5), march_datetime(11), "Paris", "Lyon")]
    )
    assert to_multiset(
        increments.detect_deletes(history, staging, KEY_COLUMNS).select("id")
    ) == to_multiset([(4,)])
    assert tuple(increments.reconcile(history, staging, KEY_COLUMNS).first()) == (
        2,
        1,
        1,
        4,
        True,
    )
    assert increments.reconcile_keys(history, staging, KEY_COLUMNS).collect() == []
    assert increments.reconcile_values(history, staging, KEY_COLUMNS).collect() == []
    assert increments.incremental_delta(history, staging, KEY_COLUMNS).collect() == []


def test_no_deletes_or_reinserts_without_soft_delete_column(spark):
    history = clients.history(spark).drop("tech_is_deleted")
    result = increments.reconcile(history, clients.staging(spark), KEY_COLUMNS)
    assert tuple(result.first()) == (1, 1, 0, 4, False)


def test_null_keys_never_match(spark):
    row = (None, "Ann", "Oslo", None)
    assert counts(
        spark, [(*row, march_datetime(1), 1, 0)], [(*row, march_datetime(2), 2)]
    ) == (1, 0, 1, 0, False)


def test_prior_row_with_null_delete_flag_produces_no_change(spark):
    history = [
        (1, "Ann", "", "", march_datetime(1), 1, None),
        (2, "Bob", "", "", march_datetime(1), 1, None),
    ]
    assert counts(spark, history, [(1, "Anna", "", "", march_datetime(2), 2)]) == (
        0,
        0,
        0,
        0,
        True,
    )


def test_staged_row_with_null_load_timestamp_counts_as_present(spark):
    history = [
        (1, "Ann", "", "", march_datetime(1), 1, 0),
        (2, "Bob", "", "", march_datetime(1), 1, 0),
    ]
    staged = [(1, "Ann", "", "", None, 2), (2, "Bob", "", "", march_datetime(2), 2)]
    assert counts(spark, history, staged) == (0, 0, 0, 0, True)


def test_history_rows_within_batch_window_are_neither_prior_nor_loaded(spark):
    staged = [
        (1, "Ann", "", "", march_datetime(2), 2),
        (1, "Ann", "", "", march_datetime(4), 2),
    ]
    assert counts(spark, [(1, "Ann", "", "", march_datetime(3), 1, 0)], staged) == (
        1,
        0,
        0,
        0,
        False,
    )


def test_no_updates_without_business_columns(spark):
    business_columns = ["name", "city", "note"]
    history = clients.history(spark).drop(*business_columns)
    staging = clients.staging(spark).drop(*business_columns)
    assert tuple(increments.reconcile(history, staging, KEY_COLUMNS).first()) == (
        2,
        0,
        1,
        4,
        False,
    )
    assert increments.reconcile_values(history, staging, KEY_COLUMNS).collect() == []


def test_key_reconciliation_detects_errors_that_cancel_out_in_totals(spark):
    unexpected_row = (1, "Ann", "Oslo", None, march_datetime(11), 3, 0)
    rows = [*EARLIER_LOADS, *LAST_LOAD[:-1], unexpected_row]
    assert counts(spark, rows, SNAPSHOT) == (2, 1, 1, 4, True)
    mismatches = increments.reconcile_keys(
        clients.history(spark, rows), clients.staging(spark), KEY_COLUMNS
    )
    assert to_multiset(mismatches) == to_multiset(
        [(7, "insert", 0, "missing"), (1, "none", 1, "unexpected")]
    )


def test_latest_version_breaks_ties_by_max_row_with_nulls_lowest_and_binary_collation(
    spark,
):
    expected_row = (1, "\U0001f9fe", None, None, march_datetime(1), 1)
    rows = [
        (1, None, "z", "z", march_datetime(1), 9),
        (1, "～", "z", "z", march_datetime(1), 9),
        expected_row,
    ]
    rows += [(1, "\U0001f9ff", "z", "z", None, 9), (2, "only", "", "", None, 1)]
    latest = latest_version(clients.staging(spark, rows * 2), KEY_COLUMNS)
    assert (
        to_multiset(latest)
        == to_multiset([expected_row, rows[-1]])
        == to_multiset(latest_version(latest, KEY_COLUMNS))
    )


def test_detected_changes_are_disjoint_and_match_totals_after_repartitioning(
    spark, awkward_dir
):
    history, staging = core.read_pair(spark, awkward_dir, "holder")
    repartitioned_args = (
        history.repartition(7),
        staging.repartition(5),
        core.HOLDER_KEY,
    )
    detectors = (
        increments.detect_inserts,
        increments.detect_updates,
        increments.detect_deletes,
    )
    ids_by_change_type = [
        [row.holder_id for row in detect(*repartitioned_args).collect()]
        for detect in detectors
    ]
    non_null_ids = [
        holder_id
        for holder_ids in ids_by_change_type
        for holder_id in holder_ids
        if holder_id is not None
    ]
    assert len(non_null_ids) == len(set(non_null_ids))
    totals = increments.reconcile(history, staging, core.HOLDER_KEY).first()
    assert totals[:3] == tuple(map(len, ids_by_change_type))


def test_query_planning_handles_wide_keyed_table(spark):
    value_columns_ddl = ", ".join(f"c{i} int" for i in range(120))

    def create_wide_df(day, changed):
        values = [int(changed and i == 57) for i in range(120)]
        rows = [(key, *values, march_datetime(day), 1) for key in range(3)]
        return create_df(
            spark,
            f"id int, {value_columns_ddl}, tech_load_ts timestamp_ntz, tech_job_id int",
            rows,
        )

    history = (
        create_wide_df(1, False)
        .union(create_wide_df(3, False))
        .withColumn("tech_is_deleted", F.lit(0))
    )
    staging = create_wide_df(2, True)
    assert (
        increments.detect_updates(history, staging, KEY_COLUMNS).first().changed_columns
        == "c57"
    )
    assert increments.reconcile_values(history, staging, KEY_COLUMNS).count() == 3
    assert (
        len(
            increments.incremental_delta(history, staging, KEY_COLUMNS)
            .dropna()
            .collect()
        )
        == 3
    )
    assert (
        len(changes.compute_snapshot_changes(history, staging, KEY_COLUMNS).collect())
        == 3
    )
    assert len(timeline.compact_history(history, KEY_COLUMNS).collect()) == 3
    assert len(timeline.count_column_changes(history, KEY_COLUMNS).collect()) == 120


@pytest.mark.parametrize(
    ("stored", "same", "other"),
    [
        ("1.50::decimal(18,2)", "1.5::decimal(20,4)", "1.5001::decimal(20,4)"),
        ("9007199254740993", "9007199254740993.0", "9007199254740992.0"),
        ("7L", "'7'", "'7.4'"),
        ("NULL::bigint", "NULL::string", "'seven'"),
        (
            "date'2024-03-01'",
            "timestamp_ntz'2024-03-01'",
            "timestamp_ntz'2024-03-01 00:01:00'",
        ),
        ("'é'::binary", "'é'", "'e'"),
        ("map('a', 1, 'b', 2)", "map('b', 2, 'a', 1)", "map('a', 2, 'b', 1)"),
        (
            "array(struct(map(1, 2)))",
            "array(struct(map(1, 2)))",
            "array(struct(map(1, 3)))",
        ),
    ],
)
def test_values_are_compared_across_types_and_inside_maps(spark, stored, same, other):
    history = spark.range(2).selectExpr(
        "id", f"{stored} AS v", "date'2024-03-01' AS tech_load_ts"
    )
    staging = spark.range(2).selectExpr(
        "id", f"IF(id = 0, {same}, {other}) AS v", "date'2024-03-02' AS tech_load_ts"
    )
    assert tuple(increments.reconcile(history, staging, KEY_COLUMNS).first()) == (
        0,
        1,
        0,
        0,
        False,
    )
    updates = increments.detect_updates(history, staging, KEY_COLUMNS)
    assert to_multiset(updates.select("id", "changed_columns")) == {(1, "v"): 1}


def test_staged_string_keys_match_numeric_keys_only_when_castable(spark):
    staging = clients.staging(spark).withColumn(
        "id", F.expr("IF(id = 1, 'one', id::string)")
    )
    totals = increments.reconcile(clients.history(spark), staging, KEY_COLUMNS).first()
    assert (totals.inserts, totals.updates, totals.deletes) == (3, 1, 2)
