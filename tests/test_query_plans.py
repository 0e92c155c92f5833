"""Tests for the physical plan properties that the library relies on to scale."""

import re

import pytest

from layerwarden.checks import Check
from layerwarden.jobs import all_jobs, core
from layerwarden.model import Table, TablePair
from layerwarden.operators import keys, profile, reports, timeline, validation, values
from layerwarden.session import override_settings


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that captures the physical plan with automatic broadcast joins disabled."""

    def explain(df):
        overrides = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
        with override_settings(spark, overrides):
            capsys.readouterr()
            df.explain()
            return capsys.readouterr().out

    return explain


@pytest.fixture
def job_plan(spark, data_dir, plan_of):
    return lambda name: plan_of(all_jobs()[name](spark, data_dir))


def count_table_scans(plans, table):
    return len(re.findall(rf"FileScan .*/{table}\.parquet", "".join(plans)))


def get_scanned_columns(plan):
    """Return the column names read by each scan in the plan."""
    return [
        re.findall(r"(\w+):", fields)
        for fields in re.findall(r"ReadSchema: (.*)", plan)
    ]


def test_profile_scans_each_column_once_without_shuffling_values(
    spark, data_dir, plan_of
):
    filings_df = core.read(spark, data_dir, "ods_filing")
    plan = plan_of(
        profile.profile_columns(filings_df, (*profile.BASIC_METRICS, "malformed_count"))
    )
    assert sorted(
        name for scan in get_scanned_columns(plan) for name in scan
    ) == sorted(filings_df.columns)
    assert "hashpartitioning" not in plan and "SortAggregate" not in plan


def test_key_checks_share_single_scan_of_key_columns(spark, data_dir, plan_of):
    primary_key = core.HISTORY_KEYS["ods_balance"]
    summary_df = keys.summarize_keys(
        core.read(spark, data_dir, "ods_balance"), primary_key, core.BALANCE_KEY
    )
    assert get_scanned_columns(plan_of(summary_df)) == [list(primary_key)]


def test_row_count_scans_no_columns(spark, data_dir, plan_of):
    pair = TablePair(
        Table("ODS_CORE", "balance", core.read(spark, data_dir, "ods_balance"))
    )
    assert get_scanned_columns(
        plan_of(reports.build_general_report(pair, {Check.HISTORY_ROWS}))
    ) == [[]]


def test_latest_version_uses_partial_aggregation_before_shuffle(job_plan):
    after_shuffle, before_shuffle = job_plan("latest_version").split("Exchange")
    assert "partial_max" in before_shuffle and "Window" not in after_shuffle


def test_full_reconciliation_shuffles_each_layer_once(job_plan):
    plan = job_plan("reconcile_with_deletes")
    assert (plan.count("Exchange hashpartitioning"), plan.count("Join")) == (2, 1)


@pytest.mark.parametrize("name", ["detect_updates", "incremental_delta"])
def test_history_is_filtered_to_staged_keys_and_shuffled_once(job_plan, name):
    plan = job_plan(name)
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)", plan)
    assert (shuffle_keys.count("account_id"), len(shuffle_keys)) == (2, 3)
    assert (plan.count("SortMergeJoin"), plan.count("Join")) == (1, 2)
    assert plan.index("LeftSemi") > plan.rindex("Exchange hashpartitioning(account_id")


def test_batch_cutoff_filter_is_pushed_down(job_plan):
    plan = job_plan("loaded_rows")
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(tech_load_ts", plan)


def test_top_values_are_limited_before_shuffle(job_plan):
    assert re.search(r"WindowGroupLimit .* 10, Partial", job_plan("frequent_values"))


@pytest.mark.parametrize(
    "check", [validation.parse_lines, validation.prevalidate_lines]
)
def test_each_line_is_split_once(spark, data_dir, plan_of, check):
    lines_df = check(core.read(spark, data_dir, "landed_balance"), core.BALANCE_EXTRACT)
    assert plan_of(lines_df.filter("reject_reason IS NULL")).count("split(") == 1


@pytest.mark.usefixtures("hot_keys_everywhere")
def test_hot_keys_are_windowed_per_range_partition(job_plan):
    plan = job_plan("version_intervals")
    assert "shufflepartitionidpassthrough" in plan.lower() and "LeftAnti" in plan
    assert "hashpartitioning(_range" not in plan
    assert not re.search("NestedLoop|Cartesian|EvalPython|SinglePartition", plan)


@pytest.mark.parametrize(
    ("check", "measure"),
    [(Check.LENGTH_LIMIT, "max"), (Check.LENGTH_USE, "max"), (Check.ENCODING, "count")],
)
def test_text_check_scans_only_text_columns_and_computes_only_its_metric(
    spark, data_dir, plan_of, check, measure
):
    table = Table("ODS_CORE", "balance", core.read(spark, data_dir, "ods_balance"))
    plan = plan_of(reports.build_detail_report(table, {check}))
    assert get_scanned_columns(plan) == [["currency", "product", "status", "memo"]]
    assert re.findall(r"partial_(\w+)", plan) == [measure] * 4


def test_values_are_grouped_by_digest_without_hex_encoding(
    spark, data_dir, plan_of, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        values, "checkpoint", lambda df: plans.append(plan_of(df)) or df
    )
    values.find_most_frequent_values(
        core.read(spark, data_dir, "ods_filing").select("body")
    )
    assert re.search(
        r"hashpartitioning\(column_name#\d+, head#\d+, digest|_groupingexpr", plans[0]
    )
    assert "sha2" in plans[0] and not re.search(r"\bhex\(", plans[0])


def test_full_rows_are_grouped_only_for_candidate_duplicate_keys(
    spark, data_dir, plan_of
):
    balances_df = core.read(spark, data_dir, "ods_balance")
    primary_key = core.HISTORY_KEYS["ods_balance"]
    plan = plan_of(keys.find_duplicate_keys(balances_df, primary_key))
    assert get_scanned_columns(plan) == [balances_df.columns, list(primary_key)]
    assert (
        plan.index("LeftSemi")
        > re.search("Exchange hashpartitioning.*memo", plan).start()
    )


@pytest.mark.parametrize("name", ["version_intervals", "state_at_month_ends"])
def test_timeline_jobs_prune_unused_columns(job_plan, monkeypatch, name):
    monkeypatch.setattr(timeline, "materialize", lambda df: df)
    scanned_columns = {
        column for scan in get_scanned_columns(job_plan(name)) for column in scan
    }
    assert "amount" in scanned_columns and scanned_columns.isdisjoint(
        {"memo", "value_date", "tech_job_id"}
    )
