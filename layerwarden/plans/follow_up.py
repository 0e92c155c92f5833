"""Audit follow-up: extract the keys and rows behind an audit's counts so they can be fixed."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from layerwarden.checks import FINDING_COLUMNS, Check
from layerwarden.functions.columns import any_of, col, cols
from layerwarden.functions.labels import key_label
from layerwarden.functions.text import is_malformed
from layerwarden.model import TablePairRef, Table, TablePair
from layerwarden.operators import increments, keys, reports
from layerwarden.operators.frames import create_empty_df, union_all
from layerwarden.operators.prefilter import mark_possible_matches
from layerwarden.operators.skew import align_key_types, join_matching_keys
from layerwarden.plans.audit import AuditSettings, report_on_each
from layerwarden.session import materialize
from layerwarden.sources.reports import ReportStore

# Checks whose findings can be traced back to individual rows.
FOLLOW_UP_CHECKS = frozenset(
    {
        Check.HISTORY_DUPLICATE_KEYS,
        Check.LENGTH_LIMIT,
        Check.ENCODING,
        Check.INCREMENT,
        Check.STAGING_DUPLICATE_KEYS,
    }
)


@dataclass(frozen=True)
class FollowUpResult:
    """The stored result of a follow-up."""

    store: ReportStore
    name: str

    @property
    def findings(self) -> DataFrame:
        """One row per table, ``check_no``, ``finding`` and ``key_text``, with its ``row_count``."""
        return self.store.read("findings", self.name)

    def offending_rows(
        self, schema: str, table: str, layer: str = "history"
    ) -> DataFrame:
        """Return a table pair's full violating 'history' or 'staging' rows, once per check and finding."""
        return self.store.table_sheet(self.name, schema, table, layer).drop(
            "report_name"
        )


# A sheet name and a subset of that sheet's rows.
_SheetPart = tuple[str, DataFrame]


class _ViolatingKeys(NamedTuple):
    """The violating keys of one layer, with their ``check_no`` and ``finding``.

    ``row_bound``, if known, is the maximum number of rows per key value in that layer.
    """

    listed: DataFrame
    key: tuple[str, ...]
    row_bound: int | None


class _KeyViolations(NamedTuple):
    """The result of a key check: its findings and, per layer, the keys whose rows are stored."""

    findings: DataFrame
    lists: dict[str, _ViolatingKeys]


def _findings(
    violations_df: DataFrame, key: Sequence[str], count_column: str
) -> DataFrame:
    label = key_label([violations_df.schema[name] for name in key]).alias("key_text")
    return violations_df.select(
        "check_no", "finding", label, F.col(count_column).alias("row_count")
    )


def _build_key_violations(
    violations_df: DataFrame,
    key: Sequence[str],
    count_column: str,
    row_bound: int | None = None,
    **layers: Table,
) -> _KeyViolations:
    keys_df = violations_df.select(*cols(key), "check_no", "finding")
    keys_by_layer = {
        layer: _ViolatingKeys(
            align_key_types(table.rows, keys_df, key), tuple(key), row_bound
        )
        for layer, table in layers.items()
    }
    return _KeyViolations(_findings(violations_df, key, count_column), keys_by_layer)


def _stored(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, int | None]]:
    """Materialize ``rows`` and return the result with the ``metrics`` observed during the write."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def _find_duplicate_violations(
    table: Table, layer: str, check: Check
) -> _KeyViolations:
    duplicates_df = keys.get_duplicate_key_counts(
        table.rows, table.primary_key
    ).withColumns({"check_no": F.lit(check.value), "finding": F.lit("duplicate")})
    duplicates_df, metrics = _stored(duplicates_df, largest=F.max("_rows"))
    return _build_key_violations(
        duplicates_df,
        table.primary_key,
        "_rows",
        metrics["largest"] or 1,
        **{layer: table},
    )


def _find_increment_violations(history: Table, staging: Table) -> _KeyViolations:
    key = staging.business_key
    violations_df = increments.reconcile_keys(
        history.rows, staging.rows, key, history.tech
    )
    violations_df = materialize(
        violations_df.withColumn("check_no", F.lit(Check.INCREMENT.value))
    )
    return _build_key_violations(
        violations_df, key, "loaded", history=history, staging=staging
    )


def _iter_text_violation_exprs(
    table: Table, checks: Collection[Check]
) -> Iterator[Column]:
    """Yield a violation struct per text column and selected check. It is null for rows that pass."""
    length_func = F.char_length if table.limits_count_characters else F.octet_length
    for name, limit in table.text_limits.items():
        conditions = {Check.ENCODING: is_malformed(col(name))}
        if limit is not None and name not in table.fixed_width:
            conditions[Check.LENGTH_LIMIT] = length_func(col(name)) >= limit
        for check in conditions.keys() & checks:
            violation = F.struct(
                F.lit(check.value).alias("check_no"), F.lit(name).alias("finding")
            )
            yield F.when(conditions[check], violation)


def _compact_violations(violation_exprs: Sequence[Column]) -> Column:
    return F.array_compact(F.array(*violation_exprs))


def _build_text_violation_parts(table: Table, rows: DataFrame) -> list[_SheetPart]:
    counts_df = keys.count_rows_per_key(
        rows, ["check_no", "finding", *table.primary_key]
    )
    return [
        ("findings", _findings(counts_df, table.primary_key, "_rows")),
        ("history", rows),
    ]


def _iter_key_violations(
    pair: TablePair, checks: Collection[Check]
) -> Iterator[_KeyViolations]:
    history, staging = pair.history, pair.staging
    if Check.HISTORY_DUPLICATE_KEYS in checks and history.primary_key:
        yield _find_duplicate_violations(
            history, "history", Check.HISTORY_DUPLICATE_KEYS
        )
    if Check.STAGING_DUPLICATE_KEYS in checks and staging and staging.primary_key:
        yield _find_duplicate_violations(
            staging, "staging", Check.STAGING_DUPLICATE_KEYS
        )
    if Check.INCREMENT in checks and reports.has_increment(pair):
        yield _find_increment_violations(history, staging)


def _get_violating_keys(
    key_violations: Iterable[_KeyViolations], layer: str
) -> list[_ViolatingKeys]:
    """Return a layer's violating key sets. Sets on the same key columns share any known ``row_bound``."""
    key_sets = [
        violations.lists[layer]
        for violations in key_violations
        if layer in violations.lists
    ]
    row_bounds = {
        key_set.key: key_set.row_bound for key_set in key_sets if key_set.row_bound
    }
    return [
        key_set._replace(row_bound=row_bounds.get(key_set.key)) for key_set in key_sets
    ]


def _build_parts_in_single_scan(
    history: Table,
    key_sets: Sequence[_ViolatingKeys],
    violation_exprs: Sequence[Column],
) -> Iterator[_SheetPart]:
    """Materialize rows that fail a text check or may match a key set, and reuse them for every check."""
    rows = history.rows
    source_columns = cols(history.rows.columns)
    key_sets_by_flag = {
        f"_listed_{index}": key_set for index, key_set in enumerate(key_sets)
    }
    for flag, key_set in key_sets_by_flag.items():
        rows = mark_possible_matches(rows, key_set.listed, key_set.key, flag)
    rows = rows.filter(
        any_of(
            [*cols(key_sets_by_flag), *(expr.isNotNull() for expr in violation_exprs)]
        )
    )
    if violation_exprs:
        rows = rows.withColumn("_faults", _compact_violations(violation_exprs))
    candidates_df, flag_counts = _stored(
        rows, **{flag: F.count_if(flag) for flag in key_sets_by_flag}
    )
    for flag, key_set in key_sets_by_flag.items():
        flagged_df = candidates_df.filter(flag).select(*source_columns)
        row_bound = key_set.row_bound or flag_counts[flag]
        yield "history", join_matching_keys(
            flagged_df, key_set.listed, key_set.key, row_bound, prefiltered=True
        )
    if violation_exprs:
        yield from _build_text_violation_parts(
            history, candidates_df.select(*source_columns, F.inline("_faults"))
        )


def _parts(pair: TablePair, checks: Collection[Check]) -> Iterator[_SheetPart]:
    history = pair.history
    key_violations = list(_iter_key_violations(pair, checks))
    for violations in key_violations:
        yield "findings", violations.findings
    key_sets = _get_violating_keys(key_violations, "history")
    violation_exprs = list(_iter_text_violation_exprs(history, checks))
    if len(key_sets) + bool(violation_exprs) > 1:
        yield from _build_parts_in_single_scan(history, key_sets, violation_exprs)
    elif key_sets:
        yield "history", join_matching_keys(history.rows, *key_sets[0])
    elif violation_exprs:
        violations_df = materialize(
            history.rows.select("*", F.inline(_compact_violations(violation_exprs)))
        )
        yield from _build_text_violation_parts(history, violations_df)
    for key_set in _get_violating_keys(key_violations, "staging"):
        yield "staging", join_matching_keys(pair.staging.rows, *key_set)


def _build_sheets(pair: TablePair, checks: Collection[Check]) -> dict[str, DataFrame]:
    history, sheets = pair.history, defaultdict(list)
    schema = ", ".join(
        f"{column.name} {column.data_type}" for column in FINDING_COLUMNS
    )
    sheets["findings"].append(create_empty_df(history.rows.sparkSession, schema))
    for sheet, part in () if history.rows.isEmpty() else _parts(pair, checks):
        sheets[sheet].append(
            reports.prepend_table_id(history, part) if sheet == "findings" else part
        )
    return {sheet: union_all(parts) for sheet, parts in sheets.items()}


def follow_up(
    pairs: Iterable[TablePair | TablePairRef],
    store: ReportStore,
    settings: AuditSettings,
) -> FollowUpResult:
    """Write the keys and rows that fail the selected ``FOLLOW_UP_CHECKS`` to a dedicated store.

    * Checks 1 and 13 report 'duplicate' keys and store all of their rows.
    * Checks 3 and 4 report the column whose text is at its length limit or malformed, and store
      those rows. The length check skips fixed-width text, which is always at its limit. A table
      without a key is treated as a single group.
    * Check 6 reports the findings of ``reconcile_keys``, whether or not the check passes. It counts
      each key's loaded rows and stores all of that key's rows from both layers.

    Tables with an empty history have no findings. A follow-up resumes the same way as an audit.
    """
    if unsupported_checks := sorted(map(int, set(settings.checks) - FOLLOW_UP_CHECKS)):
        raise ValueError(f"the checks {unsupported_checks} have no offending rows")
    report_on_each(
        pairs, store, settings, lambda pair: _build_sheets(pair, settings.checks)
    )
    return FollowUpResult(store, settings.report_name)
