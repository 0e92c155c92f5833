"""Candidate key discovery: find the minimal column sets that could serve as a table's key.

Exact distinct counts for all 2^n sets would shuffle the table 2^n times. Adding a column never
lowers a distinct count, so the result is determined by the *border* of the column set lattice: the
minimal keys and the maximal non-keys. HyperLogLog sketches estimate the border without shuffling
the table, and only the border is counted exactly. If an exact count contradicts an estimate, the
border is recomputed and its new sets are counted too, so the result never depends on an estimate.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerwarden.functions.columns import cols
from layerwarden.functions.hashing import key_hash
from layerwarden.operators.frames import union_all
from layerwarden.session import checkpoint

ColumnSet = frozenset[str]

# Maximum number of column sets per scan. Also the maximum number of columns in grouping sets.
_SETS_PER_SCAN = 64


def _estimate_counts(
    rows: DataFrame, column_sets: Sequence[ColumnSet]
) -> dict[ColumnSet, int]:
    """Return the approximate distinct count of each column set."""
    estimates = {}
    for start in range(0, len(column_sets), _SETS_PER_SCAN):
        batch = column_sets[start : start + _SETS_PER_SCAN]
        aliases = {
            name: f"h{i}" for i, name in enumerate(sorted(frozenset().union(*batch)))
        }
        hashed_df = rows.select(
            *(key_hash([name]).alias(aliases[name]) for name in aliases)
        )
        hash_args = (
            ", ".join(aliases[name] for name in sorted(col_set)) for col_set in batch
        )
        estimate_exprs = (
            f"hll_sketch_estimate(hll_sketch_agg(xxhash64({args}), 14))"
            for args in hash_args
        )
        estimates.update(zip(batch, hashed_df.selectExpr(*estimate_exprs).first()))
    return estimates


def _count_distinct_exact(
    rows: DataFrame, columns: Sequence[str], column_sets: Sequence[ColumnSet]
) -> DataFrame:
    """Return ``key_columns``, ``key_size`` and the exact ``distinct_count`` of each column set."""
    used_columns = [
        name for name in columns if any(name in col_set for col_set in column_sets)
    ]
    if len(column_sets) == 1:
        return (
            rows.select(*cols(used_columns))
            .distinct()
            .agg(
                F.lit(",".join(used_columns)).alias("key_columns"),
                F.lit(len(used_columns)).alias("key_size"),
                F.count("*").alias("distinct_count"),
            )
        )
    grouped_names = F.array_compact(
        F.array(
            *(
                F.when(F.grouping(column) == 0, name)
                for name, column in zip(used_columns, cols(used_columns))
            )
        )
    )
    return (
        rows.groupingSets(
            [cols(sorted(col_set)) for col_set in column_sets], *cols(used_columns)
        )
        .agg(
            F.array_join(grouped_names, ",").alias("key_columns"),
            F.size(grouped_names).alias("key_size"),
        )
        .groupBy("key_columns", "key_size")
        .agg(F.count("*").alias("distinct_count"))
    )


def _find_maximal_sets(column_sets: Iterable[ColumnSet]) -> list[ColumnSet]:
    """Return the sets that are not a subset of any other, largest first."""
    maximal_sets: list[ColumnSet] = []
    for col_set in sorted(column_sets, key=len, reverse=True):
        if not any(col_set <= other for other in maximal_sets):
            maximal_sets.append(col_set)
    return maximal_sets


def _find_minimal_uncovered_sets(
    columns: Sequence[str], non_keys: Sequence[ColumnSet]
) -> list[ColumnSet]:
    """Return the minimal non-empty sets that are not a subset of any set in ``non_keys``."""
    minimal_sets = [frozenset([name]) for name in columns]
    for non_key in non_keys:
        covered_sets = [col_set for col_set in minimal_sets if col_set <= non_key]
        minimal_sets = [col_set for col_set in minimal_sets if not col_set <= non_key]
        for name in (name for name in columns if name not in non_key):
            sets_with_column = [col_set for col_set in minimal_sets if name in col_set]
            extended_sets = (col_set | {name} for col_set in covered_sets)
            minimal_sets += [
                col_set
                for col_set in extended_sets
                if not any(map(col_set.issuperset, sets_with_column))
            ]
    return minimal_sets


def _expand_column_set(
    col_set: ColumnSet, columns: Sequence[str], keys: Collection[ColumnSet]
) -> ColumnSet:
    """Greedily add columns to ``col_set`` without making it a superset of a known key."""
    for name in columns:
        if not any(map((col_set | {name}).issuperset, keys)):
            col_set |= {name}
    return col_set


def _search_key_lattice(
    rows: DataFrame,
    columns: Sequence[str],
    counts: dict[ColumnSet, int],
    is_key: Callable[[ColumnSet], bool],
) -> tuple[list[ColumnSet], list[ColumnSet]]:
    """Return the minimal keys and maximal non-keys, adding any new estimates to ``counts``.

    The search is level-wise and never extends a key. Each non-key is also expanded with all columns
    that do not complete a known key; if the result is still a non-key, all its subsets are pruned.
    """
    while True:
        non_keys = _find_maximal_sets(
            col_set for col_set in counts if not is_key(col_set)
        )
        candidates = _find_minimal_uncovered_sets(columns, non_keys)
        uncounted_sets = [col_set for col_set in candidates if col_set not in counts]
        if not uncounted_sets:
            return candidates, non_keys
        counts |= _estimate_counts(rows, uncounted_sets)
        keys = list(filter(is_key, candidates))
        expanded_sets = {
            _expand_column_set(col_set, columns, keys)
            for col_set in uncounted_sets
            if not is_key(col_set)
        }
        counts |= _estimate_counts(rows, list(expanded_sets - counts.keys()))


def find_candidate_keys(
    rows: DataFrame, columns: Sequence[str], min_percent: int = 95
) -> DataFrame:
    """Find the minimal subsets of ``columns`` whose distinct count reaches ``min_percent`` of rows.

    Returns ``key_columns``, ``key_size``, ``distinct_count`` and ``row_count``, all exact. The cost
    scales with the number and size of the keys, not with the total number of column sets.
    """
    if not columns:
        raise ValueError("at least one column is needed")
    row_count, counts = rows.count(), {}

    def is_key(col_set: ColumnSet) -> bool:
        return counts[col_set] * 100 >= row_count * min_percent

    def format_columns(col_set: ColumnSet) -> str:
        return ",".join(name for name in columns if name in col_set)

    verified_sets, results = set(), []
    while True:
        keys, non_keys = _search_key_lattice(rows, columns, counts, is_key)
        batch = [
            col_set for col_set in (*keys, *non_keys) if col_set not in verified_sets
        ]
        if not batch:
            break
        del batch[_SETS_PER_SCAN:]
        while len(batch) > 1 and len(frozenset().union(*batch)) > _SETS_PER_SCAN:
            batch.pop()
        results.append(checkpoint(_count_distinct_exact(rows, columns, batch)))
        exact_counts = {
            row.key_columns: row.distinct_count for row in results[-1].collect()
        }
        counts.update(
            {col_set: exact_counts.get(format_columns(col_set), 0) for col_set in batch}
        )
        verified_sets.update(batch)

    return (
        union_all(results)
        .filter(F.col("key_columns").isin(list(map(format_columns, keys))))
        .withColumn("row_count", F.lit(row_count).cast("bigint"))
    )
