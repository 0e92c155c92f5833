"""Mix sources to target weights with Pareto order sampling, using only DataFrame operations.

Each source gets a target size. Its documents are first replicated as many full times as fit in the
target. The remainder is sampled without replacement, with each document's inclusion probability p
proportional to its priority. Documents are ranked by u/(1-u) divided by p/(1-p), where u is
uniform, and selected in that order until the sample reaches its fixed size. See Rosén, "On
Sampling with Probability Proportional to Size" (1997).

The sample size is measured in the same unit as the targets, such as words. With a size of 1 per
document, this is the textbook design with a fixed number of documents.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerwarden.functions.columns import col
from layerwarden.llm.frames import join_lookup, unique_column_name
from layerwarden.session import materialize

# The sample cutoff is located with successively finer histograms of the log rank, whose density is
# at most 1/4. After these two passes, only 1/65,536 of a source's documents remain to be sorted.
_BINS_PER_UNIT = (16, 16_384)


class _SamplingUnit(NamedTuple):
    """Column expressions for a document's size, priority and random log-odds (``luck``)."""

    size: Column
    priority: Column
    luck: Column

    def inclusion(self, plan: Column) -> Column:
        return self.priority * plan["inclusion_per_priority"]

    def rank(self, plan: Column) -> Column:
        """Return the log Pareto rank, or null if inclusion is certain or impossible."""
        prob = self.inclusion(plan)
        return F.when((prob > 0) & (prob < 1), self.luck - F.log(prob) + F.log1p(-prob))


def _positive_or_zero(value: Column) -> Column:
    """Return the value if it is finite and positive, otherwise zero."""
    return F.when((value > 0) & (value < float("inf")), value).otherwise(0)


def _allocate_target_sizes(
    sources: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Allocate the total size by weight, redistributing what capped sources cannot supply."""
    weight = F.col("weight")
    capacity = F.col("source_size") * float(max_copies)
    size_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * size_per_weight >= capacity)
        num_capped, remaining_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * total_share
            - F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(weight * size_per_weight, capacity)
            )
        size_per_weight = remaining_size / uncapped_weight
        prev_num_capped = num_capped


def _find_cutoff_ranks(ranked: DataFrame) -> DataFrame:
    """Find the ``rank`` at which each source's cumulative size reaches ``wanted``.

    ``included`` indicates whether including the documents at that rank brings the sample closer to
    the requested size. Documents with a null rank are always selected and are counted first.
    """
    cumulative_size = F.sum("size").over(Window.partitionBy("key").orderBy("bin"))

    def find_cutoff_bin(df: DataFrame, rank_bin: Column) -> DataFrame:
        return (
            df.groupBy("key", "wanted", rank_bin.alias("bin"))
            .agg(F.sum("size").alias("size"))
            .withColumn("wanted", F.col("wanted") - (cumulative_size - F.col("size")))
            .filter("wanted > 0 AND wanted <= size")
        )

    for resolution in _BINS_PER_UNIT:
        rank_bin = F.floor(F.col("rank") * resolution)
        ranked = join_lookup(
            ranked,
            F.col("key"),
            materialize(find_cutoff_bin(ranked, rank_bin)),
            lambda match: {"bin": match["bin"], "wanted": match["wanted"]},
        ).filter(rank_bin == F.col("bin"))
    return find_cutoff_bin(ranked, F.col("rank")).select(
        "key",
        F.col("bin").alias("rank"),
        (2 * F.col("wanted") >= F.col("size")).alias("included"),
    )


def _build_sampling_plans(
    units: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Return one row per source with the parameters needed to sample its documents."""
    sources = units.groupBy("key").agg(
        F.sum("size").alias("source_size"),
        # Decimal sums are order-independent, so reruns produce bit-identical results.
        F.sum((F.col("size") * F.col("priority")).cast("decimal(38, 9)")).alias("mass"),
    )
    sources = join_lookup(
        sources,
        F.col("key"),
        weights,
        lambda match: {"weight": _positive_or_zero(match["weight"])},
    )
    full_copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - full_copies * F.col("source_size")
    plans = _allocate_target_sizes(
        materialize(sources), total_share, max_copies
    ).withColumns(
        {
            "whole": full_copies,
            "wanted": remainder,
            "inclusion_per_priority": F.try_divide(remainder, "mass"),
        }
    )
    unit = _SamplingUnit(*map(F.col, _SamplingUnit._fields))
    ranked = join_lookup(
        units.filter("size > 0 AND priority > 0"),
        F.col("key"),
        plans,
        lambda plan: {"rank": unit.rank(plan), "wanted": plan["wanted"]},
    )
    return materialize(
        join_lookup(
            plans,
            F.col("key"),
            _find_cutoff_ranks(ranked),
            lambda cutoff: {"end": cutoff},
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    *,
    priority: Column | None = None,
    total_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    ``weights`` must contain the source column and ``weight``. ``total_share`` of the total size is
    allocated to sources by weight, capped at ``max_copies`` times each source's own size. The mix
    misses a source's target by at most half the size of the document at the cutoff. ``priority``
    defaults to the log of the size, which favours complete documents over fragments. The result
    adds ``copies``, ``size``, ``taken`` (size times copies), ``source_size`` and ``target``.

    A null source is treated as a regular source. Null or negative sizes, priorities and weights
    count as 0, as does a missing weight; if a source has several weights, the maximum is used.
    Documents of size 0 are never selected, and those of priority 0 appear only in full copies of
    their source, even if it then falls short of its target. Rows with the same id (including null),
    source and size get the same random value and are ranked as one document. Existing columns with
    an output column's name are overwritten. Empty input produces empty output.
    """
    # Use a temporary column so an expensive size expression is evaluated once, not in every branch.
    temp_column = unique_column_name(docs)
    docs = docs.withColumn(temp_column, size.cast("bigint"))
    size = _positive_or_zero(F.col(temp_column))
    priority = _positive_or_zero(
        (F.log1p(size) if priority is None else priority).cast("double")
    )
    row_hash = F.xxhash64(F.lit(seed), col(id_column), col(source_column), size)
    uniform = (F.shiftrightunsigned(row_hash, 12) + 0.5) / 2.0**52
    unit_struct = F.struct(
        size.alias("size"),
        priority.alias("priority"),
        F.log(uniform / (1 - uniform)).alias("luck"),
    )
    # Until the final join, the ``size`` column is a struct of all three sampling fields.
    docs_with_units = docs.withColumn("size", unit_struct).drop(temp_column)
    unit = _SamplingUnit(*map(F.col("size").getField, _SamplingUnit._fields))
    source_key = col(source_column).alias("key")
    plans = _build_sampling_plans(
        materialize(docs_with_units.select(source_key, "size.*")),
        weights.groupBy(source_key).agg(
            F.max(F.col("weight").cast("double")).alias("weight")
        ),
        total_share,
        max_copies,
    )

    def build_output_columns(plan: Column) -> dict[str, Column]:
        rank, cutoff = unit.rank(plan), plan["end"]
        is_sampled = (
            (unit.inclusion(plan) >= 1)
            | (rank < cutoff["rank"])
            | ((rank == cutoff["rank"]) & cutoff["included"])
        )
        copies = plan["whole"] + F.when(is_sampled, 1).otherwise(0)
        copies = F.when(unit.size > 0, copies).otherwise(0).cast("int")
        return {
            "size": unit.size,
            "source_size": plan["source_size"],
            "target": plan["target"],
            "taken": unit.size * copies,
            "copies": copies,
        }

    return join_lookup(docs_with_units, col(source_column), plans, build_output_columns)


def explode_copies(mix: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times with a 1-based ``copy`` index; drop rows with no copies."""
    copy_indices = F.sequence(F.lit(1), F.col("copies"))
    return mix.withColumn("copy", F.explode(F.when(F.col("copies") > 0, copy_indices)))
