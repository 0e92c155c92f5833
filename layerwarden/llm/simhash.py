"""Near-duplicate detection using SimHash and covering locality-sensitive hashing.

For any set of ``radius`` bits, a covering family of bit masks contains a mask that clears them all.
Two fingerprints within that Hamming distance therefore collide under at least one mask, so there
are no false negatives. See Pagh, "Locality-sensitive Hashing without False Negatives" (2016).

Identical fingerprints are deduplicated first. Oversized buckets are split recursively, using masks
over the bits not yet selected, until every bucket is small. Each bucket then emits a spanning
forest rather than all of its edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from layerwarden.functions.columns import col
from layerwarden.llm.components import connected_components
from layerwarden.llm.frames import (
    join_lookup,
    broadcast_if_small,
    text_of,
    unique_column_name,
)
from layerwarden.llm.tokens import text_udf
from layerwarden.operators.frames import union_all
from layerwarden.session import materialize

MAX_RADIUS = 6
_SEED = 42


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a text as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "big", signed=True
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Return the SimHash fingerprint of a non-null text column.

    Words are split on ASCII whitespace, and A-Z is lowercased. A bit is set if it is set in the
    XXH64 (seed 42) of more than half of the space-joined shingles, including duplicates. A text
    with too few words forms a single shingle, and a text with no words has fingerprint 0.
    """
    return text_udf(
        lambda texts: [
            compute_fingerprint(value, shingle_words) for value in texts.to_pylist()
        ],
        "bigint",
    )(text.cast("binary"))


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return masks extending ``base_mask`` such that one excludes any given ``radius`` free bits.

    Each free bit (one not set in ``base_mask``) is assigned a non-zero binary vector of length
    ``radius + 1``. The mask for such a vector v selects the bits whose vector has an odd dot
    product with v. No ``radius`` vectors span the whole space, so some v has an even dot product
    with all of them. Masks are signed, like fingerprints.
    """
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    # Unit vectors come first so that every mask selects a new bit and buckets can always be split.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    masks = set()
    for v in vectors:
        selected_bits = (
            b
            for i, b in enumerate(free_bits)
            if (vectors[i % len(vectors)] & v).bit_count() % 2
        )
        masks.add(
            base_mask
            | sum(-(1 << 63) if bit == 63 else 1 << bit for bit in selected_bits)
        )
    return sorted(masks)


def _spanning_links(fingerprints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Yield index pairs linking each bucket member to the first one in its connected component."""
    unvisited = np.arange(len(fingerprints))
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            diff_bits = fingerprints[unvisited] ^ fingerprints[frontier.pop()]
            within_radius = np.bitwise_count(diff_bits) <= radius
            frontier += (neighbours := unvisited[within_radius].tolist())
            yield from zip(repeat(root), neighbours)
            unvisited = unvisited[~within_radius]


def _link_within_buckets(buckets: DataFrame, radius: int) -> DataFrame:
    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = []
            for members in batch["members"].to_numpy(zero_copy_only=False):
                pairs = _spanning_links(members.view(np.uint64), radius)
                edges += [(members[src], members[dst]) for src, dst in pairs]
            edge_array = np.array(edges, np.int64).reshape(-1, 2)
            yield pa.record_batch(
                {"first": edge_array[:, 0], "other": edge_array[:, 1]}
            )

    return buckets.select("members").mapInArrow(
        generate_edges, "first bigint, other bigint"
    )


def _covered(entries: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Assign each fingerprint to one bucket for every mask that refines its current mask."""
    refinements = entries.sparkSession.createDataFrame(
        pa.table(
            {"mask": masks, "finer": [covering_masks(radius, mask) for mask in masks]}
        )
    )
    refined = entries.join(refinements, "mask").select(
        "fingerprint", F.explode("finer").alias("mask")
    )
    masked_bits = F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shown")
    return refined.withColumn("bucket", F.struct("mask", masked_bits))


def link_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_rows: int = 256
) -> DataFrame:
    """Return edges that transitively connect all fingerprints within Hamming distance ``radius``.

    The input must have distinct ``fingerprint`` values. ``bucket_rows`` is the maximum number of
    fingerprints compared pairwise. It affects only performance, and is raised to at least
    ``2**radius`` because smaller buckets may be impossible to split.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(
            f"each bit doubles the masks, so the radius must be 0 to {MAX_RADIUS}"
        )
    is_oversized = F.col("size") > max(bucket_rows, 2**radius)
    entries = fingerprints.select("fingerprint", F.lit(0).alias("mask"))
    masks = [0]
    final_dfs = []
    while masks:
        entries = _covered(entries, masks, radius)
        observation = Observation()
        sizes = entries.groupBy(F.col("bucket").alias("key")).agg(
            F.count("*").alias("size")
        )
        oversized_masks = F.collect_set(F.when(is_oversized, F.col("key.mask"))).alias(
            "masks"
        )
        collisions = broadcast_if_small(
            sizes.filter("size > 1").observe(observation, oversized_masks)
        )
        entries = join_lookup(
            entries, F.col("bucket"), collisions, lambda match: {"size": match["size"]}
        )
        final_dfs.append(entries.filter(~is_oversized))
        if masks := sorted(observation.get["masks"]):
            entries = materialize(
                entries.filter(is_oversized).select("fingerprint", "mask").distinct()
            )
    members = F.sort_array(F.collect_set("fingerprint")).alias("members")
    return _link_within_buckets(
        union_all(final_dfs).groupBy("bucket").agg(members), radius
    )


def _group_fingerprints(
    fingerprints: DataFrame, member: Column, radius: int
) -> DataFrame:
    """Map each fingerprint (``key``) to the minimum ``member`` of its component (``least``)."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(member).alias("least"))
    )
    roots = connected_components(link_fingerprints(distinct, radius)).toDF(
        "key", "root"
    )
    with_roots = join_lookup(
        distinct,
        F.col("fingerprint"),
        roots,
        lambda match: {"root": F.coalesce(match["root"], "fingerprint")},
    )
    min_members = with_roots.groupBy(F.col("root").alias("key")).agg(
        F.min("least").alias("least")
    )
    groups = join_lookup(
        with_roots, F.col("root"), min_members, lambda match: {"least": match["least"]}
    )
    return groups.select(F.col("fingerprint").alias("key"), "least")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` (see ``simhash``) and ``component_id`` of each row.

    Fingerprints are linked if they differ in at most ``radius`` bits, and ``component_id`` is the
    minimum id in the connected component. Null and empty texts have fingerprint 0 and are linked
    as usual. Rows with a null id are linked too, but ``component_id`` is null only if every id in
    the component is null. Duplicate rows are preserved and other columns are ignored. Empty input
    produces empty output.
    """
    fingerprint = simhash(text_of(text_column), shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(col(id_column).alias("id"), fingerprint))
    return join_lookup(
        fingerprints,
        F.col("fingerprint"),
        _group_fingerprints(fingerprints, F.col("id"), radius),
        lambda group: {"component_id": group["least"]},
    ).withColumnRenamed("id", id_column)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the ``near_duplicate_groups``.

    The row with the lowest id (nulls last) is kept. Ties are broken by the lowest text hash, then
    arbitrarily. Null and empty texts fall into one group. Empty input produces empty output.
    """
    row_key = F.struct(
        col(id_column).isNull().alias("nameless"),
        col(id_column).alias("id"),
        F.xxhash64(text_of(text_column)).alias("text_hash"),
    )
    fingerprint = simhash(text_of(text_column), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select(row_key.alias("key"), fingerprint)
        .groupBy("key", "fingerprint")
        .count()
    )
    duplicate_keys = join_lookup(
        fingerprints,
        F.col("fingerprint"),
        _group_fingerprints(fingerprints, F.col("key"), radius),
        lambda group: {"wins": F.col("key") == group["least"]},
    ).filter("NOT wins OR count > 1")
    duplicate_keys = broadcast_if_small(duplicate_keys.select("key", "wins"))

    flag_column = unique_column_name(docs)
    flagged = join_lookup(
        docs, row_key, duplicate_keys, lambda match: {flag_column: match["wins"]}
    )
    deduplicated = flagged.filter(F.col(flag_column).isNull())
    if not duplicate_keys.filter("wins").isEmpty():
        resolved_ties = (
            flagged.filter(flag_column)
            .withColumn(flag_column, row_key)
            .dropDuplicates([flag_column])
        )
        deduplicated = deduplicated.drop(flag_column).union(
            resolved_ties.drop(flag_column)
        )
    return deduplicated.drop(flag_column)
