"""Jobs that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Each job takes
``(spark, data_dir)`` and returns a result for every row. Jobs output text digests; the operators
themselves and ``stages`` return the full text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwarden.llm.decontamination import Decontaminator
from layerwarden.llm.frames import broadcast_if_small, text_of, word_count, split_words
from layerwarden.llm.mixing import mix_sources
from layerwarden.llm.quality_classifier import fit_quality_model, score_quality
from layerwarden.llm.quality_rules import apply_quality_rules, fit_likelihood_ratio
from layerwarden.llm.simhash import near_duplicate_groups
from layerwarden.llm.substring_dedup import remove_repeated_passages
from layerwarden.llm.suffix_dedup import remove_repeated_bytes
from layerwarden.llm.toxicity import fit_toxicity_model, score_toxicity
from layerwarden.llm.url_filters import (
    extract_alias_links,
    filter_urls,
    build_rule_table,
)
from layerwarden.llm.warc import read_archives, write_archives
from layerwarden.operators.sequences import add_row_numbers
from layerwarden.session import materialize, create_scratch_path

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
PASSAGE_WORDS = 35
PASSAGE_BYTES = 200
SOURCE_WEIGHT_CYCLE, MAX_COPIES = (5, 2, 1), 3
ALLOWED_URLS = ("example.net/en/", "org/fr/")
BLOCKED_URLS = ("net/", "example.com/de/")


class ClassifierConfig(NamedTuple):
    """A classifier's train/test split and its score threshold for a positive prediction."""

    folds: int
    held_out_fold: int
    threshold: float

    def held_out(self) -> Column:
        fold = F.crc32(F.col("doc_id").cast("string")) % self.folds
        return fold.eqNullSafe(self.held_out_fold)

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read(spark, data_dir, "labels").filter(~self.held_out())

    def report(self, scored_df: DataFrame, *extra_columns: str) -> DataFrame:
        predicted = (F.col("score") >= self.threshold).cast("int").alias("predicted")
        held_out = self.held_out().alias("held_out")
        return scored_df.select("doc_id", held_out, "score", predicted, *extra_columns)


QUALITY_CONFIG = ClassifierConfig(folds=5, held_out_fold=0, threshold=0.3)
TOXICITY_CONFIG = ClassifierConfig(folds=3, held_out_fold=1, threshold=0.7)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def source_weights(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHT_CYCLE`` round-robin to sources in code point order, nulls last."""
    sources = add_row_numbers(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    weight_index = (F.col("place") - 1) % len(SOURCE_WEIGHT_CYCLE)
    weight = F.get(F.lit(list(SOURCE_WEIGHT_CYCLE)), weight_index.cast("int"))
    return sources.select("source", weight.alias("weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of the corpus's size."""
    n_words = word_count(text_of("text")).alias("words")
    sizes = materialize(
        read(spark, data_dir, "documents").select("doc_id", "source", n_words)
    )
    mix = mix_sources(
        sizes, source_weights(sizes), F.col("words"), max_copies=MAX_COPIES
    )
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with changed names and numbers."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return Decontaminator(read(spark, data_dir, "benchmark")).flag(docs).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using rules learned from four fifths of the labels."""
    docs = read(spark, data_dir, "documents")
    model = fit_quality_model(docs, QUALITY_CONFIG.training_labels(spark, data_dir))
    return QUALITY_CONFIG.report(score_quality(docs, model))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    docs = read(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule metrics and whether it resembles those labelled high quality."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    high_quality_ids = (
        read(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )
    reference_docs = docs.join(
        broadcast_if_small(high_quality_ids), "doc_id", "left_semi"
    )
    results = apply_quality_rules(docs, fit_likelihood_ratio(reference_docs, docs))
    return results.select(*results.drop("text", "log_ratio").columns, "log_ratio")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with nearest neighbours, using two thirds of the labels."""
    docs = read(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, TOXICITY_CONFIG.training_labels(spark, data_dir))
    return TOXICITY_CONFIG.report(score_toxicity(docs, model), "terms", "neighbours")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return each document's word counts and remaining-text digest."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.sha2(F.concat_ws(" ", split_words(text_of("text"))), 256).alias(
        "kept_sha256"
    )
    deduplicated_df = remove_repeated_passages(docs, PASSAGE_WORDS)
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


# DuckDB reference implementation of ``repeated_passages``, which the tests compare against.
REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), passages AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), repeats AS (
    SELECT doc_id, word, place, count(passage) OVER (PARTITION BY passage) > 1 AS repeated
    FROM passages
), verdicts AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN verdicts USING (doc_id)
GROUP BY doc_id
"""


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings and return each document's byte counts and remaining-text digest."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs, PASSAGE_BYTES).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2(F.coalesce("kept", F.lit(b"")), 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives and read the records back.

    ``archive_dir`` defaults to a new shared scratch directory.
    """
    pages = read(spark, data_dir, "pages")
    archive_dir = archive_dir or create_scratch_path(spark, "archives")
    write_archives(pages, archive_dir)
    id_type = pages.schema["page_id"].dataType
    return read_archives(spark, archive_dir).select(
        F.col("page_id").cast(id_type),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to_page").cast(id_type).alias("refers_to"),
        "segments",
        "problem",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed, based on its own URL or its declared aliases."""
    pages = read(spark, data_dir, "pages")
    rules = build_rule_table(spark, ALLOWED_URLS, BLOCKED_URLS)
    return filter_urls(
        pages.select("page_id", "url"), rules, extract_alias_links(pages)
    ).drop("url")
