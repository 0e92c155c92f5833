"""Pipeline stages that turn raw documents into a training mix.

Each stage takes ``(spark, docs, data_dir)``, processes all of ``docs``, and reads labels and
benchmark data from ``data_dir`` (see ``jobs``). Every stage except the last returns exactly the
columns of ``docs``, regardless of their names. Null text is treated as empty, ids may be null or
duplicated, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwarden.llm import jobs
from layerwarden.llm.decontamination import Decontaminator
from layerwarden.llm.frames import (
    text_of,
    unpack_columns,
    pack_other_columns,
    word_count,
)
from layerwarden.llm.mixing import mix_sources, explode_copies
from layerwarden.llm.quality_classifier import fit_quality_model, score_quality
from layerwarden.llm.simhash import drop_near_duplicates
from layerwarden.llm.substring_dedup import remove_repeated_passages
from layerwarden.session import IterationCheckpointer, materialization_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below the threshold.

    Duplicates are kept or dropped together. If there are no labels, nothing is dropped.
    """
    model = fit_quality_model(
        docs, jobs.QUALITY_CONFIG.training_labels(spark, data_dir)
    )
    scored = score_quality(pack_other_columns(docs, "text"), model)
    accepted = scored.filter(F.col("score") >= jobs.QUALITY_CONFIG.threshold)
    return unpack_columns(accepted, docs.columns, {"text": F.col("text")})


def deduplicate_by_simhash(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep exactly one row per SimHash group, choosing the lowest id."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove repeated passages, recompute ``n_chars``, and drop documents that lose every word.

    Duplicate rows count as repeats, so all of them are dropped unless they are shorter than a
    passage. Rows with nothing removed, including null and empty texts, pass through unchanged.
    """
    deduplicated = remove_repeated_passages(
        pack_other_columns(docs, "doc_id", "text"), jobs.PASSAGE_WORDS
    )
    is_unchanged = F.col("n_removed") == 0
    output_columns = {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        output_columns["n_chars"] = F.when(
            is_unchanged, F.col("rest.n_chars")
        ).otherwise(length)
    retained = deduplicated.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return unpack_columns(retained, docs.columns, output_columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop every row whose text contains a benchmark item."""
    return Decontaminator(jobs.read(spark, data_dir, "benchmark")).clean(docs)


def resample_by_source_weight(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Return one row per sampled copy, adding ``size``, ``copies`` and the ``copy`` index.

    Texts with no words are never sampled, and duplicate rows are sampled together.
    """
    packed = pack_other_columns(docs, "doc_id", "source", "text")
    size = word_count(text_of("text"))
    mix = mix_sources(
        packed, jobs.source_weights(docs), size, max_copies=jobs.MAX_COPIES
    )
    output_names = ("doc_id", "source", "text", "size", "copies", "copy")
    return unpack_columns(
        explode_copies(mix), docs.columns, {name: F.col(name) for name in output_names}
    )


def run_stages(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
) -> DataFrame:
    """Run the named stages in order, each reading the previous stage's Parquet checkpoint.

    Checkpoints are stored in the shared directory. The last one lasts only until the application
    ends, so write the result to permanent storage. Earlier checkpoints and each stage's
    intermediate tables are deleted once they are no longer needed.
    """
    checkpointer = IterationCheckpointer(spark)
    for _, stage in stages:
        with materialization_scope(spark):
            docs = checkpointer.store(stage(spark, docs, data_dir))
    return docs
