"""Build a training mix from raw documents: filter, deduplicate, decontaminate and resample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerwarden.llm import jobs, stages

STAGES = [
    ("quality_classifier", stages.filter_by_quality),
    ("simhash_near_dedup", stages.deduplicate_by_simhash),
    ("substring_dedup", stages.deduplicate_passages),
    ("benchmark_decontamination", stages.drop_contaminated),
    ("source_mixing", stages.resample_by_source_weight),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``, returning one row per sampled copy."""
    return stages.run_stages(
        spark, jobs.read(spark, sf_dir, "documents"), sf_dir, STAGES
    )
