"""Test jobs and pipeline stages on the sample corpus, and stages on edge-case rows."""

import hashlib
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from layerwarden.llm import jobs, stages
from layerwarden.session import materialize
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    to_multiset,
    index_by_key,
    create_df,
    run_statement,
)


@pytest.fixture(scope="module")
def table(data_dir):
    return lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def texts(table):
    return {row["doc_id"]: row["text"] for row in table("documents")}


@pytest.fixture(scope="module")
def holds_an_item(table):
    items = [row["text"] for row in table("benchmark")]
    return lambda text: any(item in text for item in items)


def test_source_weights_are_assigned_in_code_point_order(spark):
    sources = create_df(
        spark, "source string", [(s,) for s in (None, "😀", "ｚ", "a", "a", "Z")]
    )
    assert dict(jobs.source_weights(sources).collect()) == {
        "Z": 5,
        "a": 2,
        "ｚ": 1,
        "😀": 5,
        None: 2,
    }


def test_source_mix(spark, data_dir, texts):
    mix = index_by_key(jobs.source_mix(spark, data_dir), "doc_id")
    sizes = {
        doc_id: len(brute_force.split_words(text)) for doc_id, text in texts.items()
    }
    assert {doc_id: row.size for doc_id, row in mix.items()} == sizes
    targets = {row.source: row.target for row in mix.values()}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert sum(row.taken for row in mix.values()) == pytest.approx(
        sum(sizes.values()), rel=0.03
    )


def test_benchmark_contamination(spark, data_dir, texts, holds_an_item):
    result = jobs.benchmark_contamination(spark, data_dir).select(
        "doc_id", "contaminated"
    )
    assert dict(result.collect()) == {
        doc_id: holds_an_item(text) for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    ("job", "label", "folds", "held_out"),
    [(jobs.quality_scores, "quality", 5, 0), (jobs.toxicity_scores, "toxic", 3, 1)],
)
def test_held_out_accuracy(spark, data_dir, table, texts, job, label, folds, held_out):
    scores = index_by_key(job(spark, data_dir), "doc_id")
    assert {doc_id: row.held_out for doc_id, row in scores.items()} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % folds == held_out for doc_id in texts
    }
    test_rows = [row for row in table("labels") if scores[row["doc_id"]].held_out]
    n_correct = sum(scores[row["doc_id"]].predicted == row[label] for row in test_rows)
    assert n_correct >= 0.95 * len(test_rows)


def test_held_out_labels_are_excluded_from_training(spark, data_dir):
    ids = (
        jobs.QUALITY_CONFIG.training_labels(spark, data_dir).select("doc_id").collect()
    )
    assert {zlib.crc32(str(doc_id).encode()) % 5 for (doc_id,) in ids} == {1, 2, 3, 4}


def test_fingerprints_are_formatted_as_unsigned_hex(spark, data_dir, texts):
    result = index_by_key(jobs.near_duplicates(spark, data_dir), "doc_id")
    assert result.keys() == texts.keys()
    for doc_id in list(texts)[:100]:
        assert (
            result[doc_id].fingerprint
            == f"{brute_force.fingerprint(texts[doc_id]):016x}"
        )


def test_quality_verdicts(spark, data_dir, table, texts):
    verdicts = index_by_key(jobs.quality_verdicts(spark, data_dir), "doc_id")
    for doc_id, text in texts.items():
        assert (
            brute_force.compute_rule_metrics(text).items()
            <= verdicts[doc_id].asDict().items()
        )
    eligible_rows = [
        row for row in table("labels") if not verdicts[row["doc_id"]].base_failed
    ]
    n_correct = sum(
        verdicts[row["doc_id"]].kept == row["quality"] for row in eligible_rows
    )
    assert n_correct > 0.98 * len(eligible_rows)


def test_repeated_passages_match_reference_sql(spark, data_dir):
    expected = run_statement(data_dir, jobs.REPEATED_PASSAGES_SQL)
    assert_same_rows(jobs.repeated_passages(spark, data_dir), expected)


def test_repeated_bytes_for_duplicate_and_unmodified_texts(spark, data_dir, texts):
    text_counts = Counter(texts.values())
    for doc_id, row in index_by_key(
        jobs.repeated_bytes(spark, data_dir), "doc_id"
    ).items():
        text = texts[doc_id].encode()
        if text_counts[texts[doc_id]] > 1 and len(text) >= 200:
            assert row[1:] == (len(text), len(text), 1, hashlib.sha256().hexdigest())
        elif row.n_removed == 0:
            assert row[1:] == (len(text), 0, 0, hashlib.sha256(text).hexdigest())


def test_archived_pages_and_url_verdicts(spark, data_dir, table):
    payloads = {row["page_id"]: row["html"].encode() for row in table("pages")}
    archived = jobs.archived_pages(spark, data_dir).select("page_id", "payload_digest")
    assert to_multiset(archived) == to_multiset(
        (n, hashlib.sha1(html).hexdigest()) for n, html in payloads.items()
    )
    verdicts = index_by_key(jobs.url_verdicts(spark, data_dir), "page_id")
    assert verdicts.keys() == payloads.keys()
    assert all(
        (v.verdict == "block") == (v.rule in jobs.BLOCKED_URLS)
        for v in verdicts.values()
    )


def test_pipeline_applies_every_stage(spark, data_dir, table, texts, holds_an_item):
    docs = jobs.read(spark, data_dir, "documents")
    outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
        outputs.append(index_by_key(docs, "doc_id"))
    filtered, deduped, trimmed, clean = outputs

    misclassified = [
        row for row in table("labels") if (row["doc_id"] in filtered) != row["quality"]
    ]
    assert len(misclassified) <= 2
    assert (
        len({row.text for row in deduped.values()})
        == len(deduped)
        > 0.9 * len(filtered)
    )
    words = {n: tuple(brute_force.split_words(row.text)) for n, row in deduped.items()}
    for doc_id, removed in zip(
        words, brute_force.find_duplicate_window_positions(words.values(), 35)
    ):
        remaining = [word for i, word in enumerate(words[doc_id]) if i not in removed]
        assert (
            brute_force.split_words(trimmed[doc_id].text) if doc_id in trimmed else []
        ) == remaining
        assert removed or trimmed[doc_id] == deduped[doc_id]
    assert all(row.n_chars == len(row.text) for row in trimmed.values())
    assert not any(holds_an_item(row.text) for row in clean.values())
    assert all(holds_an_item(texts[doc_id]) for doc_id in trimmed.keys() - clean.keys())

    mix = index_by_key(corpus_pipeline.run(spark, data_dir), "doc_id", "copy")
    assert all(row[:5] == tuple(clean[doc_id]) for (doc_id, _), row in mix.items())
    total_words = sum(len(brute_force.split_words(row.text)) for row in clean.values())
    assert sum(row.size for row in mix.values()) == pytest.approx(total_words, rel=0.03)


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        (
            stages.filter_by_quality,
            [9001, 9002, 9003, None, None, 9004, 9004, 9004, 9005, 9006],
        ),
        (stages.deduplicate_by_simhash, [9001, None, 9004, 9004, 9005, 9006]),
        (stages.deduplicate_passages, [9001, 9002, 9003, None, None, 9004, 9005, 9006]),
        (
            stages.drop_contaminated,
            [9001, 9002, 9003, None, None, 9004, 9004, 9004, 9005, 9006],
        ),
        (stages.resample_by_source_weight, [None, 9004, 9004, 9004, 9005, 9006]),
    ],
)
def test_stages_handle_edge_cases_column_conflicts_and_empty_input(
    spark, data_dir, stage, kept_ids
):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (9006, generate_prose("long", 50_000))]
    ).withColumns(
        {"source": F.lit(None).cast("string"), "n_chars": F.lit(None).cast("bigint")}
    )
    docs = add_conflicting_columns(
        docs, "score", "n_words", "n_removed", "target", "contaminated"
    )
    result = materialize(stage(spark, docs, data_dir))
    assert result.dtypes[: len(docs.columns)] == docs.dtypes
    assert_conflicting_columns_preserved(result)
    assert Counter(row.doc_id for row in result.collect()) == Counter(kept_ids)
    assert to_multiset(
        result.select(*(f"`{name}`" for name in docs.columns))
    ) <= to_multiset(docs)
    empty_result = stage(spark, docs.limit(0), data_dir)
    assert (empty_result.columns, empty_result.collect()) == (result.columns, [])
