import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from layerwarden.llm.quality_rules import apply_quality_rules, fit_likelihood_ratio
from tests.llm.brute_force import compute_rule_metrics, split_words
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    generate_low_quality_text,
    generate_prose,
    add_conflicting_columns,
)

ROWS = [
    (n, (generate_prose if n % 4 else generate_low_quality_text)(n, 300))
    for n in range(400)
]


@pytest.fixture(scope="module")
def model(spark):
    trusted_df = documents(spark, [row for row in ROWS[:200] if row[0] % 4])
    return fit_likelihood_ratio(
        trusted_df,
        add_conflicting_columns(documents(spark, ROWS + EDGE_CASE_ROWS), "words"),
    )


def test_metrics_match_brute_force_on_edge_cases(spark, model):
    unique_words = [f"w{n}" for n in range(75)]
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\nx\n \n \nx \nx\r\n#<*>",
        generate_prose(0, 50_000),
    ]
    texts += [
        " ".join(words)
        for words in (
            unique_words[:49],
            unique_words[:50],
            unique_words + unique_words[:25],
        )
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*texts, " ".join(unique_words + unique_words[:26])]),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "n_words", "kept", "words")
    result = apply_quality_rules(docs, model)
    assert_conflicting_columns_preserved(result)
    assert len(result_rows := result.collect()) == len(rows)
    for row in result_rows:
        assert compute_rule_metrics(row.text).items() <= row.asDict().items()
        assert row.kept == (not row.base_failed and row.log_ratio >= -0.05)


def test_hash_collisions_are_not_counted_as_repeats(spark, model):
    word = F.md5(F.col("id").cast("string"))
    by_hash = spark.range(300_000).groupBy(F.hash(word, F.lit("b"), F.lit("c")))
    colliding_words = (
        by_hash.agg(F.collect_list(word).alias("words"))
        .filter("size(words) = 2")
        .first()
        .words
    )
    texts = [
        "{0} b c {1} b c".format(*colliding_words),
        "{0} b c {1} b c x {0} b c".format(*colliding_words),
    ]
    result = apply_quality_rules(documents(spark, enumerate(texts)), model)
    assert dict(result.select("doc_id", "n_repeat_words").collect()) == {0: 0, 1: 6}


def test_keeps_held_out_prose_and_rejects_low_quality_text(spark, model):
    result_rows = apply_quality_rules(documents(spark, ROWS[200:]), model).collect()
    assert all(row.kept == (row.doc_id % 4 > 0) for row in result_rows)
    assert any(not row.kept and not row.base_failed for row in result_rows)


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    def count_ngrams(texts):
        tokenized = list(map(split_words, texts))
        return Counter(
            gram
            for words in tokenized
            for gram in [*words, *zip([None, *words], words)]
        )

    texts = ["a b a b c", "c a", "x y x a", "", "b"]
    trusted_counts = count_ngrams(texts[:2])
    raw_counts = count_ngrams(texts)
    scale = trusted_counts.total() / raw_counts.total()
    docs = documents(spark, enumerate(texts))
    model = fit_likelihood_ratio(docs.filter("doc_id < 2"), docs, smoothing=1)
    for row in apply_quality_rules(docs, model).collect():
        grams = list(count_ngrams([row.text]).elements())
        total = sum(
            math.log((trusted_counts[gram] + 1) / (raw_counts[gram] * scale + 1))
            for gram in grams
        )
        assert row.log_ratio == pytest.approx(total / max(len(grams), 1), abs=1e-4)


def test_handles_empty_input(spark):
    neutral_model = fit_likelihood_ratio(
        documents(spark, []), documents(spark, ROWS[:2])
    )
    assert apply_quality_rules(documents(spark, []), neutral_model).collect() == []
    row = apply_quality_rules(documents(spark, ROWS[:1]), neutral_model).first()
    assert (row.log_ratio, row.kept) == (0, True)


def test_plan_tokenizes_once_without_python_udfs_or_shuffles(
    spark, data_dir, model, capsys
):
    apply_quality_rules(
        spark.read.parquet(f"{data_dir}/documents.parquet"), model
    ).explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"regexp_extract_all\([^)]*\), \[\^", plan)) == 1
    assert not re.search("Exchange|Python|Arrow", plan)
