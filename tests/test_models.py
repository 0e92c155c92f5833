"""Evaluate model-based data quality checks on held-out data."""

import random
import statistics
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from layerwarden import StoredTable
from layerwarden.functions.text import is_malformed
from layerwarden.jobs import core, learned
from layerwarden.models import categories, encodings, load_metrics, outliers, rules
from layerwarden.operators.increments import get_rows_before_batch
from tests.support import to_multiset, index_by_key, create_df


def create_loads_df(spark, rows_per_day):
    daily_counts = [
        (datetime(2024, 1, 1) + timedelta(days=n), count)
        for n, count in enumerate(rows_per_day)
    ]
    counts_df = create_df(
        spark, "tech_load_ts timestamp_ntz, size int", [*daily_counts, (None, 5)]
    )
    return counts_df.select(
        F.explode(F.array_repeat("tech_load_ts", "size")).alias("tech_load_ts")
    )


def test_forecast_error_is_at_most_half_of_mean_baseline_error(spark, data_dir):
    forecast = learned.load_volume_forecast(spark, data_dir).collect()
    balances_df = core.read(spark, data_dir, "ods_balance")
    daily_counts = to_multiset(balances_df.select(F.to_date("tech_load_ts")).dropna())
    (last_date,) = max(daily_counts)
    assert {row.load_date: row.actual_rows for row in forecast} == {
        last_date - timedelta(days=n): daily_counts[(last_date - timedelta(days=n),)]
        for n in range(28)
    }
    training_mean = statistics.mean(
        count for (day,), count in daily_counts.items() if (last_date - day).days >= 28
    )
    median_error = statistics.median(
        abs(row.actual_rows - row.expected_rows) for row in forecast
    )
    assert (
        median_error
        <= statistics.median(abs(row.actual_rows - training_mean) for row in forecast)
        / 2
    )


def test_forecast_captures_seasonality_and_trend_without_data_leakage(spark):
    normal_counts = [(100 + n) * (1 if n % 7 > 4 else 3) for n in range(112)]
    perturbed_counts = list(normal_counts)
    perturbed_counts[20], perturbed_counts[45] = 0, 2 * normal_counts[45]
    baseline = index_by_key(
        load_metrics.forecast_load_volume(create_loads_df(spark, perturbed_counts)),
        "load_date",
    )
    perturbed_counts[100], perturbed_counts[105] = 0, 3 * normal_counts[105]
    forecast = index_by_key(
        load_metrics.forecast_load_volume(create_loads_df(spark, perturbed_counts)),
        "load_date",
    )

    assert {day for day in forecast if forecast[day].is_unusual} == {
        date(2024, 4, 10),
        date(2024, 4, 15),
    }
    for day, row in baseline.items():
        assert forecast[day].expected_rows == row.expected_rows
        assert row.expected_rows == pytest.approx(row.actual_rows, rel=0.05)


def test_forecast_trains_on_history_before_long_gap(spark):
    loads_with_gap_df = create_loads_df(spark, [100] * 70 + [0] * 700 + [100] * 28)
    forecast = load_metrics.forecast_load_volume(loads_with_gap_df)
    assert to_multiset(forecast.select("expected_rows", "is_unusual")) == {
        (100, False): 28
    }


@pytest.mark.parametrize(("days", "expected"), [(0, []), (3, [0] * 28), (30, [9] * 28)])
def test_forecast_with_short_or_empty_history(spark, days, expected):
    forecast = load_metrics.forecast_load_volume(create_loads_df(spark, [9] * days))
    assert [row.expected_rows for row in forecast.collect()] == expected


@pytest.mark.usefixtures("hot_keys_everywhere")
@pytest.mark.parametrize("around", [0, 10**9])
def test_daily_medians_are_exact(spark, around):
    rng = random.Random(6)
    values_by_date = {
        date(2024, 1, day): [around + rng.randrange(-20, 20) for _ in range(size)]
        for day, size in enumerate((1, 2, 7, 200), start=1)
    }
    rows = [
        (day, value)
        for day, values in values_by_date.items()
        for value in [*values, None]
    ]
    df = create_df(spark, "load_date date, v int", [*rows, (date(2024, 2, 1), None)])
    medians_df = load_metrics.compute_daily_medians(df, F.col("v"))
    assert dict(medians_df.collect()) == {
        day: statistics.median_low(values) for day, values in values_by_date.items()
    }


def test_rule_inference_at_threshold_boundaries(spark):
    schema = "twenty string, more string, gappy int, void string"
    training_rows = [(f"v{n % 20}", f"v{n % 21}", n or None, None) for n in range(100)]
    inferred_rules = rules.infer_rules(
        create_df(spark, schema, training_rows), ranged=["gappy"]
    )
    batch_df = create_df(
        spark, schema, [("v0", "long", 99, "x"), ("V0", None, 100, None), (None,) * 4]
    )
    assert to_multiset(rules.validate(batch_df, inferred_rules)) == to_multiset(
        [
            ("twenty", "not_null", 3, 1),
            ("twenty", "known_values", 2, 1),
            ("twenty", "max_bytes", 2, 0),
            ("more", "not_null", 3, 2),
            ("more", "max_bytes", 1, 1),
            ("gappy", "in_range", 2, 1),
        ]
    )
    assert (
        rules.validate(
            batch_df, rules.infer_rules(batch_df.limit(0), ["gappy"])
        ).collect()
        == []
    )


def test_segment_model_outperforms_majority_class_baseline(spark, data_dir, tmp_path):
    predictions = index_by_key(
        learned.suspect_value_model(spark, data_dir, str(tmp_path)), "holder_id"
    )
    segments = dict(
        core.read_latest_staged_holders(spark, data_dir)
        .select("holder_id", "segment")
        .collect()
    )
    assert {
        holder_id: row.segment for holder_id, row in predictions.items()
    } == segments
    for row in predictions.values():
        assert row.predicted_segment in learned.SEGMENTS and 0.25 <= row.confidence <= 1
        is_mismatch = (
            row.segment in learned.SEGMENTS and row.segment != row.predicted_segment
        )
        assert row.is_suspect == (is_mismatch and row.confidence >= 0.9)

    labelled_rows = [
        row for row in predictions.values() if row.segment in learned.SEGMENTS
    ]
    accuracy = statistics.mean(
        row.segment == row.predicted_segment for row in labelled_rows
    )
    baseline = max(to_multiset((row.segment,) for row in labelled_rows).values()) / len(
        labelled_rows
    )
    assert accuracy >= baseline + 0.2
    report = StoredTable(spark, tmp_path / "accuracy").read().first()
    assert tuple(report) == pytest.approx((len(labelled_rows), accuracy, baseline))


def test_prediction_has_no_label_leakage(spark):
    def predict_with_label(label):
        rows = [(n, "ab"[n % 2], n % 2) for n in range(1, 400)] + [(0, label, 0)]
        df = create_df(spark, "id int, label string, hint int", rows)
        features = {"hint": F.col("hint"), "giveaway": F.col("id")}
        return index_by_key(
            categories.predict_category(df, ["id"], "label", "ab", features), "id"
        )[0]

    correct = predict_with_label("a")
    mislabelled = predict_with_label("b")
    unlabelled = predict_with_label(None)
    assert (
        correct.predicted_label
        == mislabelled.predicted_label
        == unlabelled.predicted_label
        == "a"
    )
    assert correct.confidence == mislabelled.confidence == unlabelled.confidence
    assert (correct.is_suspect, mislabelled.is_suspect, unlabelled.is_suspect) == (
        False,
        True,
        False,
    )


def test_class_probabilities_are_uniform_without_valid_labels(spark):
    df = create_df(spark, "id int, label string", [(1, None), (2, "other")])
    predictions = categories.predict_category(
        df, ["id"], "label", "ab", {"id": F.col("id")}
    )
    assert to_multiset(predictions) == to_multiset(
        [(1, None, "a", 0.5, False), (2, "other", "a", 0.5, False)]
    )


def test_injected_outliers_rank_high_and_report_main_reason(spark, data_dir):
    history, staging = core.read_pair(spark, data_dir, "balance")
    base_row = (
        staging.filter("product = 'card' AND status = 'open'").dropna().first().asDict()
    )
    outlier_values = {
        "amount": base_row["amount"] * 10**7,
        "currency": "XXX",
        "value_date": date(1999, 1, 1),
    }
    injected_rows = [
        {**base_row, name: value, "tech_job_id": -1}.values()
        for name, value in outlier_values.items()
    ]
    batch_df = staging.union(create_df(spark, staging.schema.toDDL(), injected_rows))
    ranked = outliers.rank_outliers(
        get_rows_before_batch(history, staging),
        batch_df,
        core.BALANCE_KEY,
        learned.BALANCE_FEATURES,
    ).collect()
    ranked_injected = [row for row in ranked if row.tech_job_id == -1]
    assert all(row.outlier_rank <= len(ranked) / 10 for row in ranked_injected)
    assert {row.main_reason.split("_")[0] for row in ranked_injected} == {
        "amount",
        "currency",
        "value",
    }


@pytest.mark.usefixtures("hot_keys_everywhere")
def test_outlier_model_ranks_every_staged_row(spark, awkward_dir):
    ranked = sorted(
        learned.row_outlier_model(spark, awkward_dir).collect(), key=lambda row: row[0]
    )
    assert to_multiset(row[3:] for row in ranked) == to_multiset(
        core.read(spark, awkward_dir, "stg_balance")
    )
    assert [row.outlier_rank for row in ranked] == list(range(1, len(ranked) + 1))
    scores = [row.outlier_score for row in ranked]
    assert scores == sorted(scores, reverse=True)


def test_held_out_texts_are_recovered_from_every_encoding(spark, data_dir):
    valid_df = core.read(spark, data_dir, "ods_filing").filter(
        ~is_malformed(F.col("body"))
    )
    texts = sorted({row.body.decode() for row in valid_df.select("body").collect()})
    cyrillic_texts = [text for text in texts if "а" < max(text, default="") <= "я"]
    held_out = random.Random(7).sample(cyrillic_texts, 120)
    # Simulate corruption: encode each held-out text in a legacy code page or append an invalid UTF-8 byte.
    charsets = ["cp1251", "koi8-r", "cp866", "iso8859-5", "utf-8"]
    cases = {n: (charsets[n % len(charsets)], text) for n, text in enumerate(held_out)}
    rows = [
        (n, text.encode(charset) + b"\xe0" * (charset == "utf-8"))
        for n, (charset, text) in cases.items()
    ]
    rows += [(None, text.encode()) for text in texts if text not in held_out] + [
        (None, None)
    ]

    df = create_df(spark, "id int, body binary", rows)
    results = index_by_key(encodings.recover_text(df, ["body"], ["id"]), "id")
    assert results.keys() == cases.keys()
    is_correct = [
        (results[n].guessed_encoding, results[n].recovered)
        == (charset, text + "�" * (charset == "utf-8"))
        for n, (charset, text) in cases.items()
    ]
    assert statistics.mean(is_correct) >= 0.97


def test_recovery_returns_one_row_per_malformed_value(spark, awkward_dir):
    filings_df = core.read(spark, awkward_dir, "ods_filing")
    malformed_count = sum(
        filings_df.filter(is_malformed(F.col(name))).count()
        for name in core.FILING_TEXT_COLUMNS
    )
    recovered = learned.legacy_encoding_recovery(spark, awkward_dir).collect()
    assert len(recovered) == malformed_count
    assert all(0 < row.confidence <= 1 for row in recovered)
    legacy_values = {
        (r.guessed_encoding, r.recovered)
        for r in recovered
        if r.guessed_encoding != "utf-8"
    }
    assert legacy_values == {("cp1251", "текст")}


def test_transcoding_detects_encoding_per_value(spark):
    # Synthetic corruption. In cp866, the middle bytes of this word happen to form a valid UTF-8 character.
    word = "кубик"
    assert "\u3868" in word.encode("cp866").decode(errors="replace")
    mixed_encoding_row = (1, word.encode("cp866"), word.encode("koi8-r"))
    rows = [
        mixed_encoding_row,
        mixed_encoding_row,
        (None, None, word.encode() + b"\xd0"),
        (2, b"", None),
        (3, b"x", b"y"),
    ]
    schema = "id int, subject binary, body binary"
    training_text = (
        "кубик кот как куст бак бор тир сок том рак мир икра утро ус и бык".encode()
    )
    training_df = create_df(spark, schema, [(0, training_text, training_text)])
    result = encodings.transcode_table(
        create_df(spark, schema, rows), ["subject", "body"], examples=training_df
    )
    assert to_multiset(
        result.select("id", "subject", "body", "subject_encoding", "body_encoding")
    ) == {
        (1, word, word, "cp866", "koi8-r"): 2,
        (None, None, f"{word}\ufffd", None, "utf-8"): 1,
        (2, "", None, None, None): 1,
        (3, "x", "y", None, None): 1,
    }
    assert encodings.transcode_table(training_df.limit(0), ["body"]).collect() == []


def test_transcoding_preserves_imported_rows_and_original_bytes(spark, data_dir):
    imported_df = core.read(spark, data_dir, "imported_filing")
    result = learned.imported_text_transcoding(spark, data_dir)
    original_columns = {
        n: F.coalesce(f"{n}_original", F.col(n).cast("binary"))
        for n in core.FILING_TEXT_COLUMNS
    }
    assert to_multiset(
        result.withColumns(original_columns).select(*imported_df.columns)
    ) == to_multiset(imported_df)
    assert result.filter(
        is_malformed(F.col("subject")) | is_malformed(F.col("body"))
    ).isEmpty()
    transcoded_rows = result.filter("body_encoding != 'utf-8'").collect()
    assert {row.body_encoding for row in transcoded_rows} == {
        "cp1251",
        "koi8-r",
        "cp866",
        "iso8859-5",
    }
    assert all(
        row.body == row.body_original.decode(row.body_encoding, "replace")
        for row in transcoded_rows
    )
