"""Model-based checks that learn a baseline from the data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwarden.functions.text import text_shape
from layerwarden.jobs import core
from layerwarden.model import TECH
from layerwarden.models import categories, encodings, load_metrics, outliers, rules
from layerwarden.models.features import log_scale_bucket
from layerwarden.operators.increments import get_rows_before_batch
from layerwarden.session import materialize

logger = logging.getLogger(__name__)

SEGMENTS = ("retail", "small", "corporate", "public")

BALANCE_FEATURES = outliers.OutlierFeatures(
    kind="product",
    categories=("currency", "status"),
    amounts=("amount", "operation_count"),
    dates=("value_date",),
    texts=("memo",),
    stable=("holder_id", "product"),
)


def load_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last four weeks of balance load volumes with a forecast and flag anomalies."""
    return load_metrics.forecast_load_volume(core.read(spark, data_dir, "ods_balance"))


def load_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each day's null, duplicate and amount metrics deviate from the baseline."""
    metrics = load_metrics.compute_daily_load_metrics(
        core.read(spark, data_dir, "ods_balance"),
        core.BALANCE_KEY,
        nullable=["status", "amount"],
        amounts=["amount"],
    )
    return load_metrics.score_metrics(metrics)


def learned_column_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer and store rules from earlier balances, then count the staged rows that violate them."""
    history, staging = core.read_pair(spark, data_dir, "balance")
    baseline_df = get_rows_before_batch(history, staging).select(
        *TECH.business_columns(history)
    )
    rules_table = core.create_output_table(spark, output_dir, "rules")
    rules_table.replace(
        rules.infer_rules(
            baseline_df, ranged=["amount", "operation_count", "value_date"]
        )
    )
    return rules.validate(staging, rules_table.read())


def suspect_value_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each staged holder's segment to impute missing values and flag unlikely ones.

    Writes the predictions and a report comparing their accuracy with a majority-class baseline.
    """
    features = {
        "credit_limit": log_scale_bucket(F.col("credit_limit"), steps_per_doubling=2),
        "region_code": F.col("region_code"),
        "is_resident": F.col("is_resident"),
        "has_parent": F.col("parent_id").isNotNull(),
        "opening_year": F.year("opened_on"),
        "tax_code_shape": text_shape(F.col("tax_code")),
        "name_shape": text_shape(F.col("full_name")),
        "email_domain": F.substring_index("email", "@", -1),
        "has_city": F.col("city").isNotNull(),
    }
    holders = materialize(core.read_latest_staged_holders(spark, data_dir))
    output_path = core.resolve_output_dir(spark, output_dir)
    predictions_table = core.create_output_table(spark, output_path, "predictions")
    predictions_table.replace(
        categories.predict_category(
            holders, core.HOLDER_KEY, "segment", SEGMENTS, features
        )
    )
    accuracy_table = core.create_output_table(spark, output_path, "accuracy")
    accuracy_table.replace(
        categories.build_accuracy_report(predictions_table.read(), "segment", SEGMENTS)
    )
    logger.info("segment model: %s", accuracy_table.read().first().asDict())
    return predictions_table.read()


def row_outlier_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all staged balances by how anomalous their values and changes are for their product."""
    history, staging = core.read_pair(spark, data_dir, "balance")
    return outliers.rank_outliers(
        get_rows_before_batch(history, staging),
        staging,
        core.BALANCE_KEY,
        BALANCE_FEATURES,
    )


def legacy_encoding_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode malformed filing text using the code page that best matches the valid text."""
    filings = core.read(spark, data_dir, "ods_filing")
    return encodings.recover_text(
        filings, core.FILING_TEXT_COLUMNS, core.FILING_SHEET_KEY
    )


def imported_text_transcoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transcode filings imported from other systems to UTF-8 and write the result.

    Their code pages are not recorded, so valid imported and native filings serve as training data.
    """
    imported_filings, native_filings = core.read_tables(
        spark, data_dir, ["imported_filing", "ods_filing"]
    )
    examples = imported_filings.select(*core.FILING_TEXT_COLUMNS).union(
        native_filings.select(*core.FILING_TEXT_COLUMNS)
    )
    output_table = core.create_output_table(spark, output_dir, "imported_filing")
    output_table.replace(
        encodings.transcode_table(
            imported_filings, core.FILING_TEXT_COLUMNS, examples=examples
        )
    )
    return output_table.read()
