"""Compare the next loader release with production. The next release stores its history as
``next_ods_x.parquet`` and shares staging and the catalog with production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerwarden.checks import ALL_CHECKS, Check
from layerwarden.jobs import core
from layerwarden.operators.frames import union_with_label
from layerwarden.session import run_concurrently
from layerwarden.sources.warehouse import ParquetWarehouse

ENVIRONMENTS = {
    "PROD": core.FILE_PREFIXES,
    "TEST": {**core.FILE_PREFIXES, core.HISTORY_SCHEMA: "next_ods_"},
}

# Tables present in both environments, with a fallback key for the one without a declared key.
SHARED_TABLES = {
    "holder": (),
    "offer": (),
    "filing": (*core.FILING_SHEET_KEY, "tech_load_ts"),
}
