"""Referential integrity, hierarchy and duplicate entity checks for holders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerwarden.jobs.core import read_tables, read_latest_staged_holders
from layerwarden.operators import foreign_keys, graphs

UNKNOWN_TAX_CODE = "000000000000"


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced holders that never existed in history or have been deleted."""
    holders, balances, filings = read_tables(
        spark, data_dir, ["ods_holder", "ods_balance", "ods_filing"]
    )
    child_references = {
        "ods_balance.holder_id": (balances, "holder_id"),
        "ods_filing.holder_id": (filings, "holder_id"),
        "ods_holder.parent_id": (holders, "parent_id"),
    }
    return foreign_keys.find_orphan_references(child_references, holders, "holder_id")


def references_as_of_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per day whether balances referenced an active holder at load time."""
    holders, balances = read_tables(spark, data_dir, ["ods_holder", "ods_balance"])
    return foreign_keys.classify_references_as_of_load(
        balances, "holder_id", holders, "holder_id"
    )


def parent_chain_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each staged holder's ultimate parent, or report the broken link or cycle."""
    return graphs.resolve_parent_chains(
        read_latest_staged_holders(spark, data_dir), "holder_id", "parent_id"
    )


def duplicate_entity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group staged holders registered under multiple ids, matching on tax code or email."""
    return graphs.group_duplicate_entities(
        read_latest_staged_holders(spark, data_dir),
        "holder_id",
        {"tax_code": [UNKNOWN_TAX_CODE], "email": []},
    )
