"""Table model: a DataFrame with its declared primary key and text length limits."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

# Schema name prefixes of the two warehouse layers.
HISTORY_PREFIX = "ODS_"
STAGING_PREFIX = "STG_"


@dataclass(frozen=True)
class TechnicalColumns:
    """Names of the columns added by the loader: load timestamp, job ID and 0/1 delete flag."""

    stamp: str = "tech_load_ts"
    job: str = "tech_job_id"
    deleted: str = "tech_is_deleted"

    @property
    def names(self) -> tuple[str, str, str]:
        return (self.stamp, self.job, self.deleted)

    def business_columns(
        self, df: DataFrame, key_columns: Iterable[str] = ()
    ) -> list[str]:
        """Return the columns of ``df`` in schema order, excluding technical and key columns."""
        excluded = {*self.names, *key_columns}
        return [name for name in df.columns if name not in excluded]


TECH = TechnicalColumns()


@dataclass(frozen=True, eq=False)
class Table:
    """A DataFrame and its declared metadata.

    ``primary_key`` is declared but not enforced, and is empty when there is none. ``text_limits``
    maps each text column to its maximum length in bytes, or to None if unbounded; when omitted,
    every string column is treated as unbounded. If ``limits_count_characters`` is set, the limits
    are in characters instead, as with Spark's ``VARCHAR(n)``.

    ``declared_columns`` lists the catalog's columns in catalog order, and ``fixed_width`` lists the
    padded text columns. ``skipped_columns`` are missing from either the catalog or the stored data.
    A table that is not ``columnar``, such as a CSV file or a database table, needs a full scan to
    read any single column.
    """

    schema: str
    name: str
    rows: DataFrame
    primary_key: tuple[str, ...] = ()
    text_limits: Mapping[str, int | None] | None = None
    tech: TechnicalColumns = TECH
    limits_count_characters: bool = False
    declared_columns: tuple[str, ...] = ()
    fixed_width: tuple[str, ...] = ()
    skipped_columns: tuple[str, ...] = ()
    columnar: bool = True

    def __post_init__(self) -> None:
        if self.text_limits is None:
            string_columns = [
                f.name for f in self.rows.schema if isinstance(f.dataType, StringType)
            ]
            object.__setattr__(self, "text_limits", dict.fromkeys(string_columns))
        self.require_columns([*self.primary_key, *self.text_limits])

    def require_columns(self, columns: Iterable[str]) -> None:
        """Raise ``ValueError`` if any of ``columns`` is missing from the DataFrame."""
        missing = sorted(set(columns) - set(self.rows.columns))
        if missing:
            raise ValueError(
                f"{self.qualified_name} lacks the declared columns {missing}"
            )

    @property
    def qualified_name(self) -> str:
        return f"{self.schema}.{self.name}"

    @property
    def stamp(self) -> str | None:
        """The name of the load timestamp column, or None if the table has none."""
        return self.tech.stamp if self.tech.stamp in self.rows.columns else None

    @property
    def business_key(self) -> tuple[str, ...]:
        """The primary key without the load timestamp. Identifies an entity across versions."""
        return tuple(name for name in self.primary_key if name != self.tech.stamp)


@dataclass(frozen=True)
class TablePair:
    """A history table and its staging table. Plain file tables are audited without staging."""

    history: Table
    staging: Table | None = None


@dataclass(frozen=True)
class TablePairRef:
    """A lazy reference to a table pair, identified by the name of its history table."""

    schema: str
    name: str
    open: Callable[[], TablePair]
    is_stored: bool = True

    @classmethod
    def of(cls, pair: TablePair | TablePairRef) -> TablePairRef:
        if isinstance(pair, TablePairRef):
            return pair
        return cls(pair.history.schema, pair.history.name, lambda: pair)
