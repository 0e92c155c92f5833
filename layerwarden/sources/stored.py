"""Parquet tables with atomic, idempotent writes, so that loads can be retried safely.

Each write is committed atomically as a numbered folder, such as ``00000003-append-<label>/rows``.
The label identifies the batch, so writing the same batch again is a no-op. Auxiliary output, such
as quarantined rows, is published in the same commit as *side tables*. Nothing is overwritten:
superseded folders stay readable until their owner deletes them. Concurrent writers to the same
table are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layerwarden.operators.prefilter import filter_possible_matches
from layerwarden.operators.versions import get_max_row_per_key
from layerwarden.session import run_concurrently
from layerwarden.sources.folders import Folder, escape_glob

_ORIGIN_ROWS = "origin"
_ORIGIN_FILES = "origin.json"

# Callback that validates the written rows before they are published. It raises to abort the commit.
Verifier = Callable[[DataFrame], None]


class Commit(NamedTuple):
    folder: str
    mode: str
    label: str


class ParquetOrigin(NamedTuple):
    """A snapshot defined by a fixed list of Parquet files and a SQL filter condition."""

    path: str
    files: list[str]
    schema: dict
    condition: str

    @classmethod
    def of(
        cls, spark: SparkSession, path: str, condition: str = "true"
    ) -> ParquetOrigin:
        """Snapshot a table's current file list. Files added later are ignored."""
        df = spark.read.parquet(path)
        files = sorted(map(unquote, df.inputFiles()))
        return cls(
            Folder(spark, path).absolute_path(), files, df.schema.jsonValue(), condition
        )

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.schema(StructType.fromJson(self.schema))
        if any("=" in file for file in self.files):
            reader = reader.option("basePath", self.path)
        return reader.parquet(*map(escape_glob, self.files)).filter(self.condition)


class StoredTable:
    """A table stored under ``path``. If ``origin`` is given, a new table is seeded with its rows.

    The origin is persisted with the first commit, after which the path is enough to read the whole
    table. A DataFrame is copied. A ``ParquetOrigin`` is stored by reference, so the cost of an
    append depends on batch size rather than table size, but its files must not be moved or deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        origin: DataFrame | ParquetOrigin | None = None,
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._origin = origin

    def writes(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return [
            Commit(name, *name.split("-", 2)[1:])
            for name in self._folder.names("[0-9]*-*-*")
        ]

    def current_writes(self) -> list[Commit]:
        """Return the commits in the current snapshot: the last replace and all later appends."""
        commits = self.writes()
        replace_indexes = [
            i for i, commit in enumerate(commits) if commit.mode == "replace"
        ]
        return commits[max(replace_indexes, default=0) :]

    def exists(self) -> bool:
        return self._origin is not None or bool(self.writes())

    def has(self, label: str, dataset: str = "rows") -> bool:
        """Return whether a commit with this label contains ``dataset`` (rows or a side table)."""
        folders = (commit.folder for commit in self.writes() if commit.label == label)
        return any(self._folder.holds(f"{folder}/{dataset}") for folder in folders)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        commits = self.current_writes()
        origin = self._stored_origin(commits[0]) if commits else self._origin
        if origin is None:
            return self._read(commits, "rows")
        origin_df = (
            origin.read(self.spark) if isinstance(origin, ParquetOrigin) else origin
        )
        return (
            origin_df.unionByName(self._read(commits, "rows")) if commits else origin_df
        )

    def written_by(self, label: str, dataset: str = "rows") -> DataFrame:
        """Read the rows, or a side table, of the commit with this label."""
        return self._read(
            [commit for commit in self.writes() if commit.label == label], dataset
        )

    def side_table(self, name: str, labels: Collection[str] | None = None) -> DataFrame:
        """Read a side table across all commits that contain it, optionally filtered by label."""
        commits = [
            commit
            for commit in self.writes()
            if labels is None or commit.label in labels
        ]
        return self._read(
            [c for c in commits if self._folder.holds(f"{c.folder}/{name}")], name
        )

    def append(
        self,
        rows: DataFrame,
        label: str,
        verify: Verifier | None = None,
        **side_tables: DataFrame,
    ) -> None:
        """Append rows, aligning them to the table schema by column name."""
        if self.exists():
            schema = self.read().schema
            if sorted(rows.columns) != sorted(schema.names):
                raise ValueError(
                    f"cannot append columns {rows.columns} to {schema.names}"
                )
            rows = rows.to(schema.toNullable())
        self._write("append", label, verify, {"rows": rows, **side_tables})

    def record(self, rows: DataFrame, label: str, **side_tables: DataFrame) -> None:
        """Append rows without reading the table schema. The caller must ensure that they match."""
        self._write("append", label, None, {"rows": rows, **side_tables})

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        verify: Verifier | None = None,
        **side_tables: DataFrame,
    ) -> str:
        """Replace the table's contents with ``rows``, which may be derived from the table itself.

        Returns the commit label, which is generated if none is given.
        """
        label = label or uuid.uuid4().hex
        self._write("replace", label, verify, {"rows": rows, **side_tables})
        return label

    def _stored_origin(self, first_commit: Commit) -> DataFrame | ParquetOrigin | None:
        if self._folder.holds(
            manifest_path := f"{first_commit.folder}/{_ORIGIN_FILES}"
        ):
            return ParquetOrigin(**json.loads(self._folder.read_text(manifest_path)))
        has_origin_copy = self._folder.holds(f"{first_commit.folder}/{_ORIGIN_ROWS}")
        return self._read([first_commit], _ORIGIN_ROWS) if has_origin_copy else None

    def _read(self, commits: Sequence[Commit], dataset: str) -> DataFrame:
        if not commits:
            raise FileNotFoundError(
                f"no {dataset!r} have been written to {self._folder.path}"
            )
        return self.spark.read.parquet(
            *(self._folder.child(f"{c.folder}/{dataset}") for c in commits)
        )

    def _write(
        self,
        mode: str,
        label: str,
        verify: Verifier | None,
        datasets: dict[str, DataFrame],
    ) -> None:
        commits = self.writes()
        if any(commit.label == label for commit in commits):
            return
        commit_no = int(commits[-1].folder.split("-")[0]) + 1 if commits else 1
        origin = self._origin if mode == "append" and not commits else None
        with self._folder.publishing(f"{commit_no:08d}-{mode}-{label}") as temp_path:
            if isinstance(origin, ParquetOrigin):
                Folder(self.spark, temp_path).write_text(
                    _ORIGIN_FILES, json.dumps(origin._asdict())
                )
            elif origin is not None:
                datasets = {**datasets, _ORIGIN_ROWS: origin}
            run_concurrently(
                self.spark,
                lambda name: datasets[name].write.parquet(f"{temp_path}/{name}"),
                datasets,
            )
            if verify:
                verify(
                    self.spark.read.schema(datasets["rows"].schema).parquet(
                        f"{temp_path}/rows"
                    )
                )


class UpsertTable:
    """A merge-on-read table with one row per key, designed for small, frequent upserts.

    An upsert appends only the changed rows, and reads select the latest row per key. The table is
    compacted once ``compact_after`` commits have accumulated, which bounds the read cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        compact_after: int = 32,
    ):
        self._log = StoredTable(spark, path)
        self._key = list(key)
        self._compact_after = compact_after

    def exists(self) -> bool:
        return self._log.exists()

    def has(self, batch_no: int) -> bool:
        return self._log.has(f"batch-{batch_no}")

    def upsert(
        self, rows: DataFrame, batch_no: int, delete_where: Column | None = None
    ) -> None:
        """Upsert ``rows`` (one per key), deleting the keys whose row matches ``delete_where``.

        Batch numbers must increase; replaying a batch is a no-op.
        """
        is_deleted = (
            F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        changes_df = rows.withColumns(
            {"_batch": F.lit(batch_no).cast("bigint"), "_deleted": is_deleted}
        )
        self._log.append(changes_df, f"batch-{batch_no}")
        if len(self._log.current_writes()) >= self._compact_after:
            self._log.replace(self._surviving(), f"through-{batch_no}")

    def read(self, like: DataFrame | None = None) -> DataFrame:
        """Read the current row for each key.

        If ``like`` is given, prefilter with ``filter_possible_matches`` to avoid shuffling rows
        that cannot match its keys.
        """
        return self._surviving(like).drop("_batch", "_deleted")

    def _surviving(self, like: DataFrame | None = None) -> DataFrame:
        df = self._log.read()
        if like is not None:
            df = filter_possible_matches(df, like, self._key)
        if len(self._log.writes()) > 1:
            df = get_max_row_per_key(df, self._key, ["_batch"])
        return df.filter(~F.col("_deleted"))
