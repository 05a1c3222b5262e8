"""Parquet tables with atomic, idempotent writes.

A table is a directory of numbered commits, each a plain Parquet directory::

    features/0000000001-full/       a full snapshot
    features/0000000002-changes/    upserts and deletes by key
    features/0000000019-folded/     all changes since the last snapshot, compacted

A commit becomes visible once Spark writes its ``_SUCCESS`` marker, so readers never see a partial
write. Nothing is overwritten or deleted: ``superseded`` lists the directories that a retention
policy may remove. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.operators.keyed import latest_per_key, semi_join, split_by_bloom_filter
from panelcast.sources.folders import list_entries_descending, exists
from panelcast.workspace import checkpoint, new_scratch_path, setting, run_concurrently

DELETED = "_deleted"

BUCKET, BUCKETS = "_bucket", 4096

FULL = "full"
CHANGES = "changes"
FOLDED = "folded"

# Changes are compacted once this many commits are pending. The full table is rewritten only if
# they also reach this fraction of its row count, which keeps small batches cheap on large tables.
MAX_PENDING_COMMITS = 16
MAX_PENDING_SHARE = 0.2

# With one open file per partition, a task avoids sorting (and spilling) by the partition columns.
_OPEN_FILES = ("spark.sql.maxConcurrentOutputFileWriters", 4)

_MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class Commit:
    """A single write to a table."""

    number: int
    kind: str
    path: str


class StoredTable:
    """A table where each write is a full snapshot that replaces the previous contents."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        **options: str,
    ):
        self.spark = spark
        self.path = path
        self._format = file_format
        self._options = options
        self._schemas: dict[Commit, StructType] = {}

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return bool(self.commits())

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored rows."""
        return self._scan(self._write(df, FULL, partition_by)).select(*df.columns)

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        df = self._scan(self._required_commits()[0])
        if DELETED in df.columns:
            raise ValueError(
                f"{self.path} takes merges; open it with keyed_table to read it"
            )
        return df

    def commits(self) -> list[Commit]:
        """Return the completed commits that make up the current table state, oldest first."""
        active = []
        for commit in self._attempts():
            if commit.kind != FULL and active and active[-1].kind == FOLDED:
                continue
            if exists(self.spark, f"{commit.path}/_SUCCESS"):
                active.append(commit)
                if commit.kind == FULL:
                    break
        return active[::-1]

    def superseded(self) -> list[str]:
        """Return the paths of replaced or aborted commits, which no new reader will open."""
        active = self.commits()
        latest = active[-1].number if active else 0
        return [
            commit.path
            for commit in self._attempts()
            if commit.number < latest and commit not in active
        ]

    def _attempts(self) -> Iterator[Commit]:
        """Yield all commits, including incomplete ones, newest first."""
        for name in list_entries_descending(self.spark, self.path):
            number, _, kind = name.partition("-")
            if number.isdigit() and kind in (FULL, CHANGES, FOLDED):
                yield Commit(int(number), kind, f"{self.path}/{name}")

    def _required_commits(self) -> list[Commit]:
        commits = self.commits()
        if not commits:
            raise FileNotFoundError(f"No complete table at {self.path}")
        return commits

    def _write(
        self, df: DataFrame, kind: str, partition_by: Sequence[str] = ()
    ) -> Commit:
        number = next((commit.number for commit in self._attempts()), 0) + 1
        commit = Commit(number, kind, f"{self.path}/{number:010d}-{kind}")
        options = self._compression() | self._options
        writer = df.write.options(
            **options, **_MARK_SUCCESS, **_get_plain_encoding_options(df)
        )
        with setting(self.spark, *_OPEN_FILES) if partition_by else nullcontext():
            writer.save(
                commit.path, self._format, partitionBy=list(partition_by) or None
            )
        if kind != CHANGES:
            self._schemas.clear()
        self._schemas[commit] = df.schema
        return commit

    def _compression(self) -> dict[str, str]:
        """Use zstd unless the user set a codec; it stores amounts about 20% smaller than Snappy."""
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", None)
        return {"compression": codec or "zstd"} if self._format == "parquet" else {}

    def _scan(self, commit: Commit) -> DataFrame:
        schema = self._schemas.get(commit)
        return self.spark.read.load(commit.path, self._format, schema, **self._options)


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key that supports upserts and deletes.

    A merge writes only its own rows, and readers apply them on top of the last snapshot. For each
    key, the row with the highest ``precedence`` values wins, with ties broken by the latest commit.
    Merges are therefore idempotent and, when ``precedence`` is set, order-independent.

    Reads filtered by date skip files for other dates. If the table is read by other key columns
    instead, list them in ``bucket_by`` to store rows sorted by their hash bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.precedence = list(precedence)
        self.bucket_by = list(bucket_by)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored rows."""
        return _live(super().replace(self._laid_out(df), partition_by)).drop(BUCKET)

    def merge(self, changes_df: DataFrame) -> DataFrame:
        """Upsert rows, which must have unique keys, and return the stored changes.

        A row whose optional ``DELETED`` column is true is a tombstone that deletes its key.
        """
        stored_df = self._scan(self._write(self._laid_out(changes_df), CHANGES)).drop(
            BUCKET
        )
        base, *deltas = self.commits()
        if len(deltas) >= MAX_PENDING_COMMITS:
            pending_df = self._stacked(deltas)
            row_threshold = MAX_PENDING_SHARE * self._scan(base).count()
            if base.kind == FULL and pending_df.count() < row_threshold:
                self._write(self._winners(pending_df), FOLDED)
            else:
                self.compact()
        return stored_df

    def read(self, within: DataFrame | None = None) -> DataFrame:
        """Read the non-deleted rows, optionally only those that match a row in ``within``.

        ``within`` holds a subset of the key columns and is applied before commits are reconciled.
        Its dates or buckets, which have bounded cardinality, are pushed down for data skipping.
        """
        return _live(self.entries(within))

    def entries(self, within: DataFrame | None = None) -> DataFrame:
        """Like ``read``, but include tombstones and the ``DELETED`` column."""
        base, *deltas = self._required_commits()
        # One date may cover most of the table, making it a skewed join key; filtering is enough.
        dates_only = within is not None and [dtype for _, dtype in within.dtypes] == [
            "date"
        ]
        # After a table's first merge, ``within`` usually comes from that merge and prunes nothing.
        should_filter = within is not None and (
            dates_only or deltas or base.kind == FULL
        )
        scan_filters = self._scan_filters(within) if should_filter else {}

        def scan_matching_rows(commits: Sequence[Commit]) -> DataFrame:
            df = self._stacked(commits, scan_filters)
            if within is None or dates_only:
                return df
            return semi_join(
                split_by_bloom_filter(df, within)[0] if commits[0].kind == FULL else df,
                within,
            )

        base_df = scan_matching_rows([base])
        if not deltas:
            return base_df.drop("_commit")
        versions_df = scan_matching_rows(deltas)
        changed_keys = versions_df.select(*self.keys)
        # Few rows change in a full table, so shuffle only those that pass the Bloom filter.
        candidate_df, skipped_df = (
            split_by_bloom_filter(base_df, changed_keys)
            if within is None
            else (base_df, base_df.limit(0))
        )
        if self.precedence:
            versions_df = versions_df.unionByName(
                candidate_df.join(changed_keys, self.keys, "left_semi")
            )
        unchanged_df = skipped_df.unionByName(
            candidate_df.join(changed_keys, self.keys, "left_anti")
        )
        return unchanged_df.drop("_commit").unionByName(self._winners(versions_df))

    def compact(self) -> None:
        """Compact all pending changes into a new snapshot, sorted for data skipping.

        When ``precedence`` is set, tombstones are retained to override older, late-arriving rows.
        """
        df = self.entries() if self.precedence else self.read()
        cluster_cols = (
            [self._bucket()]
            if self.bucket_by
            else _get_date_columns(df.select(*self.keys))
        )
        self.replace(df.orderBy(*cluster_cols, *self.keys))

    def _bucket(self) -> Column:
        # Hash keys as strings so that the bucket does not depend on integer width.
        keys = (F.col(name).cast("string") for name in self.bucket_by)
        return F.pmod(F.hash(*keys), F.lit(BUCKETS))

    def _laid_out(self, df: DataFrame) -> DataFrame:
        if not self.bucket_by:
            return _ensure_deleted_flag(df)
        return (
            _ensure_deleted_flag(df)
            .withColumn(BUCKET, self._bucket())
            .sortWithinPartitions(BUCKET)
        )

    def _scan_filters(self, within: DataFrame) -> dict[str, Column]:
        """Build pushdown predicates for the dates and buckets in ``within``, keyed by column."""
        filters = {
            name: F.col(name).isin(within.agg(F.collect_set(name)).first()[0])
            for name in _get_date_columns(within)
        }
        if self.bucket_by and set(self.bucket_by) <= set(within.columns):
            buckets = within.agg(F.collect_set(self._bucket())).first()[0]
            filters[BUCKET] = F.expr(
                f"{BUCKET} IN ({', '.join(map(str, buckets)) or 'NULL'})"
            )
        return filters

    def _stacked(
        self, commits: Sequence[Commit], filters: Mapping[str, Column] | None = None
    ) -> DataFrame:
        def scan_commit(commit: Commit) -> DataFrame:
            df = self._scan(commit)
            for name in (filters or {}).keys() & df.columns:
                df = df.filter(filters[name])
            return df.drop(BUCKET).withColumn("_commit", F.lit(commit.number))

        return reduce(DataFrame.unionByName, map(scan_commit, commits))

    def _winners(self, versions_df: DataFrame) -> DataFrame:
        return latest_per_key(
            versions_df, self.keys, [*self.precedence, "_commit"]
        ).drop("_commit")


def _get_date_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "date"]


def _get_plain_encoding_options(df: DataFrame) -> dict[str, str]:
    """Disable dictionary encoding for doubles: amounts rarely repeat, and it doubles write time."""
    double_cols = (name for name, dtype in df.dtypes if dtype == "double")
    return {f"parquet.enable.dictionary#{name}": "false" for name in double_cols}


def _ensure_deleted_flag(df: DataFrame) -> DataFrame:
    return df if DELETED in df.columns else df.withColumn(DELETED, F.lit(False))


def _live(df: DataFrame) -> DataFrame:
    return df.filter(~F.col(DELETED)).drop(DELETED)


class OutputFolder:
    """A job's output directory: ``path`` if given, otherwise a new one in the shared directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/") if path else new_scratch_path(spark, "output")
        self.chosen = bool(path)

    def table(
        self, name: str, file_format: str = "parquet", **options: str
    ) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        return StoredTable(self.spark, f"{self.path}/{name}", file_format, **options)

    def keyed_table(
        self,
        name: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ) -> KeyedTable:
        """Return a handle to the named keyed table, which may not exist yet."""
        return KeyedTable(
            self.spark, f"{self.path}/{name}", keys, precedence, bucket_by
        )

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace a table's contents and return the stored rows."""
        return self.table(name).replace(df, partition_by)

    def write_if_wanted(self, name: str, df: DataFrame) -> DataFrame:
        """Write a large intermediate as a table if an output path was given, else checkpoint it."""
        return self.write(name, df) if self.chosen else checkpoint(df)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several independent tables concurrently."""
        stored_dfs = run_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, stored_dfs))

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table created by ``write``."""
        return self.table(name).read()
