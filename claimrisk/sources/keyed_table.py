"""A Parquet table with one row per key that supports upserts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.operators.joins import KeySalter, union_by_name
from claimrisk.operators.ordering import latest
from claimrisk.runtime import files
from claimrisk.runtime.sessions import empty_dataframe, run_concurrently
from claimrisk.schemas import Schema, cast_to_schema, to_ddl
from claimrisk.sources.versions import Version, VersionedFolder

# Session config for the bucket count of new tables. An existing table keeps the count it was created with.
TABLE_BUCKETS_KEY = "spark.claimrisk.tableBuckets"
DEFAULT_TABLE_BUCKETS = "8"

_VERSION_COLUMN = "_version"
_BUCKET_COLUMN = "key_bucket"

# JSON-serializable metadata in which a writer tracks the input it has processed.
Progress = Mapping[str, Any]
# Reduces rows to at most one per group of the given columns. Must preserve those columns and be idempotent.
CombineFn = Callable[[DataFrame, Sequence[str]], DataFrame]
# Maps each bucket to its data folders (parts), oldest first.
_Parts = dict[str, list[str]]


class KeyedTable:
    """A merge-on-read table: an upsert writes only the changed rows, and reads return the latest row per key.

    Rows are partitioned by a hash bucket of their key and sorted by key, so a lookup reads only the matching
    buckets and, within them, only the row groups in its key range. When a bucket accumulates more than ``max_parts``
    parts, only that bucket is compacted into a single part. A table may also have an append-only journal with the
    same key columns, whose entries are committed atomically with the rows derived from them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: Schema,
        keys: Sequence[str],
        journal_schema: Schema | None = None,
        max_parts: int = 24,
        buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self._schemas = {
            "rows": {**schema, _VERSION_COLUMN: "int"},
            "journal": journal_schema or {},
        }
        self._max_parts = max_parts
        self._folder = VersionedFolder(spark, folder)
        self._version = self._folder.latest()
        self._buckets = self._detail(
            "buckets",
            buckets or int(spark.conf.get(TABLE_BUCKETS_KEY, DEFAULT_TABLE_BUCKETS)),
        )

    @property
    def exists(self) -> bool:
        """Whether the table has a committed version."""
        return self._version is not None

    @property
    def progress(self) -> Progress:
        """The most recently committed progress metadata."""
        return self._detail("progress", {})

    def read(self) -> DataFrame:
        """Return all current rows. Only the changes since each bucket's last compaction need deduplicating."""
        bucket_parts = self._detail("rows", {}).values()
        rows = self._scan("rows", (paths[:1] for paths in bucket_parts))
        if any(paths[1:] for paths in bucket_parts):
            changes = self._scan("rows", (paths[1:] for paths in bucket_parts))
            rows = rows.join(changes, self.keys, "left_anti").unionByName(
                latest(changes, self.keys, _VERSION_COLUMN)
            )
        return rows.select(*self.schema)

    def rows_for(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the current row for each distinct key in ``lookup_keys``, which should be materialized."""
        matched = self._near("rows", lookup_keys).join(
            lookup_keys, self.keys, "left_semi"
        )
        return latest(matched, self.keys, _VERSION_COLUMN).select(*self.schema)

    def journal(self, near: DataFrame | None = None) -> DataFrame:
        """Return all committed journal entries or, given ``near``, a pruned superset of those matching its keys."""
        if near is None:
            return self._scan("journal", self._detail("journal", {}).values())
        return self._near("journal", near)

    def not_in_journal(self, entries: DataFrame) -> DataFrame:
        """Return the ``entries`` that are not in the journal yet. The input should be materialized."""
        # Only the right side of an anti-join can be broadcast, so first filter the journal to the matching entries.
        existing = self.journal(entries).join(entries, entries.columns, "left_semi")
        return entries.join(existing, entries.columns, "left_anti")

    def one_per_key(
        self, rows: DataFrame, combine: CombineFn, key_counts: DataFrame | None = None
    ) -> DataFrame:
        """Reduce ``rows`` to one per key for ``upsert``. ``combine`` and the write share one shuffle and sort.

        That shuffle has no map-side aggregation, so hot keys are pre-aggregated separately. ``key_counts`` may supply
        the row ``count`` for each value of the first key column, when that is cheaper than counting ``rows``.
        """
        key = self.keys[0]
        salter = (
            KeySalter.measure(rows, key)
            if key_counts is None
            else KeySalter.of_counts(key_counts, key, "count")
        )
        if salter is not None:
            is_hot = salter.is_hot.eqNullSafe(True)
            rows = union_by_name(
                [rows.where(~is_hot), combine(rows.where(is_hot), self.keys)]
            )
        sort_columns = [_BUCKET_COLUMN, *self.keys]
        partitioned = rows.withColumn(_BUCKET_COLUMN, self._bucket).repartitionByRange(
            *sort_columns
        )
        return combine(partitioned, sort_columns).sortWithinPartitions(*sort_columns)

    def upsert(
        self,
        changes: DataFrame,
        progress: Progress | None = None,
        entries: DataFrame | None = None,
    ) -> None:
        """Atomically insert or replace one row per key, record ``progress`` and append ``entries`` to the journal."""
        draft = self._folder.draft_after(self._version)
        row_parts, journal_parts = run_concurrently(
            self.spark,
            lambda: self._append(
                "rows",
                changes.selectExpr("*", f"{draft.number} AS {_VERSION_COLUMN}"),
                draft,
            ),
            lambda: (
                self._detail("journal", {})
                if entries is None
                else self._append("journal", entries, draft)
            ),
        )
        details = {
            "buckets": self._buckets,
            "rows": row_parts,
            "journal": journal_parts,
            "progress": progress or self.progress,
        }
        self._version = self._folder.commit(draft, **details)

    @property
    def _typed_keys(self) -> list[Column]:
        return [F.col(key).cast(self.schema[key]) for key in self.keys]

    @property
    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self._typed_keys), F.lit(self._buckets)).cast(
            "string"
        )

    def _detail(self, name: str, default: Any) -> Any:
        return self._version.details[name] if self._version else default

    def _near(self, dataset: str, lookup_keys: DataFrame) -> DataFrame:
        """Scan ``dataset``, pruned to the buckets of ``lookup_keys`` and the range of their first key column."""
        if not (parts := self._detail(dataset, {})):
            return self._scan(dataset, [])
        first_key = self._typed_keys[0]
        bucket_ids, min_key, max_key = lookup_keys.agg(
            F.collect_set(self._bucket), F.min(first_key), F.max(first_key)
        ).first()
        candidates = self._scan(
            dataset, (parts.get(bucket, []) for bucket in bucket_ids)
        )
        return candidates.where(
            first_key.between(min_key, max_key) | first_key.isNull()
        )

    def _append(self, dataset: str, df: DataFrame, draft: Version) -> _Parts:
        existing_parts = self._detail(dataset, {})
        new_parts = self._write(dataset, df, draft, dataset)
        parts = existing_parts | {
            bucket: existing_parts.get(bucket, []) + paths
            for bucket, paths in new_parts.items()
        }
        if parts_to_compact := [
            paths for paths in parts.values() if len(paths) > self._max_parts
        ]:
            rows = self._scan(dataset, parts_to_compact)
            compacted = (
                latest(rows, self.keys, _VERSION_COLUMN) if dataset == "rows" else rows
            )
            parts |= self._write(dataset, compacted, draft, f"folded_{dataset}")
        return parts

    def _write(self, dataset: str, df: DataFrame, draft: Version, part: str) -> _Parts:
        rows = cast_to_schema(df, self._schemas[dataset])
        # Rows from one_per_key are already bucketed and sorted.
        if _BUCKET_COLUMN not in rows.columns:
            partitioned = rows.withColumn(_BUCKET_COLUMN, self._bucket).hint(
                "rebalance", _BUCKET_COLUMN
            )
            rows = partitioned.sortWithinPartitions(_BUCKET_COLUMN, *self.keys)
        rows.select(*self._schemas[dataset], _BUCKET_COLUMN).write.parquet(
            draft.path(part), partitionBy=_BUCKET_COLUMN
        )
        bucket_dirs = (
            name
            for name in files.list_folder(self.spark, draft.path(part))
            if name.startswith(_BUCKET_COLUMN)
        )
        return {
            name.removeprefix(f"{_BUCKET_COLUMN}="): [f"{draft.name}/{part}/{name}"]
            for name in bucket_dirs
        }

    def _scan(self, dataset: str, parts: Iterable[Sequence[str]]) -> DataFrame:
        if not (
            paths := [
                f"{self._folder.root}/{part}" for part in chain.from_iterable(parts)
            ]
        ):
            return empty_dataframe(self.spark, self._schemas[dataset])
        return self.spark.read.schema(to_ddl(self._schemas[dataset])).parquet(*paths)
