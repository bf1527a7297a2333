"""Versioned tables with atomic commits.

Overwriting Parquet in place corrupts the table if the job fails midway. Instead, each write is a regular Spark write
to a new version folder and becomes visible only once its commit marker exists. The marker lists the data folders that
make up the table, so a read is always a single scan::

    00000001/rows/                      all rows
    00000002/rows/_bucket=0..63/        the same rows bucketed by key, on the first small update to a large table
    00000003/rows/_bucket=7/            a later update rewrites only the affected buckets
    00000004/rows/                      an update affecting most buckets copies the other rows without a shuffle
    0000000N/_commit.json               commit marker, written last

Assumes a single writer at a time.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from musterbook.functions.text import column, column_name_key, quoted
from musterbook.operators.cleanse import empty_frame, add_missing_columns, union_sources
from musterbook.operators.skew import (
    anti_join,
    flag_present,
    coalesce_if_small,
    semi_join,
)
from musterbook.sources.external import register_external_table
from musterbook.storage import FileLayout, Location, scratch

BUCKET_BYTES_SETTING = "spark.musterbook.bucketBytes"
DEFAULT_BUCKET_BYTES = 64 << 20
MAX_BUCKETS = 4096

_COMMIT_MARKER = "_commit.json"
_BUCKET_COLUMN = "_bucket"

# Version folders written by this process. Only these are eligible for deletion.
_own_folders: set[str] = set()


class MissingTableError(LookupError):
    """Raised when a table has no committed version."""


@dataclass(frozen=True)
class _Version:
    """Commit metadata. ``parts`` maps each data folder, relative to the table root, to its size in bytes."""

    schema: StructType
    buckets: int
    parts: dict[str, int] = field(default_factory=dict)
    batch_id: int = -1
    as_of: str | None = None

    def parts_in(self, bucket_ids: set[int]) -> set[str]:
        """Return the data folders for the given buckets."""
        return {
            part for part in self.parts if int(part.rpartition("=")[2]) in bucket_ids
        }


@dataclass(frozen=True)
class Table:
    """A versioned table stored under a single root folder.

    A write with a streaming ``batch_id`` is skipped if that micro-batch has already been committed.

    Attributes:
        key: the columns that ``replace_keys`` matches on. Keys need not be unique, and matching is null-safe.
        bucket_by: the bucketing columns; defaults to ``key``.
        min_buckets: set above one for tables with frequent small updates. The bucket count grows with the table.
        layout: the file format; Parquet by default.
        max_additions: how many appends may accumulate before the smaller half of the data folders is compacted.
        catalog_name: the name to register in the session catalog, refreshed after every commit.
    """

    location: Location
    key: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    min_buckets: int = 1
    layout: FileLayout = field(default_factory=FileLayout)
    max_additions: int = 16
    catalog_name: str | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current() is not None

    def columns(self) -> list[str]:
        """Return the column names, or an empty list if the table does not exist."""
        return version.schema.names if (version := self._current()) else []

    def as_of(self) -> dt.date | None:
        """Return the snapshot date, if the writer recorded one."""
        return (
            dt.date.fromisoformat(version.as_of)
            if (version := self._current()) and version.as_of
            else None
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. It is unaffected by later writes and stays readable until its version expires."""
        version = self._required()
        return self._scan(version, version.parts)

    def read_near(self, keys: DataFrame) -> DataFrame:
        """Read the buckets that contain ``keys``, pruning all other files."""
        version = self._required()
        return self._scan(version, self._parts_near(version, keys))

    def create(self, schema: StructType | str) -> Table:
        """Create an empty table with the given schema if it does not already exist."""
        if not self.exists():
            parsed_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._commit(self._next_folder(), _Version(parsed_schema, self.min_buckets))
        return self

    def materialize(self, rows: DataFrame, as_of: dt.date | None = None) -> int:
        """Overwrite the data and schema, and return the number of rows written."""
        return self._write(
            _Version(rows.schema, self.min_buckets, as_of=as_of and str(as_of)), rows
        )

    def overwrite_evolving(self, rows: DataFrame) -> int:
        """Overwrite with schema evolution. Existing columns come first and are null if missing from ``rows``."""
        if (version := self._current()) and version.schema.names != rows.columns:
            positions = {
                column_name_key(name): i for i, name in enumerate(version.schema.names)
            }
            rows = add_missing_columns(rows, version.schema)
            ordered_columns = sorted(
                rows.columns,
                key=lambda name: positions.get(column_name_key(name), len(positions)),
            )
            rows = rows.selectExpr(*map(quoted, ordered_columns))
        return self.materialize(rows)

    def replace_keys(
        self,
        keys: DataFrame,
        rows: DataFrame,
        batch_id: int | None = None,
        as_of: dt.date | None = None,
    ) -> None:
        """Atomically delete all rows matching ``keys`` and insert ``rows``, rewriting only the affected buckets.

        New columns are added and existing ones are never dropped. The call is idempotent. Bucketing has no benefit
        when most buckets are affected, so the table is then written unbucketed unless ``min_buckets`` exceeds one.
        """
        self._change(keys, rows, batch_id, as_of)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows to the table."""
        self._change(None, rows, batch_id, None)

    def publish(self) -> None:
        """Register the current version as ``catalog_name``. Runs on every commit; a new session may need to repeat it."""
        register_external_table(
            self.location.spark, self.catalog_name, self._required().schema, self.path()
        )

    def path(self) -> str:
        """Return the current data folder, or a glob pattern if there are several, for external readers."""
        parts = list(self._required().parts) or [f"{next(self._versions())[0]}/rows"]
        return (
            self.location
            / (parts[0] if len(parts) == 1 else "{" + ",".join(parts) + "}")
        ).uri

    def superseded(self, keep: int = 1) -> list[str]:
        """List older folders not referenced by the latest ``keep`` versions. Safe to delete once no reader uses them."""
        retained = dict(itertools.islice(self._versions(), keep))
        referenced = {
            *retained,
            *(
                part.partition("/")[0]
                for version in retained.values()
                for part in version.parts
            ),
        }
        older_folders = (
            name for name in self._folder_names() if name < max(retained, default="")
        )
        return [
            (self.location / name).uri
            for name in older_folders
            if name not in referenced
        ]

    def expire(self, keep: int = 1) -> None:
        """Delete the ``superseded`` folders written by this process. Folders from previous runs are preserved."""
        for folder in _own_folders.intersection(self.superseded(keep)):
            Location(self.location.spark, folder).remove()
            _own_folders.remove(folder)

    def _change(
        self,
        keys: DataFrame | None,
        rows: DataFrame,
        batch_id: int | None,
        as_of: dt.date | None,
    ) -> None:
        current = self._current() or _Version(rows.schema, self.min_buckets)
        if batch_id is not None and batch_id <= current.batch_id:
            return
        num_buckets = self._buckets_for(current) if self.key else current.buckets
        if (
            keys is not None
            and num_buckets > 1
            and self.min_buckets == 1
            and self._reaches_most(current, keys, num_buckets)
        ):
            num_buckets = 1
        if num_buckets != current.buckets or _requires_type_widening(
            current.schema, rows.schema
        ):
            rewrite_parts = set(current.parts)
        elif keys is not None:
            rewrite_parts = self._parts_near(current, keys)
        else:
            should_compact = len(current.parts) > self.max_additions * num_buckets
            rewrite_parts = set(
                sorted(current.parts, key=current.parts.get)[: len(current.parts) // 2]
                if should_compact
                else ()
            )

        unchanged_parts = {
            part: size
            for part, size in current.parts.items()
            if part not in rewrite_parts
        }
        commit_metadata = (current.batch_id if batch_id is None else batch_id), (
            str(as_of) if as_of else current.as_of
        )
        with scratch(self.location.spark, inside=self.location) as scratch_dir:
            retained_df = self._scan(current, rewrite_parts)
            if keys is not None and rewrite_parts:
                delete_keys = keys.select(
                    *(F.col(k).cast(current.schema[k].dataType) for k in self.key)
                )
                retained_df = anti_join(retained_df, delete_keys, self.key, scratch_dir)
            merged_df = union_sources([retained_df, rows])
            self._write(
                _Version(
                    merged_df.schema, num_buckets, unchanged_parts, *commit_metadata
                ),
                merged_df,
            )

    def _write(self, version: _Version, rows: DataFrame) -> int:
        """Commit ``version`` with ``rows`` added to its parts. Spark splits skewed buckets across tasks."""
        name, layout = self._next_folder(), self.layout
        if version.buckets > 1:
            rows = rows.withColumn(_BUCKET_COLUMN, self._bucket(version.buckets)).hint(
                "rebalance", F.col(_BUCKET_COLUMN)
            )
            layout = replace(layout, partition_by=[_BUCKET_COLUMN])
        row_count = layout.write_counted(rows, self.location / name / "rows")
        parts = [f"{name}/rows"] if row_count else []
        if version.buckets > 1:
            parts = [
                f"{name}/rows/{child}"
                for child in (self.location / name / "rows").children()
                if "=" in child
            ]
        self._commit(
            name,
            replace(
                version,
                parts=version.parts | {p: (self.location / p).size() for p in parts},
            ),
        )
        return row_count

    def _commit(self, name: str, version: _Version) -> None:
        (self.location / name / "rows").make_folder()
        metadata = vars(version) | {"schema": version.schema.jsonValue()}
        (self.location / name / _COMMIT_MARKER).create_text(json.dumps(metadata))
        if self.catalog_name:
            self.publish()

    def _buckets_for(self, version: _Version) -> int:
        """Return the bucket count, increasing it only once buckets average at least four times the target size."""
        target_bytes = int(
            self.location.spark.conf.get(
                BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES)
            )
        )
        required_buckets = sum(version.parts.values()) // target_bytes
        return (
            min(required_buckets, MAX_BUCKETS)
            if required_buckets >= 4 * version.buckets
            else version.buckets
        )

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(
            F.xxhash64(
                *(column(name).cast("string") for name in self.bucket_by or self.key)
            ),
            num_buckets,
        )

    def _touched(self, keys: DataFrame, num_buckets: int) -> set[int]:
        return {
            bucket_id
            for (bucket_id,) in keys.select(self._bucket(num_buckets))
            .distinct()
            .collect()
        }

    def _reaches_most(
        self, version: _Version, keys: DataFrame, num_buckets: int
    ) -> bool:
        """Return whether ``keys`` hash to most of the buckets, or to buckets that hold most of the data."""
        affected_buckets = self._touched(keys, num_buckets)
        if 2 * len(affected_buckets) > num_buckets:
            return True
        if num_buckets == version.buckets:
            return 2 * sum(
                version.parts[part] for part in version.parts_in(affected_buckets)
            ) > sum(version.parts.values())
        affected_row_count = F.count_if(
            self._bucket(num_buckets).isin(affected_buckets)
        )
        return (
            self._scan(version, version.parts)
            .select(2 * affected_row_count > F.count("*"))
            .first()[0]
        )

    def _parts_near(self, version: _Version, keys: DataFrame) -> set[str]:
        if version.buckets == 1 or not version.parts:
            return set(version.parts)
        return version.parts_in(self._touched(keys, version.buckets))

    def _scan(self, version: _Version, parts: Iterable[str]) -> DataFrame:
        if folders := [self.location / part for part in sorted(parts)]:
            return self.layout.read_all(folders, version.schema)
        return empty_frame(self.location.spark, version.schema)

    def _versions(self) -> Iterator[tuple[str, _Version]]:
        """Yield the folder name and metadata of each committed version, newest first."""
        for name in reversed(self._folder_names()):
            if (marker := self.location / name / _COMMIT_MARKER).exists():
                metadata = json.loads(marker.read_text())
                yield name, _Version(
                    **metadata | {"schema": StructType.fromJson(metadata["schema"])}
                )

    def _current(self) -> _Version | None:
        return next((version for _, version in self._versions()), None)

    def _required(self) -> _Version:
        if not (version := self._current()):
            raise MissingTableError(f"no table has been written at {self.location.uri}")
        return version

    def _folder_names(self) -> list[str]:
        return [name for name in self.location.children() if name.isdigit()]

    def _next_folder(self) -> str:
        name = f"{max(map(int, self._folder_names()), default=0) + 1:08d}"
        _own_folders.add((self.location / name).uri)
        return name


@dataclass(frozen=True, kw_only=True)
class SplitTable(Table):
    """A table optimized for a series of updates whose keys are known in advance.

    The first update has to rewrite the table anyway, so it moves the rows for all other keys into a separate
    partition, which later updates neither read nor rewrite. Every version remains readable as a regular table.

    Attributes:
        expected: all keys that the updates delete or insert. Must be deterministic across evaluations.
        flag: the partition column name. Unique per series, so that one series never reuses another's partitioning.
    """

    expected: DataFrame
    flag: str = field(default_factory=lambda: f"_expected_{uuid.uuid4().hex}")

    def read_settled(self, scratch_dir: Location) -> DataFrame:
        """Read rows not matching ``expected``. Uses an ``anti_join`` in ``scratch_dir`` until the table is split."""
        if static_parts := self._settled_parts(version := self._required()):
            return self._scan(version, static_parts)
        return anti_join(self.read(), self.expected, self.key, scratch_dir)

    def read_expected(self, scratch_dir: Location) -> DataFrame:
        """Read rows matching ``expected``. Uses a ``semi_join`` in ``scratch_dir`` until the table is split."""
        if self._settled_parts(version := self._required()):
            return self._scan(version, self._unsettled(version).parts)
        return (
            self._scan(version, ())
            if self._is_idle
            else semi_join(self.read(), self.expected, self.key, scratch_dir)
        )

    @cached_property
    def _is_idle(self) -> bool:
        return self.expected.isEmpty()

    def _write(self, version: _Version, rows: DataFrame) -> int:
        if version.parts or version.buckets > 1:
            return super()._write(version, rows)
        name = self._next_folder()
        layout = replace(self.layout, partition_by=[self.flag])
        with scratch(self.location.spark, inside=self.location) as scratch_dir:
            flagged_df = flag_present(
                rows, coalesce_if_small(self.expected), self.key, self.flag, scratch_dir
            )
            row_count = layout.write_counted(flagged_df, self.location / name / "rows")
        # Record empty partitions too, since their presence indicates that the table has been split.
        parts = [f"{name}/rows/{self.flag}={value}" for value in ("false", "true")]
        for part in parts:
            (self.location / part).make_folder()
        self._commit(
            name,
            replace(
                version, parts={part: (self.location / part).size() for part in parts}
            ),
        )
        return row_count

    def _buckets_for(self, version: _Version) -> int:
        return super()._buckets_for(self._unsettled(version))

    def _parts_near(self, version: _Version, keys: DataFrame) -> set[str]:
        return super()._parts_near(self._unsettled(version), keys)

    def _settled_parts(self, version: _Version) -> set[str]:
        return {part for part in version.parts if part.endswith(f"/{self.flag}=false")}

    def _unsettled(self, version: _Version) -> _Version:
        static_parts = self._settled_parts(version)
        return replace(
            version,
            parts={
                part: size
                for part, size in version.parts.items()
                if part not in static_parts
            },
        )


def _requires_type_widening(
    stored_schema: StructType, incoming_schema: StructType
) -> bool:
    """Return whether a stored column must be widened to string, which requires a full rewrite."""
    types = {
        column_name_key(f.name): f.dataType.simpleString()
        for f in stored_schema
        if not isinstance(f.dataType, StringType)
    }
    return any(
        types.get(column_name_key(f.name), dtype := f.dataType.simpleString()) != dtype
        for f in incoming_schema
    )
