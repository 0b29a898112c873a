"""Parquet tables with atomic commits.

Spark's own overwrite deletes the old files before the new ones exist, so a job that fails
midway leaves no table. Here Spark always writes to a new folder, and a small manifest that is
committed afterwards lists the folders that make up the table::

    <root>/<table>/data/part-<id>/[from_key=<lowest key>/]*.parquet
    <root>/<table>/manifests/0000000001.json

A table that grows by appends or upserts is range-partitioned on an integer key. An upsert
rewrites only the affected ranges, an append adds files to them, and a read is a plain scan.

Readers see either the old version or the new one, and the files of an in-progress read stay
available. Concurrent writes to the same table are not supported.
"""

import json
import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from os import PathLike
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    col,
    expr,
    get,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
)

from studiolake.operators.lookups import (
    MAX_BROADCAST_KEYS,
    filter_by_keys,
    split_by_bloom_filter,
)
from studiolake.session import RUNTIME_SETTINGS, apply_defaults, create_report_df
from studiolake.sources.folders import (
    PARQUET_CODEC,
    Folder,
    checkpoint,
    new_shared_path,
    generate_unique_name,
)
from studiolake.sources.schemas import Schema, SchemaError, conform_to_schema, to_ddl

log = logging.getLogger(__name__)

# A key range that exceeds this is split into ranges of about half as many rows.
MAX_RANGE_ROWS = 8_000_000
# An append compacts a range that spans this many folders, so that small files do not accumulate.
MAX_RANGE_FOLDERS = 8
# New rows are shuffled by range if their files would otherwise be smaller than this on average.
MIN_FILE_ROWS = 50_000

_MIN_KEY = -(2**63)
_RANGE_COLUMN = "from_key"


class Batch(NamedTuple):
    """An identifier that makes a write idempotent.

    A writer numbers its batches in ascending order.
    """

    writer: str
    number: int = 0


class AppendResult(NamedTuple):
    """The appended rows, read back from their own files if they have any, and their count."""

    rows: DataFrame
    row_count: int


@dataclass
class _Manifest:
    version: int = 0
    schema: Schema = field(default_factory=dict)
    # The range partitioning column, and each range's folders keyed by its lower bound.
    ranged_by: str | None = None
    folders: dict[int, list[str]] = field(default_factory=dict)
    # The row count of each range, where a write has recorded it.
    sizes: dict[int, int] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    applied: dict[str, int] = field(default_factory=dict)
    note: dict = field(default_factory=dict)


class TableStore:
    """Named tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | PathLike):
        apply_defaults(spark, RUNTIME_SETTINGS)
        self.spark = spark
        self.root = Folder(spark, root)
        self.location = self.root.path
        self._seen: dict[str, int] = {}

    def version(self, table: str) -> int:
        """Return a table's latest version (its commit count), or 0 if it does not exist."""
        if table not in self._seen:
            names = self.root.names(f"{table}/manifests")
            versions = [
                int(n.removesuffix(".json")) for n in names if n.endswith(".json")
            ]
            self._seen[table] = max(versions, default=0)
        version = self._seen[table]
        while self.root.has(_get_manifest_path(table, version + 1)):
            version += 1
        self._seen[table] = version
        return version

    def exists(self, table: str) -> bool:
        """Return whether a table has been written."""
        return self.version(table) > 0

    def has_applied(self, table: str, batch: Batch) -> bool:
        """Return whether a batch has already been committed to a table."""
        return self._manifest(table).applied.get(batch.writer, -1) >= batch.number

    def notes(self, tables: Iterable[str]) -> dict[str, dict]:
        """Return the metadata of each table's last commit, omitting tables that have none."""
        return {table: note for table in tables if (note := self._manifest(table).note)}

    def read(self, table: str) -> DataFrame:
        """Read the current snapshot of a table. Later writes do not affect the result."""
        manifest = self._existing_manifest(table)
        return self._scan(manifest, manifest.folders)

    def read_matching(
        self,
        table: str,
        lookup_keys: DataFrame,
        *key: str,
        key_count: int | None = None,
    ) -> DataFrame:
        """Read the rows whose key is not null and occurs in ``lookup_keys``, pruning other ranges.

        ``key_count`` is the number of rows in ``lookup_keys``, if known.
        """
        manifest = self._existing_manifest(table)
        if len(manifest.folders) <= 1 or manifest.ranged_by not in key:
            existing_df = self._scan(manifest, manifest.folders)
        else:
            range_counts = _count_rows_per_range(lookup_keys, manifest)
            existing_df = self._scan(manifest, range_counts)
            key_count = sum(range_counts.values())
            if key_count > MAX_BROADCAST_KEYS:
                existing_df, _ = split_by_bloom_filter(existing_df, lookup_keys, *key)
        return filter_by_keys(existing_df, lookup_keys, *key, key_count=key_count)

    def count(self, table: str) -> int:
        """Return a table's row count, scanning it only if the manifest's counts are incomplete."""
        manifest = self._existing_manifest(table)
        if manifest.sizes.keys() == manifest.folders.keys():
            return sum(manifest.sizes.values())
        return self.read(table).count()

    def replace(
        self,
        table: str,
        rows: DataFrame,
        batch: Batch | None = None,
        note: Mapping | None = None,
    ) -> None:
        """Overwrite a table's rows and schema, creating the table if needed."""
        if batch and self.has_applied(table, batch):
            return
        folder = _new_data_path(table)
        observation = Observation()
        rows.observe(observation, F.count("*").alias("rows")).write.parquet(
            self.root.path_of(folder)
        )
        manifest = self._whole(table, rows, folder, note)
        manifest.sizes = {_MIN_KEY: observation.get["rows"]}
        self._publish(table, manifest, batch)

    def adopt(
        self, table: str, rows: DataFrame, scratch: Folder, note: Mapping | None
    ) -> None:
        """Overwrite a table with ``rows``, already materialized as ``table`` in ``scratch``.

        The files are moved into place. They are rewritten only when crossing file systems.
        """
        folder = _new_data_path(table)
        if scratch.hand_over(table, self.root, folder):
            self._publish(table, self._whole(table, rows, folder, note), None)
        else:
            self.replace(table, rows, note=note)

    def append(
        self,
        table: str,
        rows: DataFrame,
        batch: Batch | None = None,
        settled: bool = False,
    ) -> AppendResult | None:
        """Append rows to a table, or create it. It is partitioned by its first column, an integer.

        Set ``settled`` if ``rows`` is deterministic and cheap to scan, to skip checkpointing it.
        Existing rows are read only when a range has to be split or compacted. Returns the
        appended rows and their count, or None if the batch was already committed.
        """
        return self._change(table, rows, [], batch, None, rows if settled else None)

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        key: Sequence[str],
        batch: Batch | None = None,
        note: Mapping | None = None,
        keys: DataFrame | None = None,
        key_count: int | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all existing rows with the same key. Matching is null-safe.

        The table is partitioned by the first key column, an integer. To skip checkpointing, pass
        ``keys``, a DataFrame that is cheap to scan and contains exactly the keys of ``rows``.
        ``key_count`` is an upper bound on the number of rows in ``keys``, if known.
        """
        self._change(table, rows, list(key), batch, note, keys, key_count)

    def obsolete_folders(self, table: str) -> list[str]:
        """List the data folders that the table no longer references, for a retention job.

        Folders still being written are listed too, so delete only those past a minimum age.
        """
        referenced = {
            folder
            for folders in self._manifest(table).folders.values()
            for folder in folders
        }
        data_paths = [
            f"{table}/data/{name}" for name in self.root.names(f"{table}/data")
        ]
        folders = [
            f for path in data_paths for f in self._ranges_in(path).values() or [path]
        ]
        return [
            self.root.path_of(folder) for folder in folders if folder not in referenced
        ]

    def _change(
        self,
        table: str,
        rows: DataFrame,
        key: list[str],
        batch: Batch | None,
        note: Mapping | None,
        keys: DataFrame | None,
        key_count: int | None = None,
    ) -> AppendResult | None:
        if batch and self.has_applied(table, batch):
            return None
        manifest = self._manifest(table)
        if manifest.ranged_by and manifest.key != key:
            raise ValueError(f"table {table} is merged by {manifest.key}, not by {key}")
        manifest.schema = manifest.schema or dict(rows.dtypes)
        manifest.key, manifest.ranged_by = key, [*key, *manifest.schema][0]
        manifest.note = dict(note or {})
        skip_checkpoint = keys is rows
        rows = conform_to_schema(rows, table, manifest.schema)
        if skip_checkpoint or keys is None:
            keys = rows = rows if skip_checkpoint else checkpoint(rows)
        if new_counts := _count_rows_per_range(keys, manifest, key_count):
            rows = self._rewrite(table, manifest, rows, keys, new_counts)
        self._publish(table, manifest, batch)
        return None if key else AppendResult(rows, sum(new_counts.values()))

    def _rewrite(
        self,
        table: str,
        manifest: _Manifest,
        rows: DataFrame,
        keys: DataFrame,
        new_counts: dict[int, int],
    ) -> DataFrame:
        """Write the new rows, merge, split or compact ranges as needed, and update the manifest.

        Returns the new rows, read back from the written files if those contain no other rows.
        """
        existing_counts = self._sizes(manifest, new_counts)
        sizes = {
            bound: count + existing_counts.get(bound, 0)
            for bound, count in new_counts.items()
        }
        oversized_ranges = {
            bound: size for bound, size in sizes.items() if size > MAX_RANGE_ROWS
        }
        ranges_to_rewrite = [
            bound
            for bound, folders in manifest.folders.items()
            if bound in new_counts
            and (
                manifest.key
                or bound in oversized_ranges
                or len(folders) >= MAX_RANGE_FOLDERS
            )
        ]
        existing_df = self._scan(manifest, ranges_to_rewrite)
        bounds = sorted(
            {
                *new_counts,
                *_compute_split_bounds(
                    existing_df, keys, manifest, new_counts, oversized_ranges
                ),
            }
        )
        if manifest.key and ranges_to_rewrite:
            existing_df = _exclude_keys(
                existing_df, keys.select(*manifest.key), sum(new_counts.values())
            )

        folder = _new_data_path(table)
        # The summed row counts are invalid for a range that is split or has rows replaced.
        sizes = (
            {}
            if manifest.key
            else {
                bound: n for bound, n in sizes.items() if bound not in oversized_ranges
            }
        )
        if len(bounds) > 1:
            self._write_ranges(
                folder, existing_df, rows, manifest.ranged_by, bounds, keys is rows
            )
        else:
            range_path = f"{folder}/{_RANGE_COLUMN}={bounds[0]}"
            _, count = self.root.keep_counted(range_path, existing_df.unionByName(rows))
            if manifest.key:
                sizes = {bounds[0]: count}
        new_folders = self._ranges_in(folder)

        manifest.sizes = {
            bound: n for bound, n in manifest.sizes.items() if bound not in new_counts
        } | sizes
        folders = {
            bound: f
            for bound, f in manifest.folders.items()
            if bound not in ranges_to_rewrite
        }
        folders |= {
            bound: [*folders.get(bound, []), path]
            for bound, path in new_folders.items()
        }
        folders[_MIN_KEY] = folders.pop(min(folders))
        manifest.folders = folders
        return (
            rows
            if ranges_to_rewrite
            else self._scan_folders(manifest, new_folders.values())
        )

    def _write_ranges(
        self,
        folder: str,
        existing_df: DataFrame,
        rows: DataFrame,
        column: str,
        bounds: Sequence[int],
        is_cheap_to_scan: bool,
    ) -> None:
        """Write one partition folder per range. New rows may be shuffled by range, never by key."""
        existing_df, rows = (
            df.withColumn(_RANGE_COLUMN, _range_lower_bound(column, bounds))
            for df in (existing_df, rows)
        )
        if not (is_cheap_to_scan and _estimate_rows_per_file(rows) >= MIN_FILE_ROWS):
            rows = rows.hint("rebalance", _RANGE_COLUMN)
        writer = existing_df.unionByName(rows).write.option(
            "compression", PARQUET_CODEC
        )
        writer.partitionBy(_RANGE_COLUMN).parquet(self.root.path_of(folder))

    def _sizes(self, manifest: _Manifest, ranges: Iterable[int]) -> dict[int, int]:
        """Return the row count per range, scanning any of ``ranges`` with no recorded count."""
        uncounted_ranges = [
            bound
            for bound in ranges
            if bound in manifest.folders and bound not in manifest.sizes
        ]
        scanned_counts = (
            _count_rows_per_range(self._scan(manifest, uncounted_ranges), manifest)
            if uncounted_ranges
            else {}
        )
        return manifest.sizes | scanned_counts

    def _ranges_in(self, folder: str) -> dict[int, str]:
        names = (
            name
            for name in self.root.names(folder)
            if name.startswith(f"{_RANGE_COLUMN}=")
        )
        return {int(name.partition("=")[2]): f"{folder}/{name}" for name in names}

    def _scan(self, manifest: _Manifest, ranges: Iterable[int]) -> DataFrame:
        folders = [
            folder for bound in ranges for folder in manifest.folders.get(bound, [])
        ]
        return self._scan_folders(manifest, folders)

    def _scan_folders(self, manifest: _Manifest, folders: Collection[str]) -> DataFrame:
        if not folders:
            return create_report_df(self.spark, [], to_ddl(manifest.schema))
        reader = self.spark.read.schema(to_ddl(manifest.schema))
        return reader.parquet(*map(self.root.path_of, folders))

    def _whole(
        self, table: str, rows: DataFrame, folder: str, note: Mapping | None
    ) -> _Manifest:
        version = self.version(table)
        schema = dict(rows.dtypes)
        return _Manifest(
            version, schema, folders={_MIN_KEY: [folder]}, note=dict(note or {})
        )

    def _existing_manifest(self, table: str) -> _Manifest:
        manifest = self._manifest(table)
        if not manifest.version:
            raise SchemaError(f"table {table} is missing from {self.root.path}")
        return manifest

    def _manifest(self, table: str) -> _Manifest:
        version = self.version(table)
        if version == 0:
            return _Manifest()
        manifest = _Manifest(
            **json.loads(self.root.read_text(_get_manifest_path(table, version)))
        )
        # Older manifests store a single folder per range.
        manifest.folders = {
            int(bound): [folders] if isinstance(folders, str) else folders
            for bound, folders in manifest.folders.items()
        }
        manifest.sizes = {int(bound): size for bound, size in manifest.sizes.items()}
        return manifest

    def _publish(self, table: str, manifest: _Manifest, batch: Batch | None) -> None:
        manifest.version += 1
        if batch:
            manifest.applied[batch.writer] = batch.number
        manifest_json = json.dumps(asdict(manifest))
        self.root.publish_text(
            _get_manifest_path(table, manifest.version), manifest_json
        )


StoreTarget = str | PathLike | TableStore | None


def open_store(spark: SparkSession, target: StoreTarget, purpose: str) -> TableStore:
    """Open the store at ``target``, defaulting to a new path in the cluster's shared folder."""
    if isinstance(target, TableStore):
        return target
    if target is None:
        target = new_shared_path(spark, purpose)
        log.info("no target given; using %s", target)
    return TableStore(spark, target)


def _get_manifest_path(table: str, version: int) -> str:
    return f"{table}/manifests/{version:010d}.json"


def _new_data_path(table: str) -> str:
    return f"{table}/data/{generate_unique_name('part')}"


def _range_lower_bound(column: str, bounds: Sequence[int]) -> Column:
    """Binary search the sorted bounds for the largest one <= the key. Null maps to the first."""
    bounds_array = expr(f"array({', '.join(f'{bound}L' for bound in bounds)})")
    strides = [2**power for power in reversed(range(len(bounds).bit_length()))]

    def advance_index(index: Column, stride: Column) -> Column:
        return when(
            get(bounds_array, index + stride) <= col(column), index + stride
        ).otherwise(index)

    return get(
        bounds_array,
        aggregate(lit(strides), lit(0), advance_index) if len(bounds) > 1 else 0,
    )


def _count_rows_per_range(
    rows: DataFrame, manifest: _Manifest, row_count: int | None = None
) -> dict[int, int]:
    bounds = sorted(manifest.folders) or [_MIN_KEY]
    if row_count is not None and len(bounds) == 1:
        return {_MIN_KEY: row_count} if row_count else {}
    return dict(
        rows.groupBy(_range_lower_bound(manifest.ranged_by, bounds)).count().collect()
    )


def _estimate_rows_per_file(rows: DataFrame) -> float:
    """Estimate the mean row count per file if the rows are written by range without a shuffle."""
    by_file = rows.select(spark_partition_id().alias("task"), _RANGE_COLUMN).groupBy(
        "task", _RANGE_COLUMN
    )
    return by_file.count().agg(avg("count")).first()[0]


def _exclude_keys(existing_df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Anti-join on ``keys``. If they are too many to broadcast, shuffle only Bloom filter hits."""
    renamed_keys = keys.toDF(*[f"_{name}" for name in keys.columns])
    join_conditions = [col(name).eqNullSafe(col(f"_{name}")) for name in keys.columns]
    if key_count <= MAX_BROADCAST_KEYS:
        return existing_df.join(broadcast(renamed_keys), join_conditions, "left_anti")
    candidate_df, unmatched_df = split_by_bloom_filter(existing_df, keys, *keys.columns)
    return unmatched_df.union(
        candidate_df.join(
            renamed_keys.distinct().hint("rebalance"), join_conditions, "left_anti"
        )
    )


def _compute_split_bounds(
    existing_df: DataFrame,
    rows: DataFrame,
    manifest: _Manifest,
    new_counts: dict[int, int],
    oversized_ranges: dict[int, int],
) -> list[int]:
    """Compute split points for oversized ranges, using quantiles because IDs may be sparse."""
    if not oversized_ranges:
        return []
    column = manifest.ranged_by
    num_ranges = 2 * sum(oversized_ranges.values()) // MAX_RANGE_ROWS
    keys = existing_df.select(column).union(rows.select(column))
    keys = keys.filter(
        _range_lower_bound(column, sorted(new_counts)).isin(list(oversized_ranges))
    )
    probabilities = lit([i / num_ranges for i in range(1, num_ranges)])
    return (
        keys.agg(
            percentile_approx(column, probabilities, max(10 * num_ranges, 1000))
        ).first()[0]
        or []
    )
