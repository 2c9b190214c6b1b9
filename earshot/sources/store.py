"""A versioned store of Parquet tables with atomic multi-table commits.

Spark commits one folder at a time, but a delete must be atomic with its cascade, and an update with
its audit rows. A job therefore writes only new folders, then commits a small JSON manifest that lists
the folders of every table, along with the ID counters and the job's progress:

    <root>/tables/<table>/<write>/part-*.parquet
    <root>/versions/<number>.json

Readers use the highest version number. A job that stops before committing has no visible effect. A store
supports one writer at a time. Files are immutable, and no run deletes data written by another run.
"""

from __future__ import annotations

import json
import operator
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from earshot.schema import AUDIT_TABLES, TABLES, VOICE_COMMANDS, Table
from earshot.session import run_in_parallel, new_scratch_folder
from earshot.sources.filesystem import FileSystem
from earshot.sources.tables import Source, read_verified, table_path, verify_schema
from earshot.sources.views import (
    NARROW_VIEW,
    VIEWED_TABLES,
    WIDE_VIEW,
    CatalogViews,
    define_view,
)

NULL_PARTITION = "none"
MAX_FOLDERS_PER_PARTITION = 32

# Upper bound on the number of IDs a sequence could ever generate.
_SEQUENCE_ID_LIMIT = 2**60


class MissingTableError(KeyError):
    """Raised when a store has no table with the given name."""


class StaleStoreError(RuntimeError):
    """Raised when another writer committed a version after this `Store` was opened."""


@dataclass(frozen=True)
class PartitionSpec:
    """Defines how a table is partitioned into folders named `<name>=<value of the SQL expression>`."""

    name: str
    expression: str

    @property
    def label(self) -> str:
        """SQL expression for a row's partition value, as a string."""
        return f"coalesce(CAST({self.expression} AS string), '{NULL_PARTITION}')"


def partition_by_day(column: str) -> PartitionSpec:
    """Return a spec that partitions by the calendar day of `column`."""
    return PartitionSpec("day", f"CAST({column} AS date)")


# Partitioning applied when tables are loaded. Commands are ingested and expired by day.
LOAD_PARTITION_SPECS = {VOICE_COMMANDS: partition_by_day("command_ts")}


@dataclass(frozen=True)
class TableManifest:
    """A table's schema and folders. Each folder maps to its partition value, or None if unpartitioned."""

    schema: str
    folders: dict[str, str | None] = field(default_factory=dict)
    layout: PartitionSpec | None = None
    format: str = "parquet"

    @staticmethod
    def from_json(entry: dict[str, Any]) -> TableManifest:
        return TableManifest(
            **entry | {"layout": entry["layout"] and PartitionSpec(**entry["layout"])}
        )


def quarantine_table_name(table: Table) -> str:
    """Return the name of the table that holds the rejected rows of a table or feed."""
    return f"quarantine_{table.name}"


def ledger_table_name(feed: Table) -> str:
    """Return the name of the ledger table that tracks a feed's processed (applied or rejected) rows."""
    return f"taken_{feed.name}"


class Store(Mapping[str, DataFrame]):
    """Maps table names to DataFrames for one committed version: the latest unless `version` is given.

    `counters` holds the next ID of each sequence. `progress` holds the progress metadata recorded by
    jobs. Without a `root`, a temporary store is created in the session's shared scratch folder.

    Opening the latest version of a store with a `root` attaches its `views` to the session. From then on
    they reflect commits from any session; see `earshot.sources.views`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        version: int | None = None,
        views: bool = True,
    ) -> None:
        self.lasting = bool(root)
        self._keeps_views = views and self.lasting and version is None
        root = str(root or new_scratch_folder(spark, "store"))
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.qualified(root)
        self.views = CatalogViews(spark, self.root)
        self.version = self._latest_version() if version is None else version
        self.contents: dict[str, TableManifest] = {}
        self.counters: dict[str, int] = {}
        self.progress: dict[str, Any] = {}
        self._publishing = threading.RLock()
        self._own_folders: set[str] = set()
        self._last_reads: dict[str, tuple[tuple, DataFrame]] = {}
        if self.version:
            snapshot = json.loads(
                self.files.read_text(self._version_path(self.version))
            )
            self.contents = {
                name: TableManifest.from_json(entry)
                for name, entry in snapshot["tables"].items()
            }
            self.counters = snapshot["counters"]
            self.progress = snapshot["progress"]
        if self._keeps_views:
            self._update_views(before={})

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def __contains__(self, name: object) -> bool:
        return name in self.contents

    def __iter__(self) -> Iterator[str]:
        return iter(self.contents)

    def __len__(self) -> int:
        return len(self.contents)

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the folders that may contain rows of `partitions`.

        Committed folders are immutable, so each table's last read is reused to avoid relisting its files.
        """
        if name not in self:
            raise MissingTableError(f"the store at {self.root} has no table {name!r}")
        manifest = self.contents[name]
        cache_key = (manifest.format, manifest.schema, self.folders(name, partitions))
        last_cache_key, df = self._last_reads.get(name, (None, None))
        if cache_key != last_cache_key:
            df = self.spark.read.load(cache_key[2], manifest.format, manifest.schema)
            if name in TABLES:
                verify_schema(TABLES[name], df.schema)
            self._last_reads[name] = cache_key, df
        return df

    def folders(
        self, name: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return a table's data folders, for readers that do not use this library."""
        return [
            folder
            for folder, partition in self.contents[name].folders.items()
            if partitions is None or partition is None or partition in partitions
        ]

    def partitions(self, name: str) -> set[str]:
        """Return the non-empty partitions of a partitioned table."""
        return set(filter(None, self.contents[name].folders.values()))

    def partitions_of(self, name: str, rows: DataFrame) -> list[str] | None:
        """Return the partitions that `rows` belong to, or None if the table is not partitioned yet."""
        layout = self.contents[name].layout if name in self else None
        return layout and [
            row[0] for row in rows.selectExpr(layout.label).distinct().collect()
        ]

    def fragmented(self, name: str) -> list[str]:
        """Return the partitions that have enough folders to need compaction on the next write."""
        folder_counts = Counter(filter(None, self.contents[name].folders.values()))
        return [
            partition
            for partition, count in folder_counts.items()
            if count >= MAX_FOLDERS_PER_PARTITION
        ]

    def obsolete_folders(self) -> list[str]:
        """Return the table folders under the store's root that this version does not reference.

        They hold earlier versions, including deleted rows, and the output of aborted jobs. They are
        safe to delete while no job is writing and no reader needs an old version.
        """
        referenced = {folder for name in self for folder in self.folders(name)}
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        obsolete = []
        for folder in self.files.matching(f"{self.root}/{{tables,loads/*/tables}}/*/*"):
            candidates = (
                self.files.matching(f"{folder}/*=*")
                if folder in referenced_parents
                else [folder]
            )
            obsolete += [path for path in candidates if path not in referenced]
        return obsolete

    def remove_own_obsolete_folders(self) -> None:
        """Delete the obsolete folders this instance wrote. Versions that reference them become unreadable."""
        for folder in self.obsolete_folders():
            if self._own_folders & {folder, folder.rpartition("/")[0]}:
                self.files.remove(folder)

    def staging(self, request_id: str) -> Store:
        """Open a staging store for building the next version in steps. A retried request reuses it."""
        return Store(
            self.spark, f"{self.root}/loads/{self.version}-{request_id}", views=False
        )

    def new_folder(self, name: str) -> str:
        """Allocate a unique output path for one write to a table."""
        folder = f"{self.root}/tables/{name}/{uuid.uuid4().hex}"
        self._own_folders.add(folder)
        return folder

    def within_reach(self, table: Table, key: Column) -> Column:
        """Check whether a table's sequence could ever generate `key`.

        The sequence need not advance past unreachable keys, so one outlier cannot exhaust it.
        """
        return key <= min(self.next_id(table) + _SEQUENCE_ID_LIMIT, 2**63 - 1)

    def next_id(self, table: Table, above: int | None = None) -> int:
        """Return the next ID of a table's sequence, greater than `above`. Sequences never decrease."""
        next_id = self.counters.get(table.name, table.first_id)
        return next_id if above is None else max(next_id, above + 1)

    def unseen(self, rows: DataFrame, ledger_name: str, key: str) -> DataFrame:
        """Return the rows whose key is not in the ledger table, or all rows if it does not exist yet."""
        if ledger_name not in self:
            return rows
        return rows.join(self[ledger_name], key, "left_anti").select(rows.columns)

    @contextmanager
    def change(self, from_scratch: bool = False) -> Iterator[Transaction]:
        """Open a transaction whose writes are executed and committed as one version when the block exits.

        With `from_scratch`, the new version contains only what the transaction wrote.
        """
        txn = Transaction(self)
        yield txn
        manifests = txn.run()
        counters = txn.counters
        progress = txn.progress
        with self._publishing:
            if not from_scratch:
                manifests = self.contents | manifests
                counters = self.counters | counters
                progress = self.progress | progress
            self.publish(manifests, counters, progress)

    def publish(
        self,
        manifests: dict[str, TableManifest],
        counters: dict[str, int],
        progress: dict[str, Any],
    ) -> None:
        """Commit the given state as the next version, without merging in the current state."""
        tables = {name: asdict(manifest) for name, manifest in manifests.items()}
        snapshot_json = json.dumps(
            {"tables": tables, "counters": counters, "progress": progress}, indent=1
        )
        with self._publishing:
            try:
                self.files.create_text(
                    self._version_path(self.version + 1), snapshot_json
                )
            except FileExistsError as error:
                raise StaleStoreError(
                    f"{self.root} has changed; open it again"
                ) from error
            previous_manifests = self.contents
            self.contents, self.counters, self.progress = manifests, counters, progress
            self.version += 1
            self._update_views(previous_manifests)

    def view(self, name: str) -> DataFrame:
        """Read a view. A store without catalog views, such as a dry run's, defines a temporary one."""
        has_catalog_views = self._keeps_views and all(
            table in self for table in VIEWED_TABLES
        )
        return (
            self.views.read(name)
            if has_catalog_views
            else define_view(self.spark, self, name)
        )

    def define_views(self) -> None:
        """Ensure that the session can query both views of this store."""
        if not self._keeps_views:
            for name in (NARROW_VIEW, WIDE_VIEW):
                define_view(self.spark, self, name)

    def share_views(self) -> None:
        """Point the catalog views at the latest version, retrying if a newer one has been committed."""
        store = self
        while all(name in store for name in VIEWED_TABLES):
            self.views.show({name: store.folders(name) for name in VIEWED_TABLES})
            if not self.files.exists(self._version_path(store.version + 1)):
                return
            store = Store(self.spark, self.root, views=False)

    def _update_views(self, before: Mapping[str, TableManifest]) -> None:
        old, new = (
            [manifests.get(name) for name in VIEWED_TABLES]
            for manifests in (before, self.contents)
        )
        if (
            self.lasting
            and all(new)
            and new != old
            and (self._keeps_views or self.views.exist())
        ):
            self.share_views()
            if self._keeps_views and not all(old):
                self.views.attach()

    def _version_path(self, version: int) -> str:
        return f"{self.root}/versions/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        latest, step = 0, 1
        while step:
            if self.files.exists(self._version_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest


class Transaction:
    """The pending writes, counters and progress of one commit. Each table may be written only once."""

    def __init__(self, store: Store) -> None:
        self.store = store
        self.counters: dict[str, int] = {}
        self.progress: dict[str, Any] = {}
        self._writes: dict[str, Callable[[], dict[str, TableManifest]]] = {}

    def replace(
        self,
        name: str,
        rows: DataFrame,
        layout: PartitionSpec | None = None,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Overwrite the data returned by `store.read(name, partitions)` with `rows`."""
        manifest = self.store.contents.get(
            name, TableManifest(_get_schema_ddl(name, rows))
        )
        if (
            layout
            and manifest.layout
            and layout != manifest.layout
            and partitions is not None
        ):
            raise ValueError(
                f"{name} is laid out by {manifest.layout}, not by {layout}"
            )
        replaced_folders = (
            set(self.store.folders(name, partitions)) if name in self.store else set()
        )
        retained_folders = {
            path: part
            for path, part in manifest.folders.items()
            if path not in replaced_folders
        }
        self._add(name, rows, layout or manifest.layout, retained_folders)

    def append(
        self, name: str, rows: DataFrame, layout: PartitionSpec | None = None
    ) -> None:
        """Append `rows` to a table, creating it if it does not exist.

        Existing rows are rewritten only to compact the output of many appends, or once to partition a
        previously unpartitioned table. Compacting an unpartitioned table merges the smaller half of its folders.
        """
        store = self.store
        manifest = self.store.contents.get(name)
        if not manifest:
            self._add(name, rows, layout, {})
            return
        fragmented_partitions = store.fragmented(name)
        if fragmented_partitions or (layout and not manifest.layout):
            existing_df = store.read(name, fragmented_partitions)
            self.replace(
                name,
                existing_df.unionByName(rows),
                manifest.layout or layout,
                fragmented_partitions,
            )
            return
        rows, retained_folders = (
            rows.to(StructType.fromDDL(manifest.schema)),
            manifest.folders,
        )
        if not manifest.layout and len(retained_folders) >= MAX_FOLDERS_PER_PARTITION:
            to_compact = sorted(retained_folders, key=store.files.size)[
                : len(retained_folders) // 2
            ]
            rows = store.spark.read.load(
                to_compact, manifest.format, manifest.schema
            ).unionByName(rows)
            rows, retained_folders = rows.hint("rebalance"), {
                path: None for path in retained_folders if path not in to_compact
            }
        self._add(name, rows, manifest.layout, retained_folders)

    def replace_annotated(
        self, table: Table, rows: DataFrame, annotated_name: str
    ) -> None:
        """Overwrite a table with rows that have extra columns, exposed only under `annotated_name`."""
        layout = LOAD_PARTITION_SPECS.get(table)

        def write() -> dict[str, TableManifest]:
            folders = self._write_table(table.name, rows, layout)
            return {
                table.name: TableManifest(
                    _get_schema_ddl(table.name, rows.select(table.columns)),
                    folders,
                    layout,
                ),
                annotated_name: TableManifest(
                    _get_schema_ddl(annotated_name, rows), folders, layout
                ),
            }

        self._plan(table.name, write)

    def replace_screened(self, table: Table, rows: DataFrame) -> None:
        """Overwrite a table with the valid rows (null `reason`) and its quarantine with the rest, in one pass."""
        layout = LOAD_PARTITION_SPECS.get(table)
        quarantine_name = quarantine_table_name(table)
        partition_expr = layout.label if layout else "'loaded'"
        routing_spec = PartitionSpec(
            "part", f"IF(reason IS NULL, {partition_expr}, 'refused')"
        )

        def write() -> dict[str, TableManifest]:
            table_df = rows.select(table.columns)
            folders = self._write(table.name, rows, routing_spec, gathered=bool(layout))
            rejected_folders = {
                path: None for path, part in folders.items() if part == "refused"
            }
            valid_folders = {
                path: part if layout else None
                for path, part in folders.items()
                if path not in rejected_folders
            }
            valid_folders = valid_folders or self._write(table.name, table_df.limit(0))
            rejected_folders = rejected_folders or self._write(
                quarantine_name, rows.limit(0)
            )
            return {
                table.name: TableManifest(
                    _get_schema_ddl(table.name, table_df), valid_folders, layout
                ),
                quarantine_name: TableManifest(
                    _get_schema_ddl(quarantine_name, rows), rejected_folders
                ),
            }

        self._plan(table.name, write)

    def take(self, table: Table, source: Source) -> None:
        """Import a table from `source` unchanged.

        A persistent store copies the data. A temporary store lasts only for the run, so it references
        delivered files in place.
        """
        spark = self.store.spark

        def write() -> dict[str, TableManifest]:
            df = read_verified(spark, source, table)
            self.move_sequence_past(table, df)
            schema = _get_schema_ddl(table.name, df)
            layout = LOAD_PARTITION_SPECS.get(table)
            if self.store.lasting or isinstance(source, Mapping):
                return {
                    table.name: TableManifest(
                        schema, self._write_table(table.name, df, layout), layout
                    )
                }
            source_path = FileSystem(spark, str(source)).qualified(
                table_path(source, table)
            )
            return {table.name: TableManifest(schema, {source_path: None})}

        self._plan(table.name, write)

    def declare(self, table: Table) -> None:
        """Create an empty table and reset its sequence, if it has one."""
        self._plan(table.name, lambda: {table.name: TableManifest(table.ddl)})
        if table.has_sequence:
            self.counters[table.name] = table.first_id

    def export(self, name: str, rows: DataFrame) -> None:
        """Overwrite a table with `rows` in JSON Lines format."""

        def write() -> dict[str, TableManifest]:
            folder = self.store.new_folder(name)
            rows.write.json(folder, ignoreNullFields=False)
            return {
                name: TableManifest(
                    _get_schema_ddl(name, rows), {folder: None}, format="json"
                )
            }

        self._plan(name, write)

    def move_sequence_past(self, table: Table, rows: DataFrame) -> None:
        """Advance the table's sequence, if it has one, so it never generates a key that is in `rows`."""
        if table.has_sequence:
            in_range_df = rows.where(self.store.within_reach(table, col(table.key)))
            max_id = in_range_df.agg(F.max(table.key)).collect()[0][0]
            self.counters[table.name] = self.store.next_id(table, above=max_id)

    def run(self) -> dict[str, TableManifest]:
        """Execute the pending writes in parallel and return their manifests by table name."""
        results = run_in_parallel(
            self.store.spark, operator.call, self._writes.values()
        )
        return {
            name: manifest for result in results for name, manifest in result.items()
        }

    def _plan(
        self, name: str, write_fn: Callable[[], dict[str, TableManifest]]
    ) -> None:
        if name in self._writes:
            raise ValueError(f"{name} is written twice in one change")
        self._writes[name] = write_fn

    def _add(
        self,
        name: str,
        rows: DataFrame,
        layout: PartitionSpec | None,
        retained_folders: dict[str, str | None],
    ) -> None:
        schema = _get_schema_ddl(name, rows)
        write_fn = (
            self._write_table
            if name in TABLES and not retained_folders
            else self._write
        )
        self._plan(
            name,
            lambda: {
                name: TableManifest(
                    schema, retained_folders | write_fn(name, rows, layout), layout
                )
            },
        )

    def _write_table(
        self, name: str, rows: DataFrame, layout: PartitionSpec | None
    ) -> dict[str, str | None]:
        """Write a full table. An empty table still gets a file so other tools can infer its schema."""
        return self._write(name, rows, layout) or self._write(name, rows.limit(0))

    def _write(
        self,
        name: str,
        rows: DataFrame,
        layout: PartitionSpec | None = None,
        gathered: bool = True,
    ) -> dict[str, str | None]:
        folder = self.store.new_folder(name)
        if not layout:
            rows.write.parquet(folder)
            return {folder: None}
        rows = rows.withColumn(layout.name, expr(layout.label))
        if gathered:
            # Rebalance to avoid small files while still splitting skewed partitions.
            rows = rows.hint("rebalance", layout.name)
        rows.write.parquet(folder, partitionBy=layout.name)
        partition_paths = self.store.files.matching(f"{folder}/{layout.name}=*")
        return {path: path.rpartition("=")[2] for path in partition_paths}


def _get_schema_ddl(name: str, rows: DataFrame) -> str:
    if name in TABLES:
        verify_schema(TABLES[name], rows.schema)
    return ", ".join(f"`{column}` {type_name}" for column, type_name in rows.dtypes)


def open_store(
    spark: SparkSession, source: Source, root: str | None, tables: Iterable[Table]
) -> Store:
    """Open the store at `root`, importing any missing `tables` from `source` unchanged.

    Audit tables start empty. Each sequence starts above the IDs already in use.
    """
    store = Store(spark, root)
    if missing_tables := [table for table in tables if table.name not in store]:
        with store.change() as txn:
            for table in missing_tables:
                if table in AUDIT_TABLES:
                    txn.declare(table)
                else:
                    txn.take(table, source)
    return store
