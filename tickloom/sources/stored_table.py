"""A versioned Parquet table with atomic overwrites and upserts."""

import json
import time
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod
from pyspark.sql.types import StructType

from tickloom.folders import STAGING_WRITE_OPTIONS, Location, ManagedFolder
from tickloom.functions.time import time_bucket_index
from tickloom.operators.joins import join_null_safe
from tickloom.settings import HOUR
from tickloom.sources.tables import empty_table
from tickloom.sources.versions import MicroBatch, Versions
from tickloom.workspace import cached, in_background, side_by_side

PARTS_PER_PAGE = 1024
MAX_PARTS = 1024 * PARTS_PER_PAGE
_INLINE_PARTS = 16


class StoredTable:
    """A table partitioned by `time_column`; a merge rewrites only the affected partitions.

    Set `part_length` close to the time range that one merge changes, and keep it fixed for the
    table's lifetime. Each version references manifest pages that list its partitions, so a merge
    skips unaffected pages too. Partition IDs wrap at `MAX_PARTS`, about two years of one-minute
    partitions. Without a `time_column` the table is a single multi-file partition, which suits
    tables with one row per symbol.

    Directories written by this instance are deleted once they have been unreferenced for
    `retention`. Directories from earlier runs are not cleaned up.
    """

    def __init__(
        self,
        root: Location,
        schema: StructType | str,
        time_column: str | None = None,
        retention: timedelta = HOUR,
        part_length: timedelta = HOUR,
    ) -> None:
        self.root = root
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._time_column = time_column
        self._retention = retention
        self._part_length = part_length
        self._versions = Versions(root)
        self._in_use: dict[ManagedFolder, set[str]] = {}
        self._retired: dict[ManagedFolder, float] = {}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, or only its given `partitions`. Later writes don't affect it."""
        manifest = self._listed(self._versions.latest(), partitions)
        paths = [
            f"{self.root.path}/{manifest[p]}"
            for p in manifest
            if partitions is None or p in partitions
        ]
        if not paths:
            return empty_table(self.root.spark, self.schema)
        return self.root.spark.read.schema(self.schema).parquet(*paths)

    def exists(self) -> bool:
        return "schema" in self._versions.latest()

    def has_applied(self, batch: MicroBatch | None) -> bool:
        """Return whether this micro-batch has already been committed to the table."""
        applied = self._versions.latest().get("applied", {})
        return batch is not None and applied.get(batch.stream, -1) >= batch.number

    def parts_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition IDs of `rows`; there are at most `MAX_PARTS`."""
        return {str(row[0]) for row in rows.select(self._part()).distinct().collect()}

    def replace(
        self,
        rows: DataFrame,
        batch: MicroBatch | None = None,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Overwrite the table, or only the given `partitions`, with `rows`."""
        base = self._versions.latest()
        if not self.has_applied(batch):
            self._commit(base, rows, batch, partitions)

    @contextmanager
    def replacing(self, rows: DataFrame, batch: MicroBatch) -> Iterator[None]:
        """Write `rows` in the background; commit the overwrite only if the `with` block succeeds."""
        base = self._versions.latest()
        folder = ManagedFolder(self.root, "data")
        with in_background(
            self.root.spark, partial(self._write, rows, folder)
        ) as write_future:
            yield
        self._publish(base, folder, write_future.result(), batch, None)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: MicroBatch | None = None,
    ) -> None:
        """Overwrite the partitions affected by `changes` with `merge_fn(existing_rows, changes)`."""
        base = self._versions.latest()
        if self.has_applied(batch):
            return
        if not (self._time_column and _select_pages(base, None)):
            self._commit(base, merge_fn(self.read(), changes), batch, None)
            return
        with cached(changes):
            partitions = self.parts_of(changes)
            if partitions:
                self._commit(
                    base, merge_fn(self.read(partitions), changes), batch, partitions
                )

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], batch: MicroBatch | None = None
    ) -> None:
        """Insert `rows`, replacing existing rows with the same `keys`. Expects one row per key."""

        def apply_upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return updates.unionByName(
                join_null_safe(existing, updates.select(*keys), keys, "left_anti")
            )

        self.merge(rows.select(*self.schema.names), apply_upsert, batch)

    def fold(
        self,
        partial_aggs: DataFrame,
        reduce_fn: Callable[[DataFrame], DataFrame],
        batch: MicroBatch | None = None,
    ) -> None:
        """Merge partial aggregates into the stored ones; `reduce_fn` returns one row per key."""
        self.merge(
            reduce_fn(partial_aggs),
            lambda old, new: reduce_fn(new.unionByName(old)),
            batch,
        )

    def _part(self) -> Column:
        if self._time_column is None:
            return lit(0)
        return coalesce(
            pmod(time_bucket_index(self._time_column, self._part_length), MAX_PARTS),
            lit(0),
        )

    def _commit(
        self,
        base: dict,
        rows: DataFrame,
        batch: MicroBatch | None,
        replaced: Collection[str] | None,
    ) -> None:
        folder = ManagedFolder(self.root, "data")
        self._publish(base, folder, self._write(rows, folder), batch, replaced)

    def _publish(
        self,
        base: dict,
        folder: ManagedFolder,
        written_paths: dict[str, str],
        batch: MicroBatch | None,
        replaced: Collection[str] | None,
    ) -> None:
        affected = None if replaced is None else {*replaced, *written_paths}
        old_paths = self._listed(base, affected)
        old_pages = _select_pages(base, affected)
        new_paths = {
            p: old_paths[p]
            for p in old_paths
            if affected is not None and p not in affected
        } | written_paths
        pages = {
            key: page
            for key, page in _select_pages(base, None).items()
            if key not in old_pages
        }
        for page_key, partitions in groupby(sorted(new_paths, key=int), _get_page_key):
            pages[page_key] = page = {p: new_paths[p] for p in partitions}
            if len(page) > _INLINE_PARTS:
                pages[page_key] = f"{folder.name}/_page-{page_key}.json"
                (self.root / pages[page_key]).write_text(json.dumps(page))
        applied = base.get("applied", {}) | (
            {batch.stream: batch.number} if batch else {}
        )
        self._versions.advance(
            base, pages=pages, applied=applied, schema=self.schema.jsonValue()
        )

        referenced_paths = {*new_paths.values(), *map(str, pages.values())}
        self._in_use[folder] = {
            path for path in referenced_paths if path.startswith(folder.name)
        }
        self._retire(
            {*old_paths.values(), *map(str, old_pages.values())} - referenced_paths
        )

    def _listed(
        self, version: dict, partitions: Collection[str] | None
    ) -> dict[str, str]:
        """Map partition IDs to paths for the manifest pages covering `partitions`.

        Small pages are stored inline in the version metadata.
        """
        manifest = {}
        for page in _select_pages(version, partitions).values():
            manifest |= (
                page
                if isinstance(page, dict)
                else json.loads((self.root / page).read_text())
            )
        return manifest

    def _write(self, rows: DataFrame, folder: ManagedFolder) -> dict[str, str]:
        """Write `rows` and return the relative path of each partition."""
        conformed = rows.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )
        if self._time_column is None:
            conformed.write.options(**STAGING_WRITE_OPTIONS).parquet(folder.path)
            return {"0": folder.name}
        # Rebalancing coalesces small partitions and splits large ones across tasks.
        rebalanced = conformed.withColumn("part", self._part()).hint(
            "rebalance", "part"
        )
        rebalanced.write.options(**STAGING_WRITE_OPTIONS).partitionBy("part").parquet(
            folder.path
        )
        partition_dirs = folder.names("part=")
        return {
            name.removeprefix("part="): f"{folder.name}/{name}"
            for name in partition_dirs
        }

    def _retire(self, unreferenced_paths: set[str]) -> None:
        now = time.monotonic()
        for folder, unreferenced_at in list(self._retired.items()):
            if now - unreferenced_at >= self._retention.total_seconds():
                folder.discard()
                del self._retired[folder]
        for folder, paths in list(self._in_use.items()):
            paths -= unreferenced_paths
            if not paths:
                self._retired[folder] = now
                del self._in_use[folder]


def save_table(rows: DataFrame, root: Location) -> DataFrame:
    """Overwrite the table at `root` with `rows` and read it back."""
    table = StoredTable(root, rows.schema.toNullable())
    table.replace(rows)
    return table.read()


def save_tables(folder: Location, **tables: DataFrame) -> dict[str, DataFrame]:
    """Save independent tables concurrently, each under its name in `folder`."""
    save_tasks = [partial(save_table, df, folder / name) for name, df in tables.items()]
    return dict(zip(tables, side_by_side(folder.spark, *save_tasks), strict=True))


def read_table(root: Location) -> DataFrame:
    """Read the current version of the table at `root` using its stored schema."""
    latest = Versions(root).latest()
    if "schema" not in latest:
        raise FileNotFoundError(f"no table has been written to {root.path}")
    return StoredTable(root, StructType.fromJson(latest["schema"])).read()


def _get_page_key(part: str) -> str:
    return str(int(part) // PARTS_PER_PAGE)


def _select_pages(
    version: dict, partitions: Collection[str] | None
) -> dict[str, dict | str]:
    """Return the version's manifest pages covering `partitions`, or all pages if it is None."""
    if "schema" in version and "pages" not in version:
        raise ValueError(
            "this table is in an older layout; load its rows into a new one"
        )
    pages = version.get("pages", {})
    return (
        pages
        if partitions is None
        else {k: pages[k] for k in map(_get_page_key, partitions) if k in pages}
    )
