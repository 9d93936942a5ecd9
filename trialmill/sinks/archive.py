"""Append-only storage for ingested rows, indexed so that a lookup of a few keys reads few files.

An archive consists of *parts*. A part is a table of size-bounded files sorted by key, plus an index
mapping keys to files. Each batch becomes a new part, and the newest parts are compacted whenever
they outgrow an older one. The part count and the write amplification therefore grow
logarithmically with the archive size, rather than with the number of batches.

A large index is hash-partitioned by key into *shards*. The shard count grows with the part, so a lookup
reads one shard of roughly constant size per key and part, regardless of the archive size.

The latest complete version lists the active parts, so an interrupted append or compaction has no effect.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trialmill.folders import Location, escape_glob
from trialmill.functions.sql import assign, identifier, literal, aliased_columns
from trialmill.scale.groups import Groups
from trialmill.sinks.outputs import Output, OutputVersion, version_number

FILE_ROWS = 2_000_000
# Target number of keys per index shard.
SHARD_KEYS = 200_000
# A part is compacted with all newer parts once their total row count reaches this multiple of its own.
MERGE_RATIO = 3
# A lookup that matches more files or shards than this falls back to scanning all of them.
MAX_LISTED_FILES = 10_000

_MANIFEST_FILE = "_contents.json"


class ArchivePart(NamedTuple):
    """An archive subfolder containing ``rows`` and an ``index`` split into ``n_shards`` shards."""

    folder: str
    n_rows: int
    n_shards: int = 1

    @property
    def version(self) -> int:
        """The number of the version that wrote this part. It contains no rows from later versions."""
        return version_number(self.folder.partition("/")[0])


# Takes the rows being compacted and whether older parts remain, and returns the rows to retain.
Compactor = Callable[[DataFrame, bool], DataFrame]


def find_compaction_start(sizes: Sequence[int]) -> int | None:
    """Return the index of the oldest part due for compaction, if any. ``sizes`` is ordered oldest first."""
    return next(
        (
            i
            for i, size in enumerate(sizes)
            if MERGE_RATIO * size <= sum(sizes[i + 1 :])
        ),
        None,
    )


class Archive:
    """Batches of rows stored in ``folder`` and indexed by the non-null ``key`` columns.

    Without a key, rows keep their input partitioning and every lookup is a full scan. Compaction
    retains the rows that ``thin`` returns. ``stamp`` names a version number column to add to each
    batch. With ``sparse``, rows are counted before they are sorted; see ``Groups``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        thin: Compactor = lambda rows, has_older: rows,
        stamp: str | None = None,
        sparse: bool = False,
    ):
        self._root = Location(spark, str(folder))
        self._output = Output(spark, folder)
        self._key = list(key)
        self._thin = thin
        self._stamp = stamp
        self._sparse = sparse

    def exists(self) -> bool:
        return self._output.exists()

    def add(self, rows: DataFrame, anew: bool = False) -> DataFrame:
        """Append a batch and return its stored rows. Repeated batches are not deduplicated.

        Batch schemas may differ and are merged by column name. With ``anew``, the batch replaces
        all earlier ones.
        """
        schema, parts = (
            self._contents() if self.exists() and not anew else (StructType(), [])
        )
        with self._output.publish() as version:
            if self._stamp:
                rows = assign(rows, **{self._stamp: f"bigint({version.number})"})
            schema = StructType([*schema, *rows.drop(*schema.names).schema])
            new_part = self._write(version, "delivered", rows)
            parts = [part for part in (*parts, new_part) if part.n_rows]
            self._settle(
                version,
                schema,
                parts,
                find_compaction_start([part.n_rows for part in parts]),
            )
        return self._rows(schema, [new_part])

    def compact(self) -> None:
        """Merge all parts into one."""
        schema, parts = self._contents()
        with self._output.publish() as version:
            self._settle(version, schema, parts, 0)

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read all rows, or prune to the files with a key in ``among``. The result may include other keys."""
        return self.read_with_parts(among)[0]

    def read_with_parts(
        self, among: DataFrame | None = None
    ) -> tuple[DataFrame, list[ArchivePart]]:
        """Return ``read`` and ``parts`` from the same snapshot, even during a concurrent append."""
        schema, parts = self._contents()
        if among is not None and self._key:
            index_schema = StructType([schema[name] for name in self._key]).add(
                "_file", "string"
            )
            index = self._scan(index_schema, self._index_folders(parts, among))
            matched_files = (
                index.join(among, self._key, "left_semi").select("_file").distinct()
            )
            files = [file for (file,) in matched_files.take(MAX_LISTED_FILES + 1)]
            if len(files) <= MAX_LISTED_FILES:
                return self._scan(schema, files), parts
        return self._rows(schema, parts), parts

    def parts(self) -> list[ArchivePart]:
        """Return the active parts, oldest first. Superseded parts are never read again."""
        return self._contents()[1]

    def _index_folders(self, parts: list[ArchivePart], among: DataFrame) -> list[str]:
        """Return the folders of all unsharded indexes and of the shards that may hold a key in ``among``."""
        shard_path_exprs = [
            f"concat({literal(f'{part.folder}/index/_shard=')}, {self._shard(part.n_shards)})"
            for part in parts
            if part.n_shards > 1
        ]
        if shard_path_exprs:
            candidate_shards = among.selectExpr(
                f"explode(array({', '.join(shard_path_exprs)}))"
            ).distinct()
            folders = [
                folder for (folder,) in candidate_shards.take(MAX_LISTED_FILES + 1)
            ]
            if len(folders) <= MAX_LISTED_FILES:
                unsharded = [
                    f"{part.folder}/index" for part in parts if part.n_shards == 1
                ]
                return [
                    *unsharded,
                    *(folder for folder in folders if (self._root / folder).exists()),
                ]
        return [f"{part.folder}/index" for part in parts]

    def _shard(self, n_shards: int) -> str:
        """Return SQL for the shard ID. Keys are cast to string so that integer width does not affect the hash."""
        key_strings = ", ".join(f"string({identifier(name)})" for name in self._key)
        return f"pmod(xxhash64({key_strings}), {n_shards})"

    def _contents(self) -> tuple[StructType, list[ArchivePart]]:
        manifest = json.loads(
            (self._output.current().folder / _MANIFEST_FILE).read_bytes()
        )
        return StructType.fromJson(manifest["schema"]), [
            ArchivePart(*part) for part in manifest["parts"]
        ]

    def _settle(
        self,
        version: OutputVersion,
        schema: StructType,
        parts: list[ArchivePart],
        start: int | None,
    ) -> None:
        """Compact ``parts[start:]`` unless ``start`` is None, then write the manifest of active parts."""
        if start is not None:
            compacted_rows = self._thin(self._rows(schema, parts[start:]), start > 0)
            parts = [*parts[:start], self._write(version, "merged", compacted_rows)]
        manifest = {
            "schema": schema.jsonValue(),
            "parts": [part for part in parts if part.n_rows],
        }
        (version.folder / _MANIFEST_FILE).write_bytes(json.dumps(manifest).encode())

    def _write(self, version: OutputVersion, name: str, rows: DataFrame) -> ArchivePart:
        folder = f"{version.name}/{name}"
        if self._key:
            rows = self._by_key(rows).sortWithinPartitions(*self._key)
        rows.write.option("maxRecordsPerFile", FILE_ROWS).parquet(
            version.path(f"{name}/rows")
        )
        stored_rows = self._scan(rows.schema, [f"{folder}/rows"])
        return (
            self._index(folder, stored_rows)
            if self._key
            else ArchivePart(folder, stored_rows.count())
        )

    def _by_key(self, rows: DataFrame) -> DataFrame:
        """Partition rows by key. Rebalancing splits a skewed key across several tasks."""

        def rebalance(df: DataFrame) -> DataFrame:
            return df.hint("rebalance", *self._key)

        if not self._sparse:
            return rebalance(rows)
        key_groups = Groups(rows, self._key, sparse=True)
        return key_groups.route(rows, key_groups.together, rebalance)

    def _index(self, folder: str, stored_rows: DataFrame) -> ArchivePart:
        """Write the key-to-file index for ``stored_rows`` and return the part's metadata."""
        key_hash = f"xxhash64({', '.join(map(identifier, self._key))})"
        n_rows, n_keys = stored_rows.selectExpr(
            "count(*)", f"approx_count_distinct({key_hash})"
        ).first()
        n_shards = max(1, math.ceil(n_keys / SHARD_KEYS))
        file_column = aliased_columns(
            _file=f"concat({literal(f'{folder}/rows/')}, _metadata.file_name)"
        )
        entries = stored_rows.select(*self._key, *file_column).distinct()
        writer = entries.write
        if n_shards > 1:
            sharded = assign(entries, _shard=self._shard(n_shards)).hint(
                "rebalance", "_shard"
            )
            writer = sharded.write.partitionBy("_shard")
        writer.parquet((self._root / f"{folder}/index").uri)
        return ArchivePart(folder, n_rows, n_shards)

    def _rows(self, schema: StructType, parts: Iterable[ArchivePart]) -> DataFrame:
        return self._scan(schema, (f"{part.folder}/rows" for part in parts))

    def _scan(self, schema: StructType, names: Iterable[str]) -> DataFrame:
        paths = (escape_glob((self._root / name).uri) for name in names)
        return self._root.spark.read.schema(schema).parquet(
            *paths, recursiveFileLookup=True
        )
