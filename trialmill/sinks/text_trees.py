"""Write text fragments to a directory tree and read them back.

A *fragment* is a row with a file ``path``, its ``content``, and the ``offset`` and ``n_bytes``
of that content in the file. The first ``header_bytes`` of a file are its header.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from trialmill.folders import Location, escape_glob
from trialmill.scale.groups import Groups, spread
from trialmill.scale.staging import stage
from trialmill.sources.chunks import (
    group_lines_into_chunks,
    extract_byte_ranges,
    add_byte_offsets,
)

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Arrow accesses these schemes through a native library that may not be installed.
_HADOOP_SCHEMES = ("hdfs:", "viewfs:")
_FRAGMENTS_PER_BATCH = 32


@dataclass(frozen=True)
class NamedFileTree:
    """Stores each file at its exact path. Spark tasks read and write the files through Arrow."""

    root: str

    def store(self, pieces: DataFrame) -> DataFrame:
        """Return the fragments without ``content``. The files are written when the result is evaluated.

        All fragments of a file must be in the same partition. They are streamed to a temporary
        file that is then moved into place, so that a lost, retried or duplicate task attempt
        leaves no partial file.
        """
        root = self.root

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, base_path = FileSystem.from_uri(root)
            temp_name = f".{uuid.uuid4().hex}.draft"
            manifest_batches = []

            def iter_fragments() -> Iterator[tuple[str, pa.StringScalar]]:
                for batch in batches:
                    # Copy the rows, since a view would keep the whole batch in memory.
                    manifest_batches.append(
                        batch.drop_columns(["content"]).take(list(range(len(batch))))
                    )
                    yield from zip(batch["path"].to_pylist(), batch["content"])

            for path, file_fragments in groupby(
                iter_fragments(), key=lambda fragment: fragment[0]
            ):
                folder = posixpath.dirname(f"{base_path}/{path}")
                fs.create_dir(folder)
                with fs.open_output_stream(
                    f"{folder}/{temp_name}", compression=None
                ) as stream:
                    for _, content in file_fragments:
                        stream.write(content.as_buffer())
                fs.move(f"{folder}/{temp_name}", f"{base_path}/{path}")
            yield from manifest_batches

        sorted_fragments = pieces.sortWithinPartitions("path", "offset")
        return sorted_fragments.mapInArrow(
            write_partition, pieces.drop("content").schema
        )

    def load(self, listed: DataFrame) -> DataFrame:
        """Add each fragment's ``content``, prefixed with its file's header, to the manifest ``listed``."""
        root = self.root

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, base_path = FileSystem.from_uri(root)

            def read_fragment(fragment: dict) -> bytes:
                with fs.open_input_file(f"{base_path}/{fragment['path']}") as file:
                    header = (
                        file.read_at(fragment["header_bytes"], 0)
                        if fragment["offset"]
                        else b""
                    )
                    return header + file.read_at(
                        fragment["n_bytes"], fragment["offset"]
                    )

            for batch in batches:
                for sub_batch in pa.Table.from_batches([batch]).to_batches(
                    _FRAGMENTS_PER_BATCH
                ):
                    contents = list(map(read_fragment, sub_batch.to_pylist()))
                    yield sub_batch.append_column(
                        "content", pa.array(contents, sub_batch["path"].type)
                    )

        schema = StructType([*listed.schema, StructField("content", StringType())])
        return spread(listed, "path", "offset").mapInArrow(read_partition, schema)


@dataclass(frozen=True)
class PartFileTree:
    """Stores each file as the single part file of a ``path=<path>`` partition, using Spark's text writer."""

    root: str

    def store(self, pieces: DataFrame) -> DataFrame:
        pieces = stage(pieces)
        sorted_fragments = pieces.repartition("path").sortWithinPartitions(
            "path", "offset"
        )
        # Strip the trailing newline because the text writer appends its own.
        contents = sorted_fragments.selectExpr(
            "path", "left(content, length(content) - 1)"
        )
        contents.write.partitionBy("path").text(self.root)
        return pieces.drop("content")

    def load(self, listed: DataFrame) -> DataFrame:
        """See ``NamedFileTree.load``. Each file is read once, with parallelism that scales with its size."""
        reader = listed.sparkSession.read.schema("value string, path string")
        lines = reader.text(escape_glob(self.root), lineSep="\n")
        chunks = add_byte_offsets(stage(group_lines_into_chunks(lines, path="path")))
        range_keys = ["path", "offset", "n_bytes"]
        headers = (
            listed.where("offset > 0")
            .selectExpr("path", "0L", "header_bytes")
            .toDF(*range_keys)
        )
        headers = extract_byte_ranges(chunks, headers.distinct()).selectExpr(
            "path", "text AS header"
        )
        with_headers = Groups(listed, ["path"], ["offset"]).join(
            listed, headers, "left"
        )
        fragments = with_headers.join(
            extract_byte_ranges(chunks, listed.select(*range_keys)), range_keys, "left"
        )
        return fragments.selectExpr(
            *listed.columns, "IF(offset = 0, text, header || text) AS content"
        )


def _to_arrow_uri(folder: Location) -> str:
    scheme, _, rest = folder.qualified().partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"


def _is_arrow_accessible(folder: Location) -> bool:
    """Return whether Arrow can access the folder. An unresponsive store raises an error."""
    uri = _to_arrow_uri(folder)
    try:
        fs, path = FileSystem.from_uri(uri)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        return False
    except OSError:
        if uri.startswith(_HADOOP_SCHEMES):
            return False
        raise
    return fs.get_file_info(path).type == FileType.Directory


def create_file_tree(parent: Location, name: str) -> NamedFileTree | PartFileTree:
    """Create the tree ``name`` in an existing folder. A marker file records a fallback to part files."""
    if not _is_arrow_accessible(parent):
        (parent / f"_{name}_IN_PARTS").touch()
    return open_file_tree(parent, name)


def open_file_tree(parent: Location, name: str) -> NamedFileTree | PartFileTree:
    if (parent / f"_{name}_IN_PARTS").exists():
        return PartFileTree((parent / name).uri)
    return NamedFileTree(_to_arrow_uri(parent / name))
