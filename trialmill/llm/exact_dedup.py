"""Exact deduplication with stateful streaming.

For every digest seen, the stream stores the id of the first document and a locator for its text:
a file path and row index. The state is held in RocksDB and never expires. When a digest recurs,
the stream records a candidate duplicate. Before results are returned, both texts of each new
candidate pair are fetched by locator and compared byte by byte, so a hash collision cannot merge
different texts. This costs one extra read of the files, regardless of the number of micro-batches.

Texts are compared after collapsing each run of ASCII whitespace to a single space. Null text is
treated as empty, and empty input returns no rows.
"""

from __future__ import annotations

from itertools import takewhile
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from trialmill.folders import escape_glob
from trialmill.functions.sql import assign, identifier, literals, aliased_columns
from trialmill.llm.skew import salted_join, bloom_filter
from trialmill.llm.text import collapse_whitespace
from trialmill.scale.staging import create_scratch_folder, stage, workspace
from trialmill.sinks.keyed import KeyedTable
from trialmill.sinks.outputs import Output
from trialmill.sources.study import DEFAULT_BATCH_BYTES
from trialmill.streaming.base import StreamJob

SHA_256 = "unhex(sha2(content, 256))"

# Files are selected by a 16-bit hash bucket, which bounds the IN list for any number of files.
_FILE_BUCKET = "(xxhash64(file) & 65535)"
_LOCATOR_COLUMNS = ["file", "row"]
_LOCATOR_EXPRS = {"file": "_metadata.file_path", "row": "_metadata.row_index"}
_ENTRY_SCHEMA = "doc_id bigint, file string, row bigint, digest binary, first_id bigint, variant string"
# Marks the stored batch up to which all candidate duplicates have been verified.
_COMPARED_MARKER = "_COMPARED"


class DuplicateIndex(StreamJob):
    """A deduplication index, stored in ``folder``, over ``source``: a Parquet file or append-only folder.

    Files must not change once indexed. ``digest`` is a SQL expression over the normalised
    ``content``; a weak hash is slower but does not affect which rows are kept.
    """

    def __init__(
        self, spark: SparkSession, source: str, folder: str, digest: str = SHA_256
    ):
        super().__init__(spark, folder)
        parent, slash, name = escape_glob(str(source).rstrip("/")).rpartition("/")
        # Use a glob pattern so that the source can be either a single file or a folder.
        self._source = f"{parent}{slash}{{{name}}}"
        self._digest = digest
        self._batches = Output(spark, f"{self.folder}/batches")
        self._entries = KeyedTable(spark, f"{self.folder}/entries", _LOCATOR_COLUMNS)

    def refresh(self, batch_bytes: int = DEFAULT_BATCH_BYTES) -> DataFrame:
        """Index any new files and return the ``result``."""
        reader = self.spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        return self.catch_up(self._read(reader))

    def _read(self, reader) -> DataFrame:
        docs = reader.schema("doc_id bigint, text string").parquet(self._source)
        return docs.select(
            "doc_id",
            *aliased_columns(**_LOCATOR_EXPRS, content=collapse_whitespace("text")),
        )

    def updates(self, stream: DataFrame) -> DataFrame:
        """Return the union of the incoming documents and the state rows for their digests."""
        # Both branches reuse this shuffle, so texts are read and hashed once. Spark only reuses the
        # exchange if no column passes through under its name in the source files.
        hashed = stream.select(
            *aliased_columns(id="doc_id"),
            *_LOCATOR_COLUMNS,
            *aliased_columns(digest=self._digest),
        )
        new_docs = hashed.repartition(*_LOCATOR_COLUMNS).withColumnRenamed(
            "id", "doc_id"
        )
        # The timestamp is fixed per batch, even on replay, so a digest's first occurrence is stable.
        timestamped = assign(new_docs, seen_at="current_timestamp()")
        state = timestamped.groupBy("digest").agg(
            *aliased_columns(first="min(struct(seen_at, doc_id, file, row))")
        )
        return new_docs.unionByName(state, allowMissingColumns=True)

    def store(self, batch: DataFrame) -> None:
        """Record each document with the first occurrence of its digest, without reading any text."""
        with workspace(), self._batches.publish() as version:
            batch = stage(batch)
            state = batch.where("first IS NOT NULL").selectExpr(
                "digest",
                "first.doc_id AS first_id",
                "first.file AS first_file",
                "first.row AS first_row",
            )
            new_docs = batch.where("first IS NULL").drop("first")
            version.write_table(
                "rows", salted_join(new_docs, state, ["digest"], "file, row")
            )

    def _enter_new_batches(self) -> None:
        """Index each document under its digest's first occurrence, or as a ``variant`` on a collision."""
        pending_versions = list(
            takewhile(
                lambda version: not version.has(_COMPARED_MARKER),
                self._batches.history(),
            )
        )
        if not pending_versions:
            return
        pending_docs = self.spark.read.parquet(
            *(escape_glob(version.path("rows")) for version in pending_versions)
        )
        is_candidate = "file != first_file OR row != first_row"
        with workspace():
            if len(pending_versions) > 1:
                # A batch that was replayed after a failure may have been stored twice.
                pending_docs = stage(pending_docs.distinct())
            entries = assign(
                pending_docs.where(f"NOT ({is_candidate})"), variant="string(NULL)"
            )
            entries = entries.unionByName(
                self._compare(pending_docs.where(is_candidate))
            )
            self._entries.replace(entries.drop("first_file", "first_row"))
        pending_versions[0].mark(_COMPARED_MARKER)

    def _compare(self, candidates: DataFrame) -> DataFrame:
        """Add ``variant``: null if the content matches the digest's first occurrence, else the content."""
        column_renames = {
            name: f"first_{name}" for name in (*_LOCATOR_COLUMNS, "content")
        }
        locators = candidates.select(*_LOCATOR_COLUMNS).union(
            candidates.select("first_file", "first_row")
        )
        contents = stage(self._fetch(locators))
        # Thousands of candidates may share a first occurrence. Its text is sent once per task that needs it.
        pairs = salted_join(
            candidates.join(contents, _LOCATOR_COLUMNS),
            contents.withColumnsRenamed(column_renames),
            ["first_file", "first_row"],
            "file, row",
            "left",
        )
        first_content = "coalesce(first_content, raise_error('an indexed file is gone: ' || first_file))"
        return pairs.select(
            *candidates.columns,
            *aliased_columns(variant=f"if(content = {first_content}, NULL, content)"),
        )

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Read the content at ``locators``, plus a few false positives. Only files in their buckets are opened."""
        buckets = [
            row[0] for row in locators.selectExpr(_FILE_BUCKET).distinct().collect()
        ]
        source_docs = self._read(locators.sparkSession.read).drop("doc_id")
        pruned_docs = source_docs.where(
            f"{_FILE_BUCKET} IN ({literals(buckets) or 'NULL'})"
        )
        return bloom_filter(pruned_docs, locators, _LOCATOR_COLUMNS)

    def result(self) -> DataFrame:
        """Return one row per indexed row, with its ``file``, ``row`` and ``digest``.

        In each duplicate group, the row with the smallest ``doc_id`` is marked ``kept``, regardless
        of arrival order. Every row has that id as ``keep_id`` and the group's row count as
        ``group_size``. Null ids sort last, and ties are broken by file and row.
        """
        self._enter_new_batches()
        empty_df = self.spark.createDataFrame([], _ENTRY_SCHEMA)
        entries = self._entries.read() if self._entries.exists() else empty_df
        entries = assign(entries, text_class="struct(digest, first_id, variant)")
        duplicate_groups = entries.groupBy("text_class").agg(
            *aliased_columns(
                keeper="min(struct(doc_id IS NULL, doc_id, file, row))",
                group_size="count(*)",
            )
        )
        return salted_join(
            entries, duplicate_groups, ["text_class"], "file, row"
        ).selectExpr(
            "doc_id",
            "keeper.doc_id AS keep_id",
            "group_size",
            "file = keeper.file AND row = keeper.row AS kept",
            "digest",
            *_LOCATOR_COLUMNS,
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by text using a new index, preserving all columns.

    A plain Parquet folder is indexed in place. Any other input has no locators, so it is written
    to a scratch folder first.
    """
    spark = docs.sparkSession
    # Pack the other columns into a struct to avoid name collisions with the index columns.
    other_columns = struct(*map(identifier, docs.drop("text").columns)).alias("others")
    packed = docs.select(col("doc_id").cast("bigint"), "text", other_columns)
    source = _get_parquet_source_folder(docs)
    if source is None:
        source = f"{create_scratch_folder(spark)}/documents"
        packed.write.parquet(source)
        packed = spark.read.schema(packed.schema).parquet(escape_glob(source))
    with workspace() as keep:
        dedup_results = DuplicateIndex(
            spark, source, create_scratch_folder(spark)
        ).refresh()
        duplicates = keep(dedup_results.where("NOT kept").select(*_LOCATOR_COLUMNS))
    deduplicated = packed.select(
        "text", "others", *aliased_columns(**_LOCATOR_EXPRS)
    ).join(duplicates, _LOCATOR_COLUMNS, "left_anti")
    return deduplicated.select("text", "others.*").select(
        *map(identifier, docs.columns)
    )


def _get_parquet_source_folder(docs: DataFrame) -> str | None:
    """Return the source folder if ``docs`` is a plain scan of an indexable Parquet folder, else None."""
    plan = docs._jdf.queryExecution().analyzed()
    files = sorted(docs.inputFiles())
    is_scan = plan.nodeName() == "LogicalRelation" and str(plan.relation()) == "parquet"
    dtypes = {name.lower(): dtype for name, dtype in docs.dtypes}
    if not (is_scan and files) or "_metadata" in dtypes or dtypes["doc_id"] != "bigint":
        return None
    folder = unquote(files[0]).rpartition("/")[0]
    folder_df = docs.sparkSession.read.schema(docs.schema).parquet(escape_glob(folder))
    return folder if sorted(folder_df.inputFiles()) == files else None
