"""Load delivered files as rows of ``path``, ``received_at`` and ``content``."""

from __future__ import annotations

import re
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trialmill.folders import Location, escape_glob
from trialmill.functions.sql import assign, aliased_columns
from trialmill.sources.blocks import build_record_blocks
from trialmill.sources.chunks import group_lines_into_chunks, split_texts_into_chunks
from trialmill.sources.delimited import Dialect, is_split_into_blocks, strip_bom
from trialmill.sources.schemas import DELIVERY_SCHEMA

MAX_FILE_BYTES = "spark.trialmill.maxFileBytes"
DEFAULT_MAX_FILE_BYTES = 16 << 20

_SCHEME_AND_HOST_PATTERN = re.compile(r"^[^/]*(//[^/]*)?")


def read_file_tree(
    spark: SparkSession,
    root: str,
    glob_pattern: str = "*",
    dialect: Dialect | None = None,
) -> DataFrame:
    """Read the UTF-8 files under ``root`` whose names match ``glob_pattern`` as deliveries.

    Paths are relative to ``root``, and ``received_at`` is the file's modification time. Zero-byte
    files have a null ``content`` and ``received_at``. If ``dialect`` is given, files larger than
    ``spark.trialmill.maxFileBytes`` are read in parallel and returned as blocks.
    """
    prefix_len = len(
        _SCHEME_AND_HOST_PATTERN.sub(
            "", Location(spark, root).qualified().rstrip("/") + "/"
        )
    )
    file_exprs = {
        "path": "_metadata.file_path",
        "received_at": "_metadata.file_modification_time",
    }

    def relativize_paths(df: DataFrame) -> DataFrame:
        encoded_path = f"replace(regexp_replace(path, '{_SCHEME_AND_HOST_PATTERN.pattern}', ''), '+', '%2B')"
        return assign(
            df, path=f"substring(url_decode({encoded_path}), {prefix_len + 1})"
        )

    def scan(file_format: str) -> DataFrame:
        reader = spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=glob_pattern, lineSep="\n"
        )
        return reader.load(escape_glob(root), file_format)

    files = scan("binaryFile")
    is_large = (
        f"_metadata.file_size > {_get_max_file_bytes(spark)}" if dialect else "false"
    )
    content = "make_valid_utf8(string(content))"
    unsplit_files = files.where(f"NOT {is_large}").select(
        *aliased_columns(**file_exprs, content=content)
    )
    # Spark skips empty files when scanning, so recover them from the scan's input file listing.
    paths = [
        unquote(_SCHEME_AND_HOST_PATTERN.sub("", uri))[prefix_len:]
        for uri in files.inputFiles()
    ]
    listed_files = spark.createDataFrame(
        pa.table({"path": pa.array(paths, pa.string())})
    )
    empty_files = listed_files.join(
        relativize_paths(files.select(*aliased_columns(**file_exprs))),
        "path",
        "left_anti",
    )
    deliveries = relativize_paths(unsplit_files).unionByName(
        empty_files, allowMissingColumns=True
    )
    if files.where(is_large).isEmpty():
        return deliveries
    blocks = build_record_blocks(
        relativize_paths(
            group_lines_into_chunks(scan("text").where(is_large), **file_exprs)
        ),
        dialect,
    )
    return assign(deliveries, first_row="0L").unionByName(blocks)


def _get_max_file_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_FILE_BYTES, str(DEFAULT_MAX_FILE_BYTES)))


def get_latest_files(deliveries: DataFrame, dialect: Dialect) -> DataFrame:
    """Return the latest version of each CSV or TSV file, as blocks if any is too large for one task."""
    if is_split_into_blocks(deliveries):
        return deliveries
    is_large = (
        f"(octet_length(content) > {_get_max_file_bytes(deliveries.sparkSession)})"
    )
    files = get_latest_versions(deliveries.select(*DELIVERY_SCHEMA))
    if deliveries.where(is_large).count() == 0:
        return files
    large_files = files.where(is_large).select(
        "path", "received_at", *aliased_columns(text=strip_bom("content"))
    )
    unsplit_files = assign(files.where(f"{is_large} IS NOT TRUE"), first_row="0L")
    return unsplit_files.unionByName(
        build_record_blocks(split_texts_into_chunks(large_files), dialect)
    )


def get_latest_versions(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each path.

    Partial aggregation reduces older versions and duplicates before the shuffle.
    """
    value_cols = (name for name in deliveries.columns if name != "path")
    agg_exprs = {name: f"max_by({name}, received_at)" for name in value_cols}
    return deliveries.groupBy("path").agg(*aliased_columns(**agg_exprs))


def get_unreadable_files(files: DataFrame) -> DataFrame:
    """Return quarantine records for files whose ``status`` is not ``ok``."""
    return files.where("status != 'ok'").selectExpr(
        "path", "received_at", "status AS reason"
    )
