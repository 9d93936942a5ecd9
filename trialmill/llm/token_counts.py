"""Token counts cached by content digest, so that each text is encoded only once per tokenizer.

The cache is a Parquet table of text ``digest``, ``tokenizer`` version and ``n_tokens``. Each run
joins its digests against the cache, encodes one text per missing digest, and appends the new counts.
Only texts that miss the cache are shuffled, and a run with no misses scans the texts once. The cache
is scanned once through a Bloom filter, so a small run shuffles only a fraction of a large cache.

Counts are deterministic for a given key. An interrupted or concurrent run can therefore only append
identical rows, which are deduplicated on lookup.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from importlib.metadata import version
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession

from trialmill.folders import Location, escape_glob
from trialmill.functions.sql import assign, aliased_columns
from trialmill.llm.batches import bounded
from trialmill.llm.skew import salted_join, bloom_filter
from trialmill.scale.groups import spread
from trialmill.scale.staging import stage

_CACHE_SCHEMA = "digest binary, n_tokens bigint"
# Tokenizers use 100+ bytes of memory per token, so keep batches small.
_BATCH_BYTES = 1 << 19


@dataclass(frozen=True)
class Tokenizer:
    """A serialized tokenizer ``model`` and the ``library`` that loads it."""

    library: str
    model: bytes = field(repr=False)

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> Tokenizer:
        """Read a ``.model`` or ``.json`` file. The folder defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        library_by_suffix = {".model": "sentencepiece", ".json": "tokenizers"}
        if path.suffix not in library_by_suffix:
            raise ValueError(
                f"expected a file that ends in one of {list(library_by_suffix)}: {name}"
            )
        return cls(library_by_suffix[path.suffix], path.read_bytes())

    @property
    def version(self) -> str:
        """A hash of the model and library version, which together determine a text's token count."""
        release = f"{self.library} {version(self.library)}\n"
        return hashlib.sha256(release.encode() + self.model).hexdigest()

    def counter(self) -> Callable[[list[str]], list[int]]:
        """Return a function that counts tokens per text, without special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.model)
            return lambda texts: [len(processor.encode(text)) for text in texts]
        tokenizer = tokenizers.Tokenizer.from_buffer(self.model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
        ]


class TokenCountCache:
    """Cached token counts for one ``tokenizer``, stored in a ``folder`` that other tokenizers may share.

    ``normalise`` is a SQL expression over ``text`` that produces the content to hash and encode. The
    default leaves counts unchanged. An expression that changes them, such as ``lower(text)``, can
    still use the same cache.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tokenizer: Tokenizer,
        normalise: str = "text",
    ):
        self._folder = Location(spark, str(folder)) / f"tokenizer={tokenizer.version}"
        self._tokenizer = tokenizer
        self._content = f"make_valid_utf8(coalesce({normalise}, ''))"

    def count(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, caching counts for new texts.

        Null text is treated as empty, and invalid UTF-8 bytes are encoded as U+FFFD. Texts are never
        truncated. Duplicate rows and null ids are preserved, other columns are ignored, and empty
        input returns no rows.
        """
        texts = docs.select(
            "doc_id",
            *aliased_columns(
                n_bytes="bigint(octet_length(coalesce(text, '')))",
                content=self._content,
            ),
        )
        texts = assign(texts, digest="unhex(sha2(content, 256))")
        keys = stage(texts.drop("content"))
        counts = self._counts_of(texts, keys)
        indexed_keys = assign(keys, place="_metadata.row_index")
        joined = salted_join(indexed_keys, counts, ["digest"], "doc_id, place")
        return joined.select("doc_id", "n_bytes", "n_tokens")

    def entries(self) -> DataFrame:
        """Return the cached ``digest`` and ``n_tokens`` of every text encoded so far."""
        paths = [escape_glob(self._folder.uri)] if self._folder.exists() else []
        return self._folder.spark.read.schema(_CACHE_SCHEMA).parquet(*paths)

    def _counts_of(self, texts: DataFrame, keys: DataFrame) -> DataFrame:
        """Return one count per digest in ``keys``, computing and appending any cache misses."""
        cached = bloom_filter(self.entries(), keys, ["digest"])
        cached = cached.groupBy("digest").agg(
            *aliased_columns(n_tokens="min(n_tokens)")
        )
        lookup = stage(keys.select("digest").distinct().join(cached, "digest", "left"))
        misses = lookup.where("n_tokens IS NULL").select("digest")
        if misses.isEmpty():
            return lookup
        new_counts = stage(self._encode(texts, misses))
        # Rebalance so that each encoding task does not write its own small file.
        new_counts.hint("rebalance").write.mode("append").parquet(self._folder.uri)
        return lookup.where("n_tokens IS NOT NULL").unionByName(new_counts)

    def _encode(self, texts: DataFrame, misses: DataFrame) -> DataFrame:
        broadcast_model = texts.sparkSession.sparkContext.broadcast(
            self._tokenizer.model
        )
        library = self._tokenizer.library

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            count_tokens = None
            for batch in bounded(batches, _BATCH_BYTES):
                count_tokens = (
                    count_tokens or Tokenizer(library, broadcast_model.value).counter()
                )
                n_tokens = pa.array(
                    count_tokens(batch["content"].to_pylist()), pa.int64()
                )
                yield pa.record_batch({"digest": batch["digest"], "n_tokens": n_tokens})

        candidates = bloom_filter(texts.select("digest", "content"), misses, ["digest"])
        # Duplicates are combined map-side before the shuffle, so a very common text causes no skew.
        deduplicated = candidates.dropDuplicates(["digest"])
        # Repartitioning one side stops Spark from coalescing the join's partitions by size.
        return deduplicated.join(
            spread(misses, "digest"), "digest", "left_semi"
        ).mapInArrow(encode, _CACHE_SCHEMA)
