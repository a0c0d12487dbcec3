"""Dictionary-encoded document blocks, and the messages they send to the shards of a language model.

Words and n-grams are deduplicated within each block before they are sent. This prevents frequent words, repeated
passages and duplicate documents from creating hot shards.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from xxhash import xxh3_64_intdigest

from tillscope.llm.documents import eager_shuffle_cleanup, sanitised_text
from tillscope.llm.elias_fano import distinct_pairs
from tillscope.llm.packed_arrays import pack, unpack
from tillscope.llm.workers import run_starts, ship_library
from tillscope.session import temporary_settings

MESSAGE_SCHEMA = "block long, shard long, payload binary"
_BLOCK_SCHEMA = "doc_ids array<long>, n_tokens long, codes binary, hashes binary"
_END_TOKEN = 0
_BLOCK_BYTES = 8 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@contextmanager
def block_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark for block processing. Arrow batches are block-sized regardless of row length."""
    settings = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(_BLOCK_BYTES),
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(_BLOCK_BYTES // 100),
        "spark.sql.parquet.columnarReaderBatchSize": "64",
        # Skip the pre-write sort when a task writes to only a few buckets, such as after a join.
        "spark.sql.maxConcurrentOutputFileWriters": "4",
    }
    with eager_shuffle_cleanup(spark), temporary_settings(spark, settings):
        yield


def tokenise(docs: DataFrame) -> DataFrame:
    """Tokenise documents into blocks, one row per Arrow batch.

    ``block`` ids are non-deterministic, so materialize the result before using it.

    ``hashes`` holds the sorted 63-bit hashes of the block's distinct ASCII-lowercased words, and ``codes`` holds
    each token's index into them. Each text is terminated by an end token, whose hash and code are 0.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("bigint"), sanitised_text().alias("text"))
    return texts.mapInArrow(_tokenise_batches, _BLOCK_SCHEMA).withColumn(
        "block", monotonically_increasing_id()
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting one at a time because they can be large."""
    return (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def unpack_all(payloads: Sequence[bytes]) -> np.ndarray:
    """Unpack several matrices and concatenate them horizontally."""
    return np.hstack([unpack(payload) for payload in payloads])


def build_shard_messages(
    block_id: int, shards: np.ndarray, matrix: np.ndarray
) -> pa.RecordBatch:
    """Partition the matrix columns by target shard and return one `MESSAGE_SCHEMA` row per shard."""
    order = shards.argsort(kind="stable")
    starts = np.flatnonzero(run_starts(shards[order]))
    payloads = [
        pack(matrix.take(columns, axis=1)) for columns in np.split(order, starts[1:])
    ]
    shard_ids = shards[order[starts]].astype(np.int64)
    return pa.record_batch(
        {
            "block": np.full(len(starts), block_id),
            "shard": shard_ids,
            "payload": payloads,
        }
    )


def restore_request_order(replies: Sequence[bytes], shards: np.ndarray) -> np.ndarray:
    """Reorder the byte codes in shard-sorted replies to match the matrix passed to `build_shard_messages`."""
    inverse_order = np.empty(len(shards), np.intp)
    inverse_order[shards.argsort(kind="stable")] = np.arange(len(shards))
    return unpack_all(replies).astype(np.uint8).take(inverse_order, axis=1)


def word_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Range-partition word hashes, so that replies in shard order align with a block's words."""
    return (hashes >> 32) * shards >> 31


class Block:
    """A block joined with ``words``: the vocabulary replies giving each word's id (0 if unknown) and count."""

    def __init__(self, row: dict):
        (codes,), (ids, counts) = unpack(row["codes"]), unpack_all(row["words"])
        self.ids, unique_idx, ranks = np.unique(
            ids, return_index=True, return_inverse=True
        )
        self.counts = counts[unique_idx]
        self.tokens = ranks.astype(np.int32)[codes]
        self._end = int(ranks[_END_TOKEN])
        self._opens_text = np.roll(codes == _END_TOKEN, 1)
        self.text_starts = np.flatnonzero(self._opens_text)

    def grams(self, length: int) -> np.ndarray:
        """Return the n-gram ending at each token as a column of indices into ``ids``.

        Each text is left-padded with end tokens.
        """
        rows = [self.tokens]
        while len(rows) < length:
            rows.insert(0, np.where(self._opens_text, self._end, np.roll(rows[0], 1)))
        return np.stack(rows)

    def lanes(self, ngrams: np.ndarray, shards: int, shard_tokens: int) -> np.ndarray:
        """Return the number of shards that each n-gram's context is salted across.

        The count of a context's rarest word is used as an upper bound on its frequency.
        """
        salts_per_word = np.clip(-(-self.counts // shard_tokens), 1, shards)
        return salts_per_word[ngrams[:-1]].min(axis=0)

    def route(
        self, length: int, shards: int, shard_tokens: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct n-grams as word ids, their target shards, and each token's n-gram index."""
        ngrams, inverse = distinct_ngrams(self.grams(length))
        n_salts = self.lanes(ngrams, shards, shard_tokens)
        ngrams = self.ids[ngrams]
        shard_keys = spread(ngrams[:-1])
        salted = np.flatnonzero(n_salts > 1)
        shard_keys[salted] += spread(ngrams[-1:, salted]) % n_salts[salted]
        return ngrams, (shard_keys % shards).astype(np.min_scalar_type(shards)), inverse


def distinct_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct columns and each input column's index into them."""
    prefixes = np.arange(ngrams.max(initial=0) + 1, dtype=ngrams.dtype)[None]
    inverse = ngrams[0]
    for row in ngrams[1:]:
        parents, words, inverse = distinct_pairs(inverse, row)
        prefixes = np.vstack(
            [prefixes.take(parents, axis=1), words], dtype=ngrams.dtype
        )
    return prefixes, inverse


def spread(ngrams: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each column."""
    hashes = np.zeros(ngrams.shape[1], np.uint64)
    for row in ngrams:
        hashes = (hashes + row.astype(np.uint64)) * _HASH_MULTIPLIER
    return (hashes >> 32).astype(np.int64)


def _tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes, hashes = _encode_words(batch["text"])
        # Release Arrow's pooled memory, which would otherwise be unavailable to later NumPy steps on this worker.
        pa.default_memory_pool().release_unused()
        doc_ids = pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"])
        columns = [doc_ids, [len(codes)], [pack(codes[None])], [pack(hashes[None])]]
        yield pa.record_batch(columns, ["doc_ids", "n_tokens", "codes", "hashes"])


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    # Splitting yields an empty word after a trailing space or for an empty text. It serves as the end token.
    terminated = pc.if_else(
        pc.equal(trimmed, ""), trimmed, pc.binary_join_element_wise(trimmed, "", " ")
    )
    tokens = pc.ascii_split_whitespace(terminated).flatten().dictionary_encode()
    words = tokens.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.array(
        [xxh3_64_intdigest(word) >> 1 if word else _END_TOKEN for word in words],
        np.int64,
    )
    hashes, ranks = np.unique(hashes, return_inverse=True)
    return ranks[tokens.indices.to_numpy()], hashes
