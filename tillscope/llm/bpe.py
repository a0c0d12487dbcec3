"""BPE encoding and decoding of documents, without a shuffle.

Ids are stored in ``token_ids`` as little-endian unsigned 32-bit integers, the format that training jobs
memory-map. `unpack_token_ids` converts them to an array.
"""

from array import array
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    lit,
    regexp_extract_all,
    sha2,
    substring,
    transform,
)

from tillscope.llm.bpe_transducer import Decoder, Encoder, Vocabulary
from tillscope.llm.documents import WHITESPACE, sanitised_text
from tillscope.llm.workers import (
    BatchFunction,
    buffers,
    from_buffers,
    with_arrow_columns,
)

_CHUNK_SIZE = 1 << 14
_MAX_CACHE_BYTES = 8 << 20
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_MULTIBYTE_SPACE_BYTES = b"\xc2\x9a\x80\x81"


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, matching the tokenizers library's output without added special tokens.

    ``tokenizer_path`` is a byte-level BPE tokenizer's JSON file on the driver. Rows are encoded independently, so
    duplicate rows and null ids need no special handling. Null and empty texts yield no tokens; long ones are streamed.
    """
    vocabulary = _broadcast_vocabulary(docs, tokenizer_path)
    return with_arrow_columns(
        docs,
        sanitised_text(),
        lambda: _make_batch_encoder(vocabulary.value),
        "token_ids binary, n_tokens long",
    )


def decode_documents(
    docs: DataFrame, tokenizer_path: str, readable: bool = False
) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``, keeping special tokens; see `Decoder`. Null decodes to an empty string."""
    vocabulary = _broadcast_vocabulary(docs, tokenizer_path)
    ids = coalesce("token_ids", lit(b""))
    return with_arrow_columns(
        docs,
        ids,
        lambda: _make_batch_decoder(vocabulary.value, readable),
        "decoded string",
    )


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Equivalent to `encode_documents` followed by `decode_documents`, with one round trip to the Python workers."""
    vocabulary = _broadcast_vocabulary(docs, tokenizer_path)

    def make_batch_function() -> BatchFunction:
        encode = _make_batch_encoder(vocabulary.value)
        decode = _make_batch_decoder(vocabulary.value, readable=False)

        def encode_and_decode_batch(texts: pa.Array) -> dict[str, pa.Array]:
            encoded = encode(texts)
            return encoded | decode(encoded["token_ids"])

        return encode_and_decode_batch

    return with_arrow_columns(
        docs,
        sanitised_text(),
        make_batch_function,
        "token_ids binary, n_tokens long, decoded string",
    )


def round_trip_digests() -> list[Column]:
    """Return the ``ids_sha256`` and ``decoded_sha256`` columns, used to compare runs of `encode_and_decode`."""
    return [
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def unpack_token_ids(token_ids: Column | str) -> Column:
    """Convert packed token ids to an array of integers."""

    def parse_uint32_le(hex_digits: Column) -> Column:
        return conv(
            concat(*(substring(hex_digits, pos, 2) for pos in (7, 5, 3, 1))), 16, 10
        ).cast("bigint")

    return transform(
        regexp_extract_all(F.hex(token_ids), lit(".{8}"), 0), parse_uint32_le
    )


def _broadcast_vocabulary(docs: DataFrame, tokenizer_path: str) -> Broadcast:
    return docs.sparkSession.sparkContext.broadcast(
        Vocabulary(Path(tokenizer_path).read_text("utf-8"))
    )


def _feed_chunks(feed: Callable, sequence: Sequence) -> Iterator:
    for start in range(0, len(sequence), _CHUNK_SIZE):
        yield feed(
            sequence[start : start + _CHUNK_SIZE], start + _CHUNK_SIZE >= len(sequence)
        )


def _find_segment_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find offsets where no encoder state carries over: between texts, and where whitespace follows non-whitespace."""
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(np.isin(data, list(WHITESPACE.encode()), kind="table"))
    prev_byte = data[np.maximum(spaces - 1, 0)]
    second_prev_byte = data[np.maximum(spaces - 2, 0)]
    after_space = (prev_byte <= ord(" ")) | (prev_byte > 0x7F) & np.isin(
        second_prev_byte, list(_MULTIBYTE_SPACE_BYTES)
    )
    is_boundary[spaces[~after_space]] = is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _make_batch_encoder(vocabulary: Vocabulary) -> BatchFunction:
    """Build a batch encoder that caches token ids per segment, since they do not depend on the surrounding text."""
    encoder = Encoder(vocabulary)
    cached_segments = cached_ids = empty = pa.array([], pa.binary())

    def encode_segment(segment: bytes) -> bytes:
        return b"".join(
            [array("I", ids) for ids in _feed_chunks(encoder.feed, segment.decode())]
        )

    def encode(texts: pa.Array) -> dict[str, pa.Array]:
        nonlocal cached_segments, cached_ids
        if cached_segments.nbytes > _MAX_CACHE_BYTES:
            cached_segments = cached_ids = empty
        data, offsets = buffers(texts)
        boundaries, n_cached = _find_segment_boundaries(data, offsets), len(
            cached_segments
        )
        segments = pa.concat_arrays(
            [cached_segments, from_buffers(data, boundaries)]
        ).dictionary_encode()
        cached_segments = segments.dictionary
        new_ids = [
            encode_segment(segment)
            for segment in cached_segments[n_cached:].to_numpy(zero_copy_only=False)
        ]
        cached_ids = pa.concat_arrays([cached_ids, pa.array(new_ids, pa.binary())])
        ids, segment_offsets = buffers(cached_ids.take(segments.indices[n_cached:]))
        text_offsets = segment_offsets[np.searchsorted(boundaries, offsets)]
        return {
            "token_ids": from_buffers(ids, text_offsets),
            "n_tokens": pa.array(np.diff(text_offsets) // 4),
        }

    return encode


def _make_batch_decoder(vocabulary: Vocabulary, readable: bool) -> BatchFunction:
    decoder = Decoder(vocabulary, readable)

    def decode(packed_ids: pa.Array) -> dict[str, pa.Array]:
        texts = [
            "".join(_feed_chunks(decoder.feed, np.frombuffer(ids, "<u4")))
            for ids in packed_ids.to_pylist()
        ]
        return {"decoded": pa.array(texts, pa.string())}

    return decode
