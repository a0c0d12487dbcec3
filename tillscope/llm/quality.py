"""Document quality filters based on word counts, repetition and compression ratio bands.

Repetitive text has an unusually low compression ratio, and encoded or random text an unusually high one. Short texts
compress worse than long ones, so the accepted band depends on length. Fixed-size chunks are also checked, since
repetitive and random sections can average out to a normal overall ratio. The default bands suit prose in alphabetic
scripts; use `fit_bands` for other kinds of text.
"""

import math
from collections import Counter
from collections.abc import Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    col,
    greatest,
    inline,
    least,
    lit,
    log,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from tillscope.llm.documents import sanitised_text
from tillscope.llm.workers import BatchFunction, with_arrow_columns


class CompressionBand(NamedTuple):
    """Accepted range of compression ratios (compressed size / original size) for a text of ``length`` bytes."""

    length: int
    low: float
    high: float


# Prose compresses to about 0.55 at a kilobyte and 0.35 at a megabyte; base64 stays above 0.75 at any length.
PROSE_BANDS = (
    CompressionBand(64, 0.45, 1.05),
    CompressionBand(256, 0.33, 0.95),
    CompressionBand(1024, 0.25, 0.76),
    CompressionBand(4096, 0.20, 0.70),
    CompressionBand(65536, 0.15, 0.65),
    CompressionBand(1 << 20, 0.10, 0.65),
)

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_bytes",
    "compressed_bytes",
)
_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 8
_COMPRESSION_LEVEL = 3
_LENGTH_STEP = 4
_RATIO_DIGITS = 3


def judge_quality(
    docs: DataFrame,
    bands: Sequence[CompressionBand] = PROSE_BANDS,
    chunk_bytes: int = 1024,
    min_words: int = 20,
    max_bad_percent: int = 30,
) -> DataFrame:
    """Add quality metrics, the ``base_failed`` and ``kept`` flags, and a rejection ``reason`` to each document.

    * ``n_words``; ``word_chars``, their length in code points; ``n_symbols``, the count of ``#*$%&|<>`` characters;
    * ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``, the number of words covered by an 8-gram that occurs more than once in the text;
    * ``n_bytes``, ``compressed_bytes``, and ``chunk_ratios``, the compression ratio of each chunk. The last chunk
      may overlap the previous one, and a text shorter than ``chunk_bytes`` has no chunks.

    A text fails the base rules if it has fewer than ``min_words`` words (including null and empty texts) or more
    than ``max_bad_percent`` repeated words. Otherwise it is kept unless its overall ratio, or that of more than
    ``max_bad_percent`` of its chunks, is outside the band. Bounds are inclusive. Each row is evaluated independently
    and without truncation.
    """
    metrics_df = _add_quality_metrics(docs, chunk_bytes)
    too_short = col("n_words") < min_words
    too_many_repeats = 100 * col("n_repeat_words") > max_bad_percent * col("n_words")
    ratio = try_divide("compressed_bytes", "n_bytes")
    low, high = _interpolate_band(bands, col("n_bytes"))
    bad_chunks = F.filter(
        "chunk_ratios",
        lambda chunk_ratio: ~chunk_ratio.between(
            *_interpolate_band(bands, lit(chunk_bytes))
        ),
    )
    reason = (
        when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(ratio < low, "repetitive")
        .when(ratio > high, "incompressible")
        .when(
            100 * size(bad_chunks) > max_bad_percent * size("chunk_ratios"),
            "bad_chunks",
        )
    )
    return metrics_df.withColumns(
        {
            "base_failed": too_short | too_many_repeats,
            "kept": reason.isNull(),
            "reason": reason,
        }
    )


def fit_bands(
    reference_docs: DataFrame,
    chunk_bytes: int = 1024,
    tail_percent: int = 1,
    margin: float = 0.1,
    min_texts: int = 20,
) -> tuple[CompressionBand, ...]:
    """Fit compression bands to trusted ``reference_docs``, such as source code or prose in another script.

    Full texts and their chunks are bucketed by length, at ``chunk_bytes`` times powers of four. Each bucket's band
    trims ``tail_percent`` of the ratios from each tail and is then widened by the fraction ``margin``. Duplicate rows
    are all counted; null and empty texts are ignored. Buckets with fewer than ``min_texts`` samples are skipped. If
    none remain (for example, on empty input), return `PROSE_BANDS`.
    """

    def to_histogram_bin(length: Column, ratio: Column) -> Column:
        exponent = F.round(log(float(_LENGTH_STEP), length / chunk_bytes))
        bucket_length = ceil(chunk_bytes * F.pow(_LENGTH_STEP, exponent))
        return struct(
            bucket_length.alias("length"), F.round(ratio, _RATIO_DIGITS).alias("ratio")
        )

    text_bin = to_histogram_bin(
        col("n_bytes"), try_divide("compressed_bytes", "n_bytes")
    )
    chunk_bins = transform(
        "chunk_ratios", lambda ratio: to_histogram_bin(lit(chunk_bytes), ratio)
    )
    binned_df = _add_quality_metrics(reference_docs.select("text"), chunk_bytes).select(
        inline(array_append(chunk_bins, text_bin))
    )
    # Safe to collect: rounding limits the histogram to about 1,000 ratios for each of roughly 15 length buckets.
    histogram = sorted(binned_df.dropna().groupBy("length", "ratio").count().collect())
    bands = []
    for length, bucket_rows in groupby(histogram, key=lambda row: row.length):
        _, ratios, counts = zip(*bucket_rows)
        if sum(counts) >= min_texts:
            low, high = np.percentile(
                ratios,
                [tail_percent, 100 - tail_percent],
                weights=counts,
                method="inverted_cdf",
            )
            bands.append(
                CompressionBand(
                    length, float(low) * (1 - margin), float(high) * (1 + margin)
                )
            )
    return tuple(bands) or PROSE_BANDS


def _add_quality_metrics(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    schema = ", ".join(
        [*(f"{name} long" for name in _COUNT_COLUMNS), "chunk_ratios array<double>"]
    )
    return with_arrow_columns(
        docs,
        sanitised_text().cast("binary"),
        lambda: _make_metrics_function(chunk_bytes),
        schema,
    )


def _interpolate_band(
    bands: Sequence[CompressionBand], length: Column
) -> tuple[Column, Column]:
    """Interpolate the band's bounds linearly in log(length), clamping to the shortest and longest bands."""
    bands = sorted(bands)
    low = lit(bands[0].low)
    high = lit(bands[0].high)
    for shorter, longer in pairwise(bands):
        clamped_length = least(
            greatest(length, lit(shorter.length)), lit(longer.length)
        )
        fraction = log(clamped_length / shorter.length) / math.log(
            longer.length / shorter.length
        )
        low = low + fraction * (longer.low - shorter.low)
        high = high + fraction * (longer.high - shorter.high)
    return low, high


def _make_metrics_function(chunk_bytes: int) -> BatchFunction:
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, write_content_size=False
    ).compress
    frame_overhead = len(compress(b""))

    def compute_counts(text: bytes) -> tuple[int, ...]:
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        return (
            len(words),
            len(b"".join(words).decode()),
            len(text) - len(text.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)),
            _count_repeat_words(words),
            len(text),
            len(compress(text)) - frame_overhead,
        )

    def compute_chunk_ratios(text: bytes) -> list[float]:
        last_start = len(text) - chunk_bytes
        starts = (
            [*range(0, last_start, chunk_bytes), last_start] if last_start >= 0 else []
        )
        return [
            (len(compress(text[start : start + chunk_bytes])) - frame_overhead)
            / chunk_bytes
            for start in starts
        ]

    def compute_metrics(batch: pa.Array) -> dict[str, pa.Array]:
        texts = batch.to_pylist()
        columns = {
            name: pa.array(values, pa.int64())
            for name, values in zip(_COUNT_COLUMNS, zip(*map(compute_counts, texts)))
        }
        return columns | {
            "chunk_ratios": pa.array(
                [compute_chunk_ratios(text) for text in texts], pa.list_(pa.float64())
            )
        }

    return compute_metrics


def _count_repeat_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(_WINDOW_WORDS))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    return np.count_nonzero(
        np.convolve(
            [ngram_counts[ngram] > 1 for ngram in ngrams], np.ones(_WINDOW_WORDS)
        )
    )
