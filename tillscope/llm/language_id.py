"""Language identification with one character language model per language.

The models are interpolated Kneser-Ney 4-gram models (Chen and Goodman, 1999), stored as sorted arrays of n-gram
hashes. Each text is assigned the language with the lowest per-character cross-entropy. Input is normalised to
lower-case letters and marks, with each run of other characters collapsed to a single space.

The rejection threshold is calibrated on held-out passages. The original passages estimate in-language
cross-entropy, and the reversed passages approximate foreign text in the same script. A text is rejected if it is
closer to the foreign estimate by more than the sampling error allowed for its length.
"""

import pickle
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    map_from_arrays,
    regexp_extract_all,
    struct,
)

from tillscope.llm.documents import (
    SAMPLE_HASH_BITS,
    SAMPLE_GROWTH_FACTOR,
    sample_hash,
    sanitised_text,
)
from tillscope.llm.workers import run_starts, ship_library, with_arrow_columns
from tillscope.plans.ranking import top_per_key

UNDETERMINED = "und"
ORDER = 4
DISCOUNT = 0.75
ALPHABET_SIZE = 1 << 16
PASSAGE_LENGTH = 1000

_SPACE = ord(" ")
# Pad the start of each text with a lone surrogate, which cannot occur in valid text.
_PADDING = 0xD800
_CHARACTERS_AT_ONCE = 1 << 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HOLD_ASIDE_EVERY = 5
_DEVIATIONS_ALLOWED = 3.0


def _normalise_code_point(code_point: int) -> int:
    character = chr(code_point)
    if unicodedata.category(character)[0] in "LM":
        return ord(character.lower()[0])
    return code_point if code_point == _PADDING else _SPACE


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= _HASH_MULTIPLIER
    return hashes


def _iter_ngrams(
    texts: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each chunk's distinct n-grams, along with the n-gram index and text index of each symbol."""
    padding = chr(_PADDING) * (ORDER - 1)
    stream = padding.join(f"{text} " for text in texts)
    context = np.full(ORDER - 1, _PADDING, np.uint32)
    padding_count = 0
    for start in range(0, len(stream), _CHARACTERS_AT_ONCE):
        codes = np.frombuffer(
            stream[start : start + _CHARACTERS_AT_ONCE].encode(
                "utf-32-le", "surrogatepass"
            ),
            "<u4",
        )
        code_map = np.bincount(codes).astype(np.uint32)
        distinct_codes = np.flatnonzero(code_map)
        code_map[distinct_codes] = [
            _normalise_code_point(code) for code in distinct_codes
        ]
        symbols = np.concatenate([context[-1:], code_map[codes]])
        after_separator = (symbols[:-1] == _SPACE) | (symbols[:-1] == _PADDING)
        symbols = np.concatenate(
            [context, symbols[1:][(symbols[1:] != _SPACE) | ~after_separator]]
        )
        context = symbols[1 - ORDER :].copy()
        is_padding = symbols[ORDER - 1 :] == _PADDING
        symbols[symbols == _PADDING] = _SPACE
        positions = np.flatnonzero(~is_padding)
        text_indices = (padding_count + positions - np.arange(len(positions))) // (
            ORDER - 1
        )
        padding_count += len(is_padding) - len(positions)
        if len(positions):
            ngrams = sliding_window_view(symbols, ORDER)
            encoded = pa.array(_hash_ngrams(ngrams)[positions]).dictionary_encode()
            inverse = encoded.indices.to_numpy().astype(np.intp)
            unique_idx = np.empty(len(encoded.dictionary), np.intp)
            unique_idx[inverse] = positions
            yield ngrams[unique_idx], inverse, text_indices


@dataclass(frozen=True)
class _HashArray:
    hashes: np.ndarray
    values: np.ndarray

    def get(self, ngrams: np.ndarray, default: float) -> np.ndarray:
        keys = _hash_ngrams(ngrams)
        indices = np.minimum(np.searchsorted(self.hashes, keys), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == keys, self.values[indices], default)


class CharacterModel:
    """Character n-gram model storing discounted probabilities and context backoff weights for each order."""

    def __init__(self, texts: Sequence[str]):
        chunks = list(_iter_ngrams(texts))
        ngrams = np.concatenate([ngrams for ngrams, _, _ in chunks])
        counts = np.concatenate([np.bincount(inverse) for _, inverse, _ in chunks])
        self._levels = []
        for _ in range(ORDER):
            hashes, unique_idx, inverse = np.unique(
                _hash_ngrams(ngrams), return_index=True, return_inverse=True
            )
            ngrams, counts = ngrams[unique_idx], np.bincount(inverse, counts)
            contexts, context_indices = np.unique(
                _hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_indices, counts)
            discounted = _HashArray(
                hashes, np.float32((counts - DISCOUNT) / totals[context_indices])
            )
            backoff = _HashArray(
                contexts, np.float32(DISCOUNT * np.bincount(context_indices) / totals)
            )
            self._levels.insert(0, (discounted, backoff))
            # Lower orders use continuation counts: the number of distinct preceding characters.
            ngrams, counts = ngrams[:, 1:], np.ones(len(ngrams))

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal in bits of each row's last code point, given its context."""
        probability = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        for length, (discounted, backoff) in enumerate(self._levels, 1):
            probability = (
                discounted.get(ngrams[:, -length:], 0)
                + backoff.get(ngrams[:, -length:-1], 1) * probability
            )
        return -np.log2(probability)


def cross_entropies(
    models: Sequence[CharacterModel], texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return bits per symbol for each model and text, and each text's symbol count (clamped to at least 1)."""
    bits = np.zeros((len(models), len(texts)))
    lengths = np.zeros(len(texts))
    for ngrams, inverse, text_indices in _iter_ngrams(texts):
        starts = np.flatnonzero(run_starts(text_indices))
        lengths[text_indices[starts]] += np.diff(starts, append=len(text_indices))
        for total, model in zip(bits, models):
            total[text_indices[starts]] += np.add.reduceat(
                model.bits(ngrams)[inverse], starts
            )
    lengths = np.maximum(lengths, 1)
    return bits / lengths, lengths


@dataclass(frozen=True)
class Language:
    """A character model and its calibration statistics.

    ``midpoint`` is halfway between the in-language and foreign cross-entropies. ``spread`` is the standard
    deviation of per-symbol surprisal, clamped to at least 1.
    """

    model: CharacterModel
    midpoint: float
    spread: float

    @classmethod
    def fit(cls, passages: Sequence[str]) -> "Language":
        """Train and calibrate a model. If there is only one passage, it is used for both steps."""
        held_out = passages[::_HOLD_ASIDE_EVERY]
        model = CharacterModel(
            [text for i, text in enumerate(passages) if i % _HOLD_ASIDE_EVERY]
            or passages
        )
        (in_language,), _ = cross_entropies([model], held_out)
        (foreign,), _ = cross_entropies([model], [text[::-1] for text in held_out])
        surprisals = np.concatenate(
            [
                model.bits(ngrams)[inverse]
                for ngrams, inverse, _ in _iter_ngrams(held_out)
            ]
        )
        return cls(
            model,
            float(np.median(in_language) + np.median(foreign)) / 2,
            max(float(surprisals.std()), 1.0),
        )


def train_languages(
    docs: DataFrame, max_passages: int = 1000, max_languages: int = 256
) -> dict[str, Language]:
    """Train a model for each non-null ``lang`` on the ``text`` of its documents.

    Texts are split into passages of `PASSAGE_LENGTH` characters. For each language, at most ``max_passages``
    distinct passages containing a letter are sampled by hash. Raises ValueError if there are more than
    ``max_languages`` languages. Together, the two limits bound the size of the models. Duplicate rows count once.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        "lang", sanitised_text().alias("text")
    )
    counts = (
        labelled.groupBy("lang")
        .agg(F.sum(ceil(F.length("text") / PASSAGE_LENGTH)))
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(f"The documents name more than {max_languages} languages.")
    languages, fractions = {}, {
        lang: 4 * max_passages / max(n_passages, 1) for lang, n_passages in counts
    }
    while fractions:
        fitted = _fit_samples(labelled, fractions, max_passages).collect()
        languages |= {row.lang: pickle.loads(row.language) for row in fitted}
        done = {row.lang for row in fitted if row.passages == max_passages}
        fractions = {
            lang: frac * SAMPLE_GROWTH_FACTOR
            for lang, frac in fractions.items()
            if 0 < frac < 1 and lang not in done
        }
    return dict(sorted(languages.items()))


def _fit_samples(
    labelled: DataFrame, fractions: Mapping[str, float], max_passages: int
) -> DataFrame:
    """Fit each language in ``fractions`` on its lowest-hash passages. Only the sampled fraction is shuffled."""
    fraction = map_from_arrays(lit(list(fractions)), lit(list(fractions.values())))[
        col("lang")
    ]
    passage_col = explode(
        regexp_extract_all("text", lit(rf"[\s\S]{{1,{PASSAGE_LENGTH}}}+"), 0)
    )
    passages = labelled.filter(col("lang").isin(list(fractions))).select(
        "lang", passage_col.alias("passage")
    )
    candidates = passages.filter(
        sample_hash("passage") < fraction * 2**SAMPLE_HASH_BITS
    ).filter(col("passage").rlike(r"\p{L}"))
    sample = top_per_key(
        candidates.distinct(), ["lang"], max_passages, sample_hash("passage")
    )

    def fit_language(group: pa.Table) -> pa.Table:
        lang = group["lang"][0].as_py()
        language = Language.fit(group.sort_by("place")["passage"].to_pylist())
        return pa.table(
            {
                "lang": [lang],
                "passages": [len(group)],
                "language": [pickle.dumps(language)],
            }
        )

    ship_library(labelled.sparkSession)
    return sample.groupBy("lang").applyInArrow(
        fit_language, "lang string, passages long, language binary"
    )


def identify_languages(docs: DataFrame, languages: Mapping[str, Language]) -> DataFrame:
    """Add ``lang_pred``, its ``cross_entropy`` in bits, a ``score`` from 0 to 1, and ``rejected``.

    Each row is classified independently, using only its full text. Ties are broken by language name, ascending.
    Rejected texts are still assigned their closest language. The score is high if that language both outperforms
    the others and fits well. Null texts and texts without letters are rejected as 'und' with score 0, as are all
    texts if ``languages`` is empty.
    """
    broadcast_languages = docs.sparkSession.sparkContext.broadcast(
        dict(sorted(languages.items()))
    )

    def identify(texts: pa.Array) -> dict[str, pa.Array]:
        return _identify_batch(broadcast_languages.value, texts.to_pylist())

    schema = "lang_pred string, cross_entropy double, score double, rejected boolean"
    return with_arrow_columns(docs, sanitised_text(), lambda: identify, schema)


def drop_rejected(docs: DataFrame, languages: Mapping[str, Language]) -> DataFrame:
    """Filter out rows rejected by `identify_languages`, preserving the input columns."""
    classified = identify_languages(
        docs.select("text", struct("*").alias("document")), languages
    )
    return classified.filter(~col("rejected")).select("document.*")


def _identify_batch(
    languages: Mapping[str, Language], texts: Sequence[str]
) -> dict[str, pa.Array]:
    labels = np.full(len(texts), UNDETERMINED, object)
    entropy = np.full(len(texts), np.nan)
    score = np.zeros(len(texts))
    rejected = np.ones(len(texts), bool)
    valid_indices = [i for i, text in enumerate(texts) if any(map(str.isalpha, text))]
    if languages and valid_indices:
        models, midpoints, stddevs = zip(
            *((lang.model, lang.midpoint, lang.spread) for lang in languages.values())
        )
        entropies, lengths = cross_entropies(models, [texts[i] for i in valid_indices])
        best = entropies.argmin(axis=0)
        min_entropy = entropies.min(axis=0)
        z_scores = (
            (min_entropy - np.take(midpoints, best))
            * np.sqrt(lengths)
            / np.take(stddevs, best)
        )
        posterior = 1 / np.exp2((min_entropy - entropies) * lengths).sum(axis=0)
        labels[valid_indices], entropy[valid_indices] = (
            np.array(list(languages), object)[best],
            min_entropy,
        )
        score[valid_indices] = (
            posterior * (1 + np.tanh((_DEVIATIONS_ALLOWED - z_scores) / 2)) / 2
        )
        rejected[valid_indices] = z_scores > _DEVIATIONS_ALLOWED
    return {
        "lang_pred": pa.array(labels, pa.string()),
        "cross_entropy": pa.array(entropy, mask=np.isnan(entropy)),
        "score": pa.array(score),
        "rejected": pa.array(rejected),
    }
