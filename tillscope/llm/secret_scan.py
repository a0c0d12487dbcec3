"""Secret detection using regex rules and a randomness score, evaluated entirely in Spark SQL.

Two character-level Markov models are fitted to labelled samples: one for random strings and one for ordinary
identifiers. A long token is reported if it is much more likely under the random-string model.
"""

import math
import string
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    crc32,
    exists,
    explode,
    expr,
    floor,
    get,
    initcap,
    instr,
    length,
    lit,
    log2,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    zip_with,
)

from tillscope.functions.columns import let, all_not_null, sum_elements
from tillscope.llm.documents import (
    SAMPLE_HASH_BITS,
    SAMPLE_GROWTH_FACTOR,
    sample_hash,
    sanitised_text,
)
from tillscope.plans.combine import union_by_name
from tillscope.sources.scratch import materialize, materialize_with_metrics

RULE_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"

# Markov states, grouped by character class. The space is the start-of-token state.
_CHARACTER_CLASSES = (
    " ",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/",
    "_-",
)
_STATES = "".join(_CHARACTER_CLASSES)
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio (random vs. ordinary) of each state transition, in hundredths of a bit."""

    centibits: tuple[int, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio, in bits, of a token being a random string vs. an ordinary identifier."""
        lookup_table = expr(f"array({', '.join(map(str, self.centibits))})")
        return (
            sum_elements(
                transform(
                    _encode_transitions(token),
                    lambda transition: lookup_table[transition],
                )
            )
            / 100
        )


def train_model(samples_df: DataFrame, max_samples: int = 50_000) -> RandomnessModel:
    """Fit both Markov models to at most ``max_samples`` distinct rows of ``token`` and ``is_random``.

    Rows containing nulls are ignored. With no samples, the models are identical and no token is classified as random.
    """
    labelled_df = materialize(
        samples_df.select("token", "is_random").filter(
            all_not_null("token", "is_random")
        ),
        "samples",
    )
    transitions_df = _sample_distinct_rows(labelled_df, max_samples).select(
        "is_random", explode(_encode_transitions(col("token"))).alias("step")
    )
    counts = transitions_df.groupBy("is_random", "step").count().collect()
    random_probs, ordinary_probs = (
        _transition_probabilities(
            {
                transition: count
                for is_random, transition, count in counts
                if is_random == label
            }
        )
        for label in (True, False)
    )
    return RandomnessModel(
        tuple(
            round(100 * math.log2(p_random / p_ordinary))
            for p_random, p_ordinary in zip(random_probs, ordinary_probs)
        )
    )


def label_samples(docs: DataFrame, max_documents: int = 500) -> DataFrame:
    """Generate labelled samples for `train_model` from at most ``max_documents`` distinct unlabelled texts.

    Ordinary samples are sequences of words and numbers from the texts, formatted as identifiers (snake_case,
    CamelCase, etc.). Random samples are keys matched by the rules, plus digests of those sequences in common key
    encodings.
    """
    texts_df = _sample_distinct_rows(
        docs.select(sanitised_text().alias("text")), max_documents
    )
    word_pattern = "(?<![A-Za-z0-9])(?:[A-Za-z]{1,15}|[0-9]{1,20})(?![A-Za-z0-9])"
    phrases_df = texts_df.select(
        explode(
            _extract_matches(
                col("text"), rf"{word_pattern}(?:\W++{word_pattern}){{0,3}}"
            )
        ).alias("phrase")
    )
    normalised = lower(regexp_replace("phrase", r"\W+", " "))
    hex_digest = sha2("phrase", 256)
    camel_case = replace(initcap(normalised), lit(" "))
    numeric_suffix = crc32("phrase").cast("string")
    identifiers = [
        replace(normalised, lit(" "), lit(separator))
        for separator in ("_", "-", "/", "")
    ]
    base64 = substring(F.base64(unhex(hex_digest)), 1, 40)
    base36 = concat(
        *(conv(substring(hex_digest, start, 15), 16, 36) for start in (1, 16))
    )
    variants_by_label = {
        False: [
            *identifiers,
            upper(identifiers[0]),
            upper(identifiers[-1]),
            camel_case,
            concat_ws("_", camel_case, numeric_suffix),
        ],
        True: [
            substring(hex_digest, 1, 24),
            base64,
            translate(base64, "+/", "-_"),
            base36,
            lower(base36),
        ],
    }
    synthetic_dfs = [
        phrases_df.select(
            array(*variants)[sample_hash("phrase") % len(variants)].alias("token"),
            lit(label).alias("is_random"),
        )
        for label, variants in variants_by_label.items()
    ]
    matched_keys = explode(
        _extract_matches(col("text"), f"{_ACCESS_KEY_PATTERN}|{_HEX_PATTERN}")
    )
    return union_by_name(
        [
            *synthetic_dfs,
            texts_df.select(matched_keys.alias("token"), lit(True).alias("is_random")),
        ]
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_bits: float = 10.0,
) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) spans in zero-based code points, end exclusive.

    * ``assign``: a password, secret, token or API key assigned a value of six or more characters;
    * ``access``: an access key id; ``hex``: 24 or more lowercase hex digits;
    * ``random``: a token of at least ``min_length`` characters with a log-likelihood ratio above ``min_bits``.

    Spans of the same kind never overlap, but spans of different kinds may. They are sorted by start, then by kind in
    the order above. Each row is scanned independently and without truncation; null or empty text gives an empty array.
    """
    detectors = [
        (
            _ASSIGNMENT_PATTERN,
            lambda match: length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_LENGTH,
        ),
        (_ACCESS_KEY_PATTERN, lambda match: lit(True)),
        (_HEX_PATTERN, lambda match: lit(True)),
        (
            f"{_TOKEN_CHARACTER}{{{min_length},}}",
            lambda match: model.log_likelihood_ratio(match) > min_bits,
        ),
    ]
    kind_names = lit([*RULE_KINDS, MODEL_KIND])

    def find_all_spans(text: Column) -> Column:
        return sort_array(
            concat(
                *(
                    _find_match_spans(text, kind, *detector)
                    for kind, detector in enumerate(detectors)
                )
            )
        )

    def resolve_kind_name(span: Column) -> Column:
        return struct(
            kind_names[span["kind"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        )

    return docs.withColumn(
        "secrets", transform(let(sanitised_text(), find_all_spans), resolve_kind_name)
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _find_match_spans(
    text: Column, kind: int, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the spans of the regex matches that satisfy ``predicate``.

    Spark does not return match offsets, so end offsets are computed as prefix sums of the match and gap lengths.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = let(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            _prefix_sums,
        )
        return when(
            exists(matches, predicate),
            array_compact(zip_with(matches, ends, build_span)),
        ).otherwise(array())

    def build_span(match: Column, end: Column) -> Column:
        start = end - length(match)
        return when(
            predicate(match),
            struct(start.alias("start"), lit(kind).alias("kind"), end.alias("end")),
        )

    return let(_extract_matches(text, pattern), locate_matches)


def _prefix_sums(amounts: Column) -> Column:
    """Compute prefix sums by doubling, since appending to an array in a fold is quadratic in the number of matches."""

    def add_lagged_totals(totals: Column, exponent: Column) -> Column:
        lag = F.pow(2, exponent).cast("int")
        return transform(
            totals, lambda total, i: total + coalesce(get(totals, i - lag), lit(0))
        )

    return aggregate(
        sequence(lit(0), floor(log2(size(amounts)))), amounts, add_lagged_totals
    )


def _encode_transitions(token: Column) -> Column:
    """Encode each state transition in a token as an integer. Unknown characters reset to the start state."""

    def encode_pairs(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * len(_STATES)
            + state,
        )

    return let(
        transform(
            split(token, ""), lambda character: instr(lit(_STATES[1:]), character)
        ),
        encode_pairs,
    )


def _transition_probabilities(counts: Mapping[int, int]) -> list[float]:
    """Average smoothed character-level and class-level transition probabilities, so unseen sequences stay neutral."""
    state_classes = [
        char_class for char_class in _CHARACTER_CLASSES for _ in char_class
    ]
    state_totals = Counter()
    class_transitions = Counter()
    class_totals = Counter()
    for transition, count in counts.items():
        from_state, to_state = divmod(transition, len(_STATES))
        state_totals[from_state] += count
        class_totals[state_classes[from_state]] += count
        class_transitions[state_classes[from_state], state_classes[to_state]] += count

    def estimate_probability(transition: int) -> float:
        from_state, to_state = divmod(transition, len(_STATES))
        from_class = state_classes[from_state]
        to_class = state_classes[to_state]
        class_prob = (
            (class_transitions[from_class, to_class] + 1)
            / (class_totals[from_class] + len(_CHARACTER_CLASSES))
            / len(to_class)
        )
        return (
            class_prob
            + (counts.get(transition, 0) + len(_STATES) * class_prob)
            / (state_totals[from_state] + len(_STATES))
        ) / 2

    return [estimate_probability(transition) for transition in range(len(_STATES) ** 2)]


def _sample_distinct_rows(df: DataFrame, limit: int) -> DataFrame:
    """Materialize the ``limit`` distinct rows with the lowest hashes, filtering out most others before the shuffle."""
    fraction = 2 * limit / max(df.count(), 1)
    row_hash = sample_hash(*df.columns)
    while True:
        candidates_df = (
            df.filter(row_hash < fraction * 2**SAMPLE_HASH_BITS)
            .distinct()
            .orderBy(row_hash)
            .limit(limit)
        )
        sample_df, metrics = materialize_with_metrics(
            candidates_df, "sample", size=F.count("*")
        )
        if metrics["size"] == limit or fraction >= 1:
            return sample_df
        fraction *= SAMPLE_GROWTH_FACTOR
