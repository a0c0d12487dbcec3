"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "aa": "ka ki ku ma mi mu ta ti tu na ni sa shi ra ri ya yo".split(),
    "bb": "ber sch ung ein lich keit ver gen ach ü ö tz pf st en".split(),
    "cc": "до ра ни ко ста про ве ли мо жи ть ска на по".split(),
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate ``n_words`` words in a synthetic language, with random punctuation and line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n"]) for word in words
    ).strip()


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    return spark.createDataFrame(
        [(*row, None, None)[:4] for row in rows], SCHEMA
    ).coalesce(partitions)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents(spark, enumerate(texts))


EDGE_CASE_ROWS = [
    (1, generate_text(1, 120), "aa", "web"),
    (1, generate_text(1, 120), "aa", "web"),
    (1, generate_text(2, 90, "bb"), "bb", "books"),
    (2, None, None, None),
    (3, "", "aa", "web"),
    (4, " \t\r\n\x0b\x0c", "bb", "Web"),
    (None, generate_text(3, 60), "aa", None),
    (None, generate_text(4, 70, "cc"), "cc", "émile"),
    (None, None, None, None),
    (5, generate_text(1, 120).replace(" ", "  "), None, "books"),
    (
        6,
        "ΟΔΟΣ İi ǅ e\u0301 \u1112\u1161\u11ab 😀👩\u200d👩\u200d👧 a\u00a0b\u2003c\x1cd\x85e \x00 ½ ٣",
        "aa",
        "😀",
    ),
    (7, "It's <|endoftext|>they'LL<|startoftext|> <|ENDOFTEXT|> <s> ▁x", "bb", "web"),
    (8, "One", "aa", "web"),
    (9, "two Words", "aa", "books"),
    (10, "12345 !!! ---", "bb", "books"),
    (11, "ab" * 3000, "aa", "web"),
    (12, "same line\n" * 40, "aa", "web"),
    (-(2**63), generate_text(5, 30_000), "aa", "web"),
    (
        2**63 - 1,
        generate_text(6, 80, "bb") + "\n" + generate_text(1, 120)[:400],
        "bb",
        "books",
    ),
]
