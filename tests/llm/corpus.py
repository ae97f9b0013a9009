"""Small synthetic test corpora. Texts mix a language's common words with randomly generated ones."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
COMMON_WORDS = {
    "en": "the of and to a in is that it for".split(),
    "de": "der die und in den von zu das mit sich".split(),
    "ru": "и в не на я что он с как по".split(),
}
SYLLABLES = {
    "en": "th er on an re he ing ed tion ly wh st".split(),
    "de": "sch ein ung ber ge ü keit ach lich ß en pf".split(),
    "ru": "ст но то ов ра ли ко ени пр ый ск ва".split(),
}
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "key row spans score kept rank slot fingerprint words tag repeat count label document a.b".split()


def generate_prose(seed: int, num_words: int = 120, lang: str = "en") -> str:
    """Generate sentences in which about a third of the words come from `COMMON_WORDS`."""
    rng = random.Random(f"{seed}{lang}")

    def sample_word() -> str:
        if rng.random() < 0.35:
            return rng.choices(COMMON_WORDS[lang], [1 / rank for rank in range(1, 11)])[
                0
            ]
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))

    words = [sample_word() for _ in range(num_words)]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "\x00\x1c\u00a0\u2003 \x85",
    "😀 é ß İ ǅ 漢字 😀",
    "12345 !!! ...",
    "a b c a b c a b",
    "line\nline\n \n \nline\r\nline",
    "x" * 150_000,
    "ha " * 30_000,
    generate_prose(0, 25_000),
]


def make_edge_case_records() -> list[tuple]:
    """Return records with edge-case texts, a duplicate row, an id with two texts, two null ids and other null fields."""
    records = [
        (doc_id, text, "en", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate = (100, generate_prose(1), "en", None)
    return [
        *records,
        duplicate,
        duplicate,
        (100, generate_prose(2), None, "web"),
        (None, generate_prose(3), "en", "books"),
        (None, None, None, None),
        (-(2**63), generate_prose(4, lang="de"), "de", ""),
        (2**63 - 1, generate_prose(5), "", "books"),
    ]


def documents(spark, records) -> DataFrame:
    """Build a DataFrame from (id, text[, lang[, source]]) tuples, adding columns that exercise name collisions."""
    padded_records = [
        (*record, *("en", "web")[len(record) - 2 :]) for record in records
    ]
    return make_dataframe(spark, DOCUMENT_SCHEMA, padded_records).select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
