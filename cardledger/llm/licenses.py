"""Detect license notices using conditional compression.

A block of text that contains a notice compresses much better with that notice as the compression dictionary,
even if it is rewrapped or a few words differ. Candidate blocks (those near a license keyword) are therefore
compressed with each template as a raw zstandard dictionary. The templates that save the most bytes are then
diffed against the block word by word, because a single word (`NC`, `not`, a version) can change the license.

Only texts that contain a keyword are passed to the Python workers, and nothing is shuffled.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import partial
from pathlib import Path
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.documents import document_id, document_text
from cardledger.llm.tasks import map_partitions

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)
# Every template must contain at least one of these substrings.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "permission",
    "redistribut",
    "warrant",
    "unencumbered",
    "dedicat",
)
# Words that notices use interchangeably, and words whose presence or absence does not change a notice's terms.
SYNONYMS = {
    "licence": "license",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
}
STOP_WORDS = frozenset(
    "a an the this these is are of terms version v work file files program library software project code content "
    "document text article international".split()
)
# A template is diffed against a block only if it saves at least this fraction of the bytes it saves on its own text.
MIN_COMPRESSION_SAVING = 0.3
# Minimum fraction of a template's words that a passage must match to be reported.
MIN_AGREEMENT = 0.75

# Matches a run of letters or a dotted number; "GPLv3" yields three tokens, the same as "GPL v3".
_WORD_RE = re.compile(r"[^\W\d_]+?(?=v\d)|[^\W\d_]+|\d+(?:\.\d+)*")
_KEYWORD_RE = re.compile("|".join(LICENSE_KEYWORDS))
_NEGATIONS = ("not", "never", "longer")


@dataclass(frozen=True)
class LicenseTemplate:
    """One wording of a license: its identifier, its category (one of `LICENSE_CATEGORIES`) and the notice text."""

    license: str
    terms: str
    text: str


class LicenseNotice(NamedTuple):
    """A passage that approximately matches a template. It is `confirmed` if only stop words differ."""

    start: int
    end: int
    license: str
    terms: str
    confirmed: bool
    saved_bytes: int
    agreeing_words: int
    differences: list[str]


def get_standard_templates() -> list[LicenseTemplate]:
    """Return the standard notice templates for common open-source and Creative Commons licenses."""
    entries = json.loads(
        Path(__file__).with_name("license_templates.json").read_text(encoding="utf-8")
    )
    return [
        LicenseTemplate(entry["license"], entry["terms"], text)
        for entry in entries
        for text in entry["wordings"]
    ]


def scan_licenses(
    documents: DataFrame, templates: Sequence[LicenseTemplate] | None = None
) -> DataFrame:
    """Find license notices anywhere in each text, ignoring case, punctuation and line breaks.

    When notices overlap, the one with the highest score (matching words minus differences) is kept. Ties are
    broken by most bytes saved, then by license name. Null or empty text has no notices.

    Returns:
        One row per document with `doc_id`; `notices` (see `LicenseNotice`; in text order, with offsets in code
        points and differences as `-missing` and `+added` words); `licenses` (the confirmed ones, sorted);
        `terms` (their most restrictive category, or null) and `needs_review` (whether any notice is
        unconfirmed, i.e. reworded in a way that may change its meaning).
    """
    templates = get_standard_templates() if templates is None else list(templates)
    if invalid := [
        t.license
        for t in templates
        if t.terms not in LICENSE_CATEGORIES or not _KEYWORD_RE.search(t.text.lower())
    ]:
        raise ValueError(f"templates need known terms and a cue word: {invalid}")
    candidate_text = F.when(
        F.lower(document_text()).rlike("|".join([*LICENSE_KEYWORDS, *SYNONYMS])),
        document_text(),
    )
    scanned = map_partitions(
        documents.select(document_id(), candidate_text.alias("text")),
        partial(_scan_partition, templates=templates),
        "doc_id bigint, notices array<struct<start:int, end:int, license:string, terms:string, confirmed:boolean, "
        "saved_bytes:int, agreeing_words:int, differences:array<string>>>",
    )
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    ranked_categories = F.filter(
        F.lit(list(reversed(LICENSE_CATEGORIES))),
        lambda c: F.array_contains(confirmed["terms"], c),
    )
    return scanned.select(
        "*",
        F.sort_array(F.array_distinct(confirmed["license"])).alias("licenses"),
        F.get(ranked_categories, 0).alias("terms"),
        (F.size(confirmed) < F.size("notices")).alias("needs_review"),
    )


class _TemplateMatcher:
    """Matches text against one template, using a compressor with that template as its dictionary."""

    def __init__(self, template: LicenseTemplate) -> None:
        self.template = template
        self.words = [_normalize_word(word) for word in _WORD_RE.findall(template.text)]
        encoded = _encode_words(self.words)
        self.primed = _build_compressor(encoded)
        self.saved_on_itself = len(_build_compressor().compress(encoded)) - len(
            self.primed.compress(encoded)
        )

    def compare(
        self, words: Sequence[str], spans: Sequence[tuple[int, int]], saved_bytes: int
    ) -> LicenseNotice | None:
        """Diff the template against a block around their longest common run. Return None if too few words match."""
        anchor = SequenceMatcher(
            None, self.words, words, autojunk=False
        ).find_longest_match()
        margin = 6 + len(self.words) // 8
        offset = max(anchor.b - anchor.a - margin, 0)
        window = words[offset : anchor.b - anchor.a + len(self.words) + margin]
        opcodes = SequenceMatcher(
            None, self.words, window, autojunk=False
        ).get_opcodes()
        equal_ranges = [
            (start, end) for tag, _, _, start, end in opcodes if tag == "equal"
        ]
        num_matched = sum(end - start for start, end in equal_ranges)
        if num_matched < MIN_AGREEMENT * len(self.words):
            return None

        start = equal_ranges[0][0]
        end = equal_ranges[-1][1]
        differences = [
            f"+{word}"
            for word in window[max(start - 1, 0) : start]
            if word in _NEGATIONS
        ]
        for tag, template_start, template_end, window_start, window_end in opcodes:
            if tag != "equal":
                differences += [
                    f"-{word}" for word in self.words[template_start:template_end]
                ]
                differences += [
                    f"+{word}"
                    for word in window[max(window_start, start) : min(window_end, end)]
                ]
        confirmed = all(difference[1:] in STOP_WORDS for difference in differences)
        span = spans[offset + start][0], spans[offset + end - 1][1]
        return LicenseNotice(
            *span,
            self.template.license,
            self.template.terms,
            confirmed,
            saved_bytes,
            num_matched,
            differences,
        )


def _scan_partition(
    rows: Iterator[tuple], templates: Sequence[LicenseTemplate]
) -> Iterator[tuple]:
    baseline_compressor = _build_compressor()
    matchers_by_stride = defaultdict(list)
    for matcher in map(_TemplateMatcher, templates):
        matchers_by_stride[1 << (len(matcher.words) * 5 // 4).bit_length()].append(
            matcher
        )
    for doc_id, text in rows:
        tokens = list(_WORD_RE.finditer(text or ""))
        words, spans = [_normalize_word(token[0]) for token in tokens], [
            token.span() for token in tokens
        ]
        keyword_positions = [
            pos for pos, word in enumerate(words) if _KEYWORD_RE.search(word)
        ]
        notices = []
        for stride, matchers in matchers_by_stride.items():
            # Blocks overlap by half, so a notice of up to `stride` words fits entirely in a block with its keyword.
            for start in sorted(
                {
                    max(pos // stride - lag, 0) * stride
                    for pos in keyword_positions
                    for lag in (0, 1)
                }
            ):
                block = slice(start, start + 2 * stride)
                notices += _find_notices_in_block(
                    words[block], spans[block], matchers, baseline_compressor
                )
        yield doc_id, _remove_overlaps(notices, len(text or ""))


def _find_notices_in_block(
    words: list[str],
    spans: list[tuple[int, int]],
    matchers: Sequence[_TemplateMatcher],
    compressor: zstandard.ZstdCompressor,
) -> Iterator[LicenseNotice]:
    """Try templates by descending bytes saved until one matches exactly, yield the best match, mask it and repeat."""
    while any(map(_KEYWORD_RE.search, words)):
        block = _encode_words(words)
        baseline_size = len(compressor.compress(block))
        savings = {
            matcher: baseline_size - len(matcher.primed.compress(block))
            for matcher in matchers
        }
        candidates = [
            matcher
            for matcher in matchers
            if savings[matcher] >= MIN_COMPRESSION_SAVING * matcher.saved_on_itself
        ]
        notices = []
        for matcher in sorted(candidates, key=savings.get, reverse=True):
            if notice := matcher.compare(words, spans, savings[matcher]):
                notices.append(notice)
                if not notice.differences:
                    break
        if not notices:
            return
        yield (best := min(notices, key=_notice_sort_key))
        words = [
            "" if best.start <= start < best.end else word
            for word, (start, _) in zip(words, spans)
        ]


def _notice_sort_key(notice: LicenseNotice) -> tuple:
    return (
        len(notice.differences) - notice.agreeing_words,
        -notice.saved_bytes,
        notice.license,
    )


def _remove_overlaps(
    notices: list[LicenseNotice], text_length: int
) -> list[LicenseNotice]:
    covered, selected = bytearray(text_length), []
    for notice in sorted(notices, key=_notice_sort_key):
        if not any(covered[notice.start : notice.end]):
            covered[notice.start : notice.end] = b"\1" * (notice.end - notice.start)
            selected.append(notice)
    return sorted(selected)


def _normalize_word(word: str) -> str:
    word = word.lower().removesuffix(".0")
    return SYNONYMS.get(word, word)


def _encode_words(words: Sequence[str]) -> bytes:
    # Append padding because the compressor does not search for matches in the last few bytes.
    return f" {' '.join(words)} ".encode() + bytes(range(8))


def _build_compressor(dictionary: bytes | None = None) -> zstandard.ZstdCompressor:
    """Build a compressor that leaves literals uncompressed, so all savings come from repeated text."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=4,
        hash_log=13,
        window_log=17,
    )
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)
