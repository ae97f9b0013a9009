"""PII detection and masking using only Spark built-in functions, with no shuffle.

For each PII type, a regex finds leftmost, non-overlapping candidate spans. A validator (a checksum, where
the type has one) accepts or rejects each candidate. Context words near a validated span then raise or lower
its score. Types with an unambiguous format are always reported; the others must reach a minimum score,
which a bare number only does with supporting context.

The patterns use possessive quantifiers and only match from the start of a character run. They match the
same text as the naive patterns, but in linear time and without deep recursion on very long runs.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.arrays import (
    array_sum,
    let,
    merge_overlapping_spans,
    index_range,
    running,
)
from cardledger.llm.documents import document_id, document_text

MIN_SCORE = 0.5
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
CONTEXT_BONUS, CONTEXT_PENALTY = 0.35, 0.25
# Context words suggesting that a number is a non-personal identifier.
NON_PII_CONTEXT_WORDS = (
    "order|invoice|serial|sku|isbn|tracking|version|build|commit|checksum"
)


def passes_luhn(digits: Column) -> Column:
    """Return whether a digit string passes the Luhn checksum used by payment cards."""

    def luhn_term(digit: Column, idx: Column) -> Column:
        weighted = digit * (1 + idx % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    return (
        array_sum(
            F.transform(F.split(F.reverse(digits), "").cast("array<int>"), luhn_term)
        )
        % 10
        == 0
    )


def passes_mod97(account: Column) -> Column:
    """Return whether an uppercase alphanumeric string passes the IBAN mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: F.when(
        F.length(_extract_digits(match)).between(min_digits, max_digits),
        passes_luhn(_extract_digits(match)),
    )


def _is_ip_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(8, 15)


def _is_iban(match: Column) -> Column:
    account = F.replace(match, F.lit(" "))
    return F.length(account).between(15, 34) & passes_mod97(account)


def _is_routing_number(match: Column) -> Column:
    digits = F.split(match, "").cast("array<int>")
    return (
        array_sum(
            F.transform(digits, lambda digit, idx: digit * F.lit([3, 7, 1])[idx % 3])
        )
        % 10
        == 0
    )


def _is_issuable_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000")


def _has_letters_and_digits(match: Column) -> Column:
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]")


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII type.

    Attributes:
        pattern: a Java regex that must not match the empty string.
        score: the base confidence, from 0 to 1, of a validated match with no context words nearby.
        context: a regex for context words that raise the score, matched case-insensitively as whole words.
        confirm: the validator applied to each match; null is treated as invalid.
        always: whether to report every validated match regardless of its score.
    """

    kind: str
    pattern: str
    score: float
    context: str
    confirm: Callable[[Column], Column] = F.isnotnull
    always: bool = False


_CARD_CONTEXT_WORDS = (
    "card|visa|mastercard|amex|diners|credit|debit|karte|kreditkarte|carte|tarjeta"
)
_PHONE_CONTEXT_WORDS = (
    "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"
)

BASIC_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        "email|mail|contact|write|courriel|correo",
        always=True,
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.6,
        "ip|address|host|server",
        _is_ip_address,
        True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.7,
        _CARD_CONTEXT_WORDS,
        _make_card_validator(16, 19),
        True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.6,
        _PHONE_CONTEXT_WORDS,
        _is_phone_number,
        True,
    ),
)
SCORED_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        0.8,
        "iban|account|bank|konto|compte|cuenta",
        _is_iban,
    ),
    Recognizer(
        "short_card",
        r"[3-6](?<!\w.)(?<![0-9][ -].)(?:[ -]?[0-9]){12,14}+(?![ -]?[0-9])\b",
        0.4,
        _CARD_CONTEXT_WORDS,
        _make_card_validator(13, 15),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.5,
        "ssn|social",
        _is_issuable_ssn,
    ),
    Recognizer(
        "routing_number",
        r"[0-9](?<!\w.)[0-9]{8}\b",
        0.3,
        "routing|aba|transit",
        _is_routing_number,
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+(.-].)(?<![0-9] .)(?:(?<=\()[0-9]{3}\) ?|[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "secret",
        r"(?<![\w-])[\w-]{20,}+",
        0.2,
        r"token|secret|password|passwd|bearer|credentials?|(?:api|access|private)?key",
        _has_letters_and_digits,
    ),
)
RECOGNIZERS = BASIC_RECOGNIZERS + SCORED_RECOGNIZERS


def detect_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Detect and mask PII, returning `doc_id`, `spans` and `masked_text` for each document.

    A span has a `kind`, a `start` and exclusive `end` in code points, and a `score`. Spans are ordered by
    recognizer, then start; spans of different kinds may overlap. In the masked text each span is replaced by
    a placeholder such as `[EMAIL]`, and overlapping spans are merged under the first one's placeholder.
    Null text is treated as empty and has no spans.
    """
    text = F.col("text")
    spans = F.concat(
        *(_find_spans(text, recognizer, min_score) for recognizer in recognizers)
    )
    # Use a generator (explode) so the spans are evaluated once, however often they are referenced downstream.
    spans_df = documents.select(document_id(), document_text()).withColumn(
        "spans", F.explode(F.array(spans))
    )
    return spans_df.select(
        "doc_id", "spans", _mask_spans(text, F.col("spans")).alias("masked_text")
    )


def _find_spans(text: Column, recognizer: Recognizer, min_score: float) -> Column:
    """Return a recognizer's spans, computing offsets from the cumulative lengths of matches and gaps."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, idx: Column) -> Column:
            span = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(matches[idx])).alias("start"),
                end.alias("end"),
                let(
                    _match_context(matches, gaps, idx),
                    lambda context: _score_match(recognizer, context),
                ).alias("score"),
            )
            return F.when(recognizer.confirm(matches[idx]), span)

        end_offsets = running(
            F.transform(
                matches, lambda match, idx: F.length(gaps[idx]) + F.length(match)
            ),
            operator.add,
        )
        threshold = 0 if recognizer.always else min_score
        return F.filter(
            F.transform(end_offsets, build_span),
            lambda span: span["score"] >= threshold,
        )

    def build_spans_if_matched(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_spans_if_matched
    )


def _match_context(matches: Column, gaps: Column, match_idx: Column) -> Column:
    """Return the context window on both sides of a match, including neighbouring matches.

    The window is built from adjacent gaps and matches, because `substring` would scan the text from the start
    for every match. Matches are never empty, so the window size bounds the number of neighbours to visit.
    """

    def extend_left(context: Column, step: Column) -> Column:
        extended = F.right(
            F.concat(
                gaps[match_idx - step - 1], matches[match_idx - step - 1], context
            ),
            F.lit(CONTEXT_BEFORE),
        )
        return F.when(F.length(context) < CONTEXT_BEFORE, extended).otherwise(context)

    def extend_right(context: Column, step: Column) -> Column:
        extended = F.left(
            F.concat(
                context, matches[match_idx + step + 1], gaps[match_idx + step + 2]
            ),
            F.lit(CONTEXT_AFTER),
        )
        return F.when(F.length(context) < CONTEXT_AFTER, extended).otherwise(context)

    n_before = F.least(match_idx, F.lit(CONTEXT_BEFORE))
    n_after = F.least(F.size(matches) - match_idx - 1, F.lit(CONTEXT_AFTER))
    before = F.aggregate(
        index_range(n_before),
        F.right(gaps[match_idx], F.lit(CONTEXT_BEFORE)),
        extend_left,
    )
    after = F.aggregate(
        index_range(n_after),
        F.left(gaps[match_idx + 1], F.lit(CONTEXT_AFTER)),
        extend_right,
    )
    return F.concat_ws(" ", before, after)


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    def contains_any(words: str) -> Column:
        return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast("int")

    adjustment = CONTEXT_BONUS * contains_any(
        recognizer.context
    ) - CONTEXT_PENALTY * contains_any(NON_PII_CONTEXT_WORDS)
    score = recognizer.score + adjustment
    return F.round(F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)), 2)


def _mask_spans(text: Column, spans: Column) -> Column:
    def apply_masks(characters: Column, masks: Column) -> Column:
        def text_before(mask_idx: Column, end: Column) -> Column:
            start = F.coalesce(F.get(masks, mask_idx - 1)["end"], F.lit(0))
            gap_chars = F.transform(
                F.sequence(start, end - 1), lambda idx: characters[idx]
            )
            return F.when(start < end, F.concat_ws("", gap_chars)).otherwise("")

        def build_segment(mask: Column, mask_idx: Column) -> Column:
            return F.concat(
                text_before(mask_idx, mask["start"]),
                F.lit("["),
                F.upper(mask["kind"]),
                F.lit("]"),
            )

        return F.concat_ws(
            "",
            F.transform(masks, build_segment),
            text_before(F.size(masks), F.size(characters)),
        )

    sortable_spans = F.transform(
        spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )
    masked = let(
        merge_overlapping_spans(sortable_spans),
        lambda masks: let(
            F.split(text, ""), lambda characters: apply_masks(characters, masks)
        ),
    )
    return F.when(F.size(spans) > 0, masked).otherwise(text)
