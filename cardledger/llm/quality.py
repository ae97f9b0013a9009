"""Quality filtering based on how far a document's character and word distributions are from known languages.

A *reference* consists of a language's character-class histogram and its common-word histogram, in which
all other words share one bin. Prose is close to some reference in Jensen-Shannon distance; menus, symbol
noise, all-caps text and keyword lists are far from all of them. Short texts have noisy histograms, so the
shortest are rejected outright and the thresholds are relaxed as texts get shorter.

Only Spark built-in functions are used, and scoring a document requires no shuffle.
A *word* is a run of characters other than ASCII whitespace, with no normalization.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from statistics import median

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm.arrays import array_sum, let, index_range, value_counts
from cardledger.llm.documents import document_id, document_text
from cardledger.session import run_concurrently

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# The classes are disjoint. All ASCII whitespace counts as spaces, and an extra bin holds all other characters.
CHARACTER_CLASSES = {
    "space": " ",
    "lower_or_uncased": r"[a-z\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    "upper": r"[\p{Lu}\p{Lt}]",
    "punctuation": r"[.,;:'\"()\-]",
    "digit": r"\p{N}",
    "symbol": r"[#*$%&|<>]",
}
NUM_COMMON_WORDS = 24
# Languages with too few documents, or outside the top MAX_REFERENCES by count, are pooled into one reference.
MIN_REFERENCE_DOCUMENTS = 10
MAX_REFERENCES = 200
OTHER_LANGUAGES = "mul"

_REFERENCES_TYPE = "array<struct<language:string,characters:array<double>,words:array<string>,shares:array<double>>>"
_POSITION_BITS = 32
# Text lengths are bucketed geometrically with this ratio, and the buckets are assigned to folds round-robin.
_BAND_RATIO = 1.2
_NUM_FOLDS = 5
# Folds below these sizes are too noisy to include in the median.
_MIN_FOLD_WORDS, _MIN_FOLD_CHARACTERS = 100, 500


@dataclass(frozen=True)
class LanguageReference:
    """A language's relative frequencies of each character class (`characters`) and of its `words` (`shares`)."""

    language: str
    characters: list[float]
    words: list[str]
    shares: list[float]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    Attributes:
        min_words: the minimum word count for histograms to be reliable.
        max_repeat_percent: the maximum percentage of words covered by repeated word trigrams.
        max_character_distance: the threshold for long texts; distances range from 0 (equal) to 1 (disjoint).
        max_word_distance: the equivalent threshold for common words.
        free_digits: the number of digits excluded from each histogram, so that a few numbers are not penalized.
        stray_characters: relaxes the threshold by the distance this many characters of unusual classes would add.
        stray_words: the equivalent tolerance for words; it covers sampling noise in a short text's counts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.13
    max_word_distance: float = 0.2
    free_digits: int = 80
    stray_characters: int = 15
    stray_words: int = 16


def fit_references(documents: DataFrame) -> list[LanguageReference]:
    """Fit reference character and word distributions for each `lang`.

    The corpus itself can be used as long as most of its distinct texts are prose. Texts are assigned to folds
    by length, and each frequency is the median across folds. Duplicates and near duplicates have about the same
    length, so they cannot distort a reference even if they make up most of a language.

    Null and rare languages are pooled. If the pool still has too few documents, it only produces a reference
    when there is no other.
    """
    labelled_df = documents.select(
        F.col("lang").cast("string"), document_text()
    ).filter(F.col("text").rlike(WORD_PATTERN))
    lang_counts_df = (
        labelled_df.filter(F.col("lang").isNotNull()).groupBy("lang").count()
    )
    eligible_df = lang_counts_df.filter(
        F.col("count") >= MIN_REFERENCE_DOCUMENTS
    ).orderBy(F.desc("count"), "lang")
    top_languages = [row.lang for row in eligible_df.take(MAX_REFERENCES)]
    language = F.when(F.col("lang").isin(top_languages), F.col("lang")).otherwise(
        OTHER_LANGUAGES
    )
    fold = (F.floor(F.log(_BAND_RATIO, F.octet_length("text"))) % _NUM_FOLDS).cast(
        "int"
    )
    texts = labelled_df.select(
        language, fold, _normalize_whitespace(F.col("text"))
    ).toDF("language", "fold", "text")

    word_shares, character_stats = run_concurrently(
        documents.sparkSession,
        partial(_compute_common_word_shares, texts),
        partial(_compute_character_shares, texts),
    )
    return [
        LanguageReference(
            lang, shares, list(word_shares[lang]), list(word_shares[lang].values())
        )
        for lang, (n_documents, shares) in sorted(character_stats.items())
        if n_documents >= MIN_REFERENCE_DOCUMENTS or not top_languages
    ]


def assess_quality(
    documents: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Compute quality metrics and a keep flag per document, using the nearest reference and ignoring `lang`.

    Returns:
        `doc_id`; the counts `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate
        an earlier line) and `n_repeat_words`; `base_failed` (too short or too repetitive; always true for null
        or empty text); `kept`; and the nearest `reference` with its `character_distance` and `word_distance`.
        Ties are broken by language name. The last three columns are null if `base_failed` is true or if there
        are no references, in which case only the base checks apply.
    """
    return documents.select(
        document_id(), F.inline(F.array(_quality_metrics(references, rules)))
    )


def drop_low_quality(
    documents: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Filter to the rows that `assess_quality` marks as `kept`, preserving all columns."""
    return documents.filter(_quality_metrics(references, rules)["kept"])


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance, from 0 to 1, between two probability arrays that each sum to 1."""

    def overlap(p: Column, q: Column) -> Column:
        return F.when(
            (p > 0) & (q > 0), p * F.log2(1 + q / p) + q * F.log2(1 + p / q)
        ).otherwise(0.0)

    return F.sqrt(
        F.greatest(
            1 - array_sum(F.zip_with(left, right, overlap), "double") / 2, F.lit(0.0)
        )
    )


def _compute_character_shares(texts: DataFrame) -> dict[str, tuple[int, list[float]]]:
    """Return each language's document count and the normalized median frequency of each character class."""
    counts_df = texts.select(
        "language",
        "fold",
        F.explode(F.array(_count_character_classes(F.col("text")))).alias("counts"),
    )
    length = array_sum(F.col("counts"))
    # Rounding bounds the number of distinct values the exact median must track. Texts are weighted by length.
    shares = [
        F.round(F.col("counts")[idx] / length, 3)
        for idx in range(len(CHARACTER_CLASSES) + 1)
    ]
    medians = F.array(*(F.percentile(share, 0.5, length) for share in shares))
    fold_stats_df = counts_df.groupBy("language", "fold").agg(
        F.count("*"), F.sum(length), medians
    )
    folds_by_language, result = defaultdict(list), {}
    for language, _, *stats in fold_stats_df.collect():
        folds_by_language[language].append(stats)
    for language, folds in folds_by_language.items():
        doc_counts, lengths, histograms = zip(*folds)
        median_shares = [
            _median_across_folds(values, lengths, _MIN_FOLD_CHARACTERS)
            for values in zip(*histograms)
        ]
        result[language] = sum(doc_counts), [
            share / (sum(median_shares) or 1) for share in median_shares
        ]
    return result


def _median_across_folds(
    values: Sequence[float], sizes: Sequence[int], min_size: int
) -> float:
    """Return the median over folds of at least `min_size`, falling back to the largest if none qualifies."""
    return median(
        value for value, size in zip(values, sizes) if size >= min(min_size, max(sizes))
    )


def _compute_common_word_shares(texts: DataFrame) -> dict[str, dict[str, float]]:
    """Return each language's most frequent alphabetic words, with their median frequencies among all its words."""
    words_df = texts.select(
        "language", "fold", F.explode(_split_on_spaces(F.col("text"))).alias("word")
    )
    fold_counts = F.array(
        *(F.count_if(F.col("fold") == fold) for fold in range(_NUM_FOLDS))
    )
    counts_df = words_df.groupBy("language", "word").agg(fold_counts.alias("counts"))
    # Rank non-alphabetic words last instead of filtering them, so top words and totals share one aggregation.
    sort_key = F.struct(
        F.col("word").rlike(r"\A[\p{L}\p{M}]+\z").alias("spelled"),
        F.sort_array("counts")[_NUM_FOLDS // 2].alias("middle"),
        F.array_max("counts").alias("most"),
    )
    # Spark pushes the rank limit down into each task, so only a few rows per task are shuffled for the window.
    rank = F.row_number().over(
        Window.partitionBy("language").orderBy(F.desc("merit"), "word")
    )
    top_words_df = (
        counts_df.withColumn("merit", sort_key)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= NUM_COMMON_WORDS)
    )
    fold_totals = F.array(*(F.sum(F.col("counts")[fold]) for fold in range(_NUM_FOLDS)))
    totals_df = counts_df.groupBy("language").agg(fold_totals.alias("totals"))
    shares = defaultdict(dict)
    for row in sorted(
        top_words_df.join(totals_df, "language").collect(), key=lambda row: row.rank
    ):
        if row.merit.spelled:
            fold_shares = [
                count / max(total, 1) for count, total in zip(row.counts, row.totals)
            ]
            shares[row.language][row.word] = _median_across_folds(
                fold_shares, row.totals, _MIN_FOLD_WORDS
            )
    return shares


def _quality_metrics(
    references: Sequence[LanguageReference], rules: QualityRules
) -> Column:
    def apply_rules(words: Column, class_counts: Column, n_repeated: Column) -> Column:
        n_words = F.size(words).cast("bigint")
        base_failed = (n_words < max(rules.min_words, 1)) | (
            100 * n_repeated > rules.max_repeat_percent * n_words
        )
        count_by_class = {
            name: class_counts[idx] for idx, name in enumerate(CHARACTER_CLASSES)
        }
        return let(
            F.when(
                ~base_failed, _nearest_reference(words, class_counts, references, rules)
            ),
            lambda nearest: F.struct(
                n_words.alias("n_words"),
                (array_sum(class_counts) - count_by_class["space"]).alias("word_chars"),
                count_by_class["symbol"].cast("bigint").alias("n_symbols"),
                _count_duplicate_lines(document_text())
                .cast("bigint")
                .alias("n_dup_lines"),
                n_repeated.alias("n_repeat_words"),
                base_failed.alias("base_failed"),
                (~base_failed & F.coalesce(nearest["strain"] <= 1, F.lit(True))).alias(
                    "kept"
                ),
                *(
                    nearest[name].alias(name)
                    for name in ("reference", "character_distance", "word_distance")
                ),
            ),
        )

    def compute_metrics(text: Column, words: Column) -> Column:
        counts = F.struct(
            _count_character_classes(text).alias("classes"),
            _count_repeated_words(words).alias("repeated"),
        )
        return let(
            counts,
            lambda bound: apply_rules(words, bound["classes"], bound["repeated"]),
        )

    return let(
        _normalize_whitespace(document_text()),
        lambda text: let(
            _split_on_spaces(text), lambda words: compute_metrics(text, words)
        ),
    )


def _nearest_reference(
    words: Column,
    class_counts: Column,
    references: Sequence[LanguageReference],
    rules: QualityRules,
) -> Column:
    """Return the reference with the lowest `strain`, the larger of the two distance-to-threshold ratios."""
    vocabulary = sorted({word for reference in references for word in reference.words})
    references_col = F.from_json(
        F.lit(json.dumps([asdict(reference) for reference in references])),
        _REFERENCES_TYPE,
    )
    n_words = F.size(words)
    n_characters = array_sum(class_counts)
    adjusted_counts = _discount_allowed_digits(class_counts, rules.free_digits)

    def adjust_threshold(
        base_threshold: float, tolerance: int, length: Column
    ) -> Column:
        # A small probability mass in a bin that is empty in the reference adds half that mass to the squared distance.
        return F.sqrt(base_threshold**2 + tolerance / length / 2)

    def append_other_bin(shares: Column) -> Column:
        return let(
            shares,
            lambda bound: F.concat(bound, F.array(1 - array_sum(bound, "double"))),
        )

    def compute_distances(reference: Column, counts: Column) -> Column:
        character_shares = let(
            adjusted_counts,
            lambda bound: F.transform(bound, lambda count: count / array_sum(bound)),
        )
        word_shares = F.transform(
            reference["words"],
            lambda word: F.coalesce(counts[word], F.lit(0)) / n_words,
        )
        distances = F.array(
            jensen_shannon_distance(character_shares, reference["characters"]),
            jensen_shannon_distance(
                append_other_bin(word_shares), append_other_bin(reference["shares"])
            ),
        )
        character_threshold = adjust_threshold(
            rules.max_character_distance, rules.stray_characters, n_characters
        )
        word_threshold = adjust_threshold(
            rules.max_word_distance, rules.stray_words, n_words
        )
        return let(
            distances,
            lambda pair: F.struct(
                F.greatest(
                    pair[0] / character_threshold, pair[1] / word_threshold
                ).alias("strain"),
                reference["language"].alias("reference"),
                pair[0].alias("character_distance"),
                pair[1].alias("word_distance"),
            ),
        )

    word_counts = value_counts(F.filter(words, lambda word: word.isin(vocabulary)))
    return let(
        word_counts,
        lambda counts: F.array_min(
            F.transform(
                references_col, lambda reference: compute_distances(reference, counts)
            )
        ),
    )


def _discount_allowed_digits(class_counts: Column, allowed_digits: int) -> Column:
    """Subtract `allowed_digits` from the digit count, keeping at least one (if any) so the histogram is not empty."""
    digit_idx = list(CHARACTER_CLASSES).index("digit")
    remaining = F.greatest(
        class_counts[digit_idx] - allowed_digits,
        F.least(class_counts[digit_idx], F.lit(1)),
    )
    return F.transform(
        class_counts,
        lambda count, idx: F.when(idx == digit_idx, remaining).otherwise(count),
    )


def _normalize_whitespace(text: Column) -> Column:
    """Replace each ASCII whitespace character with a space, so later steps can match whitespace without a regex."""
    return F.regexp_replace(text, r"[\x09-\x0D]", " ")


def _split_on_spaces(normalized_text: Column) -> Column:
    return F.array_remove(F.split(normalized_text, " "), "")


def _count_character_classes(normalized_text: Column) -> Column:
    """Count characters per class. Each class is removed in turn, so later patterns match fewer, longer runs."""

    def remaining_lengths(text: Column, patterns: list[str]) -> Column:
        if not patterns:
            return F.array(F.length(text), F.lit(0))
        stripped = (
            F.replace(text, F.lit(" "))
            if patterns[0] == " "
            else F.regexp_replace(text, f"{patterns[0]}+", "")
        )
        tail_lengths = let(
            stripped, lambda bound: remaining_lengths(bound, patterns[1:])
        )
        return F.concat(F.array(F.length(text)), tail_lengths)

    lengths = remaining_lengths(normalized_text, list(CHARACTER_CLASSES.values()))
    return let(
        lengths,
        lambda bound: F.array(
            *(bound[idx] - bound[idx + 1] for idx in range(len(CHARACTER_CLASSES) + 1))
        ),
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(lines, lambda bound: F.size(bound) - F.size(F.array_distinct(bound)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by word trigrams that occur more than once.

    Sorting integers that pack each trigram's hash and position finds the few candidates cheaply; sorting those
    by text then rules out hash collisions, so the count is exact.
    """

    def pack_hash_and_position(idx: Column) -> Column:
        return (
            F.shiftleft(
                F.hash(words[idx], words[idx + 1], words[idx + 2]).cast("bigint"),
                _POSITION_BITS,
            )
            + idx
        )

    def unpack_trigram(candidate: Column) -> Column:
        idx = candidate.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", words[idx], words[idx + 1], words[idx + 2]).alias(
                "window"
            ),
            idx.alias("at"),
        )

    def count_covered_words(starts: Column) -> Column:
        return array_sum(
            F.transform(
                starts,
                lambda start, idx: F.least(F.get(starts, idx + 1) - start, F.lit(3)),
            )
        )

    packed_trigrams = F.transform(
        index_range(F.size(words) - 2), pack_hash_and_position
    )
    candidates = _filter_duplicate_keys(
        packed_trigrams, lambda packed: F.shiftright(packed, _POSITION_BITS)
    )
    duplicates = _filter_duplicate_keys(
        F.transform(candidates, unpack_trigram), lambda candidate: candidate["window"]
    )
    return let(F.sort_array(duplicates["at"]), count_covered_words)


def _filter_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. The key must be the values' leading sort key."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, idx: (key(value) == key(F.get(sorted_values, idx - 1)))
            | (key(value) == key(F.get(sorted_values, idx + 1))),
        )

    return let(F.sort_array(values), keep_adjacent_duplicates)
