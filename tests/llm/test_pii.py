"""PII detection tests. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re
from collections import Counter

from cardledger.llm.pii import BASIC_RECOGNIZERS, detect_pii
from cardledger.llm.queries import personal_data_spans
from tests.llm.corpus import documents, make_edge_case_records
from tests.support import get_physical_plan, rows

CARD_NUMBER = "4111 1111 1111 1111"
# Unoptimized (backtracking) versions of the recognizer patterns.
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, match):
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    luhn = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    return {
        "email": True,
        "card": 16 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def brute_force(text):
    if not re.search("[0-9@]", text or ""):
        return ()
    candidates = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return tuple(
        (kind, *match.span()) for kind, match in candidates if is_valid(kind, match[0])
    )


def spans_to_tuples(spans):
    return tuple((span["kind"], span["start"], span["end"]) for span in spans)


def run_pii_scan(spark, *texts):
    return rows(detect_pii(documents(spark, enumerate(texts))), "spans masked_text")


def test_fuzzed_texts_and_edge_cases_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        " ",
        "😀",
        "\n",
        "x",
        "1",
        "00",
        "255",
        "256",
        "1.2.3.4",
        "+",
        "+1 (555) 010-",
        "(",
        CARD_NUMBER,
        "4111111111111112",
        "٣",
        "0000000000000255.",
        "%",
    ]
    texts = [
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(600)),
    ]
    records = [*make_edge_case_records(), *enumerate(texts, start=1000)]
    actual = rows(
        detect_pii(documents(spark, records), BASIC_RECOGNIZERS), "doc_id spans"
    )
    expected = Counter((doc_id, brute_force(text)) for doc_id, text, *_ in records)
    assert (
        Counter((doc_id, spans_to_tuples(spans)) for doc_id, spans in actual)
        == expected
    )
    assert {kind for _, spans in expected for kind, _, _ in spans} == set(
        REFERENCE_PATTERNS
    )


def test_checksums_and_context_words_resolve_ambiguous_matches(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 or DE89370400440532013000": "pay [IBAN] or [IBAN]",
        "pay DE89370400440532013001": "pay DE89370400440532013001",
        "Amex: 3782 822463 10005.": "Amex: [SHORT_CARD].",
        "Amex: 3782 822463 10006.": "Amex: 3782 822463 10006.",
        "about 378282246310005 stars": "about 378282246310005 stars",
        "mine is 123-45-6789": "mine is [SSN]",
        "invoice 123-45-6789": "invoice 123-45-6789",
        "ssn 666-45-6789": "ssn 666-45-6789",
        "routing 123456780, routing 123456789": "routing [ROUTING_NUMBER], routing 123456789",
        "TÉLÉPHONE (555) 010-4477": "TÉLÉPHONE [LOCAL_PHONE]",
        "555-010-4477 (mobile)": "[LOCAL_PHONE] (mobile)",
        "hotel 555-010-4477": "hotel 555-010-4477",
        'api_key = "0a1b2c3d4e5f0a1b2c3d4e5f"': 'api_key = "[SECRET]"',
        "commit 0a1b2c3d4e5f0a1b2c3d4e5f": "commit 0a1b2c3d4e5f0a1b2c3d4e5f",
        f"😀é {CARD_NUMBER}, ann@10.0.0.1.example 😀": "😀é [CARD], [EMAIL] 😀",
        None: "",
    }
    assert [masked for _, masked in run_pii_scan(spark, *expected)] == list(
        expected.values()
    )


def test_context_extends_past_adjacent_candidates_to_window_boundary(spark):
    # The numbers and the secret are synthetic test data.
    phone_pair = "555-010-4477, 555-010-4478"
    expected = {
        f"Phone: {phone_pair}": "Phone: [LOCAL_PHONE], [LOCAL_PHONE]",
        "aws_secret_access_key = 0a1b2c3d4e5f0a1b2c3d4e5f": "aws_secret_access_key = [SECRET]",
        "routing 123456789, 123456780": "routing 123456789, [ROUTING_NUMBER]",
        f"Phone: 😀😀😀😀 {phone_pair}, 555-010-4479": "Phone: 😀😀😀😀 [LOCAL_PHONE], [LOCAL_PHONE], [LOCAL_PHONE]",
        f"Phone: 😀😀😀😀😀 {phone_pair}, 555-010-4479": "Phone: 😀😀😀😀😀 [LOCAL_PHONE], [LOCAL_PHONE], 555-010-4479",
        f"{phone_pair} phone": "[LOCAL_PHONE], [LOCAL_PHONE] phone",
        f"{phone_pair}, phone": "555-010-4477, [LOCAL_PHONE], phone",
    }
    assert [masked for _, masked in run_pii_scan(spark, *expected)] == list(
        expected.values()
    )


def test_context_adjusts_basic_recognizer_score_without_dropping_match(spark):
    actual = run_pii_scan(spark, "server 10.0.0.1", "see 10.0.0.1", "version 10.0.0.1")
    assert [span["score"] for (span,), _ in actual] == [0.95, 0.6, 0.35]


def test_handles_long_runs_and_many_matches_without_truncation(spark):
    long_runs = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "+1" + "(" * 200_000,
    ]
    *unmatched, (long_email_spans, _), (many_spans, masked) = run_pii_scan(
        spark, *long_runs, "a@" + "b." * 100_000, "é a@b.cd" * 20_000
    )
    assert [spans for spans, _ in unmatched] == [[]] * 4 and spans_to_tuples(
        long_email_spans
    ) == (
        ("email", 0, 200_001),
    )
    assert (
        spans_to_tuples(many_spans)[-1] == ("email", 159_994, 160_000)
        and masked == "é [EMAIL]" * 20_000
    )


def test_query_hashes_basic_spans_without_python_udfs_or_shuffle(spark, data_root):
    folder = str(data_root / "sf0.01")
    result_df = personal_data_spans(spark, folder)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))
    texts = dict(rows(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id text"))
    for doc_id, *counts, digest, spans in rows(result_df):
        expected = brute_force(texts.pop(doc_id))
        serialized = ",".join(":".join(map(str, span)) for span in expected)
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in REFERENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and spans.startswith(serialized)
    assert not texts


def test_empty_input_returns_no_rows(spark):
    assert run_pii_scan(spark) == []
