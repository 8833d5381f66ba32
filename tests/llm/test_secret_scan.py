"""Test secret scanning and guess cost estimation. All keys and passwords are synthetic."""

import hashlib
import random
import re
from functools import cache

import pytest

from crowdpulse.llm.guess_cost import GuessCostEstimator, brute_force_bits
from crowdpulse.llm.queries import secret_findings
from crowdpulse.llm.secret_scan import redact_secrets, scan_secrets
from tests.compare import assert_rows, collect_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    stored,
)

GUESS_COST = GuessCostEstimator()
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def _find_secret_spans(text, whole_matches=False):
    spans = [
        (match.start(0 if whole_matches else group), rule_index, kind, match.end(group))
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        ("P@ssw0rd", [("word", "P@ssw0rd")]),
        ("dragon24.12.1999", [("word", "dragon"), ("date", "24.12.1999")]),
        ("zxcvbnm,Monkey", [("keyboard_walk", "zxcvbnm,"), ("word", "Monkey")]),
        ("k9Xk9Xk9Xlmnopq", [("repeat", "k9Xk9Xk9X"), ("alphabet_walk", "lmnopq")]),
        ("Zq8#vsummer", [("brute_force", "Zq8#v"), ("word", "summer")]),
        ("", []),
    ],
)
def test_segmentation(value, expected):
    assert [
        (segment.pattern, value[segment.start : segment.end])
        for segment in GUESS_COST.segments(value)
    ] == expected


def test_segmentation_minimizes_guess_cost():
    rng = random.Random(1)
    parts = "pass word Secret _ 1999 0412 qwer asdf aaa abab 789 Zq # é 4dm1n".split()
    for _ in range(300):
        value = "".join(rng.choices(parts, k=rng.randint(1, 5)))
        matches = list(GUESS_COST.patterns(value))

        @cache
        def compute_min_cost(start, value=value, matches=matches):
            if start == len(value):
                return 0.0
            ends = range(start + 1, len(value) + 1)
            candidates = [
                (end, 1 + (end - start) * brute_force_bits(value)) for end in ends
            ]
            candidates += [(segment.end, segment.bits) for segment in matches[start]]
            return min(bits + compute_min_cost(end) for end, bits in candidates)

        assert GUESS_COST.bits(value) == pytest.approx(compute_min_cost(0))


def test_key_spans_match_reference_on_random_texts(spark):
    rng = random.Random(2)
    parts = "Token api_key APIKEY passwd ſecret to\u212aen = = : ' \" AKIA 0123abcd QRST789 👍 . -"
    texts = [
        "".join(rng.choices([*parts.split(), " "], k=n % 50)) for n in range(3_000)
    ]
    rows = scan_secrets(documents(spark, texts)).collect()
    for row in rows:
        assert [
            span[:3] for span in row.secrets if span.kind != "credential"
        ] == _find_secret_spans(row.text)
    assert len({span.kind for row in rows for span in row.secrets}) == 4


def test_redacts_passwords_and_ignores_placeholders(spark):
    expected_redactions = {
        '👍 pwd := "Zq8#v Lm2!" rest': '👍 pwd := "[SECRET]" rest',
        "postgres://ann:h7$Kq2xP@db/app": "postgres://ann:[SECRET]@db/app",
        "My password is Vx9k2Qw7z.": "My password is [SECRET].",
        "Authorization: Bearer q8Zk.Lm29xP": "Authorization: Bearer [SECRET]",
        "token=0a1b2c3d4e5f6a7b8c!Zq, AKIAQ7Q7Q7Q7Q7Q7Q7": "token=[SECRET], [SECRET]",
    }
    benign_texts = [
        "password: changeme, secret='${VAULT_SECRET}' and pwd = os.getenv('PWD_Q7')",
        'passphrase="your_secret_goes_here" db_pass=qwerty123 pwd: ' + "*" * 300,
        "The password is incorrect, and the token is unavailable.",
    ]
    texts = [*expected_redactions, *benign_texts]
    redacted_df = redact_secrets(documents(spark, texts))
    assert_rows(
        redacted_df,
        [
            (doc_id, expected_redactions.get(text, text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_detects_each_credential_context_in_isolation(spark):
    keywords = """
        PASSWORD passwd passphrase passcode db-pass PWD Secret token credential credentials
        apikey access_key private-key
    """.split()
    contexts = [
        *(f"{keyword}: %s" for keyword in keywords),
        "x://:%s@db",
        "AUTHORIZATION: basic %s",
    ]
    texts = [context % "q8ZkLm29x" for context in contexts]
    expected = [context % "[SECRET]" for context in contexts]
    assert_rows(redact_secrets(documents(spark, texts)), enumerate(expected))


def test_estimates_guess_cost_of_long_values_without_truncation(spark):
    random_hex = random.Random(3).randbytes(10_000).hex()
    rows = scan_secrets(
        documents(spark, ["token=" + "z" * 20_000, f"token={random_hex}"])
    ).collect()
    repeated_span, random_span = (row.secrets[0] for row in sorted(rows))
    assert repeated_span.patterns == ["repeat"] and repeated_span.guess_bits < 25
    assert random_span.end == 20_006 and random_span.guess_bits > 75_000


def test_handles_edge_case_rows(spark):
    docs_df = create_edge_case_documents(spark)
    assert collect_rows(scan_secrets(docs_df).select("secrets")) == [([],)] * len(
        EDGE_CASE_ROWS
    )
    assert_rows(redact_secrets(docs_df), collect_rows(docs_df))
    assert redact_secrets(documents(spark, [])).collect() == []


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    cases = [
        ('👍 Token = "0123456789abcdef"', 1, 0, 1, "assign:2:27,hex:11:27"),
        ("api_key:AKIAQ7Q7Q7Q7Q7Q7Q7", 1, 1, 0, "assign:0:26,access:8:26"),
        ("0123456789abcdeapikey=zzzzzzzzzzzz", 1, 0, 1, "hex:0:16,assign:15:34"),
        ("password=zzzzzzzzzzz", 0, 0, 0, ""),
        (None, 0, 0, 0, ""),
    ]
    documents(spark, [case[0] for case in cases]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
        for doc_id, (_, *counts, serialized_spans) in enumerate(cases)
    ]
    assert_rows(secret_findings(spark, str(tmp_path)), expected)


def test_secret_findings_on_stored_documents(spark, data_dir):
    expected = []
    for doc_id, text in stored(data_dir, "documents", "doc_id", "text"):
        spans = _find_secret_spans(text, whole_matches=True)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == rule[0] for span in spans) for rule in RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_rows(secret_findings(spark, data_dir), expected)
