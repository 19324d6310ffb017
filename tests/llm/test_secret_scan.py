"""Tests for strong secret matches (against brute force) and weak match linking. All credentials are fake."""

import random
import re

import pytest

from tabflow.llm.secret_scan import DETECTORS, SECRET, find_secrets
from tests.llm import brute_force
from tests.llm.corpora import collect_by_doc_id, create_corpus_df

FAKE_ACCESS_KEY_ID = "AKIA" + "EXAMPLE0" * 2
FAKE_TOKEN = "Made/Up0" * 5
FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "ſecret",
    "=",
    ": ",
    *'" \n😀',
    "AKIA",
    "ABCDEFG",
    "0123abcd",
    "x.y",
]


def scan_texts(spark, texts, **options):
    results = collect_by_doc_id(
        find_secrets(create_corpus_df(spark, list(enumerate(texts))), **options),
        "secret_spans",
    )
    return [results[doc_id][0] for doc_id in range(len(texts))]


def test_strong_spans_match_brute_force(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=400)) for _ in range(60)]
    texts += [
        "token=secret: 0123456789abcdef",
        "0123456789abcde",
        FAKE_ACCESS_KEY_ID[:17],
        f"{'0123abcd' * 2} " * 20_000,
    ]
    strong_spans = [
        [span[:3] for span in spans if span.kind in ("assign", "access", "hex")]
        for spans in scan_texts(spark, texts)
    ]
    assert strong_spans == list(map(brute_force.strong_secrets, texts))


def test_weak_matches_require_nearby_complementary_match_in_same_scope(spark):
    cases = {
        "pwd = hunter2": [],
        "user = alice host = db.example.com": [],
        f"pwd = hunter2 {FAKE_TOKEN}": [],
        "user = alice\npwd = hunter2": ["account", "short_secret"],
        "user = alice\n \npwd = hunter2": [],
        "user = alice\n[other]\npwd = hunter2": [],
        f"user = alice{' and so on' * 40} pwd = hunter2": [],
        f"{FAKE_ACCESS_KEY_ID} {FAKE_TOKEN}": ["access", "random_token"],
        "see https://example.com/page": [],
        "postgres://alice:hunter2@db.example.com/shop": ["url", "url_password"],
        "https://api.example.com token=made-up-for-tests": ["url", "assign"],
    }
    assert [
        [span.kind for span in spans] for spans in scan_texts(spark, list(cases))
    ] == list(cases.values())


@pytest.mark.parametrize("reach", [1, 40])
def test_links_match_all_pairs_comparison(spark, reach):
    rng = random.Random(reach)
    fragments = [
        "user=bob",
        "pwd=1234",
        f"host={'h' * 90}",
        FAKE_ACCESS_KEY_ID,
        "and",
        "then",
        "so" * 12,
        "and",
    ]
    text = " ".join(rng.choices(fragments, k=600))
    candidates = [
        (detector, *match.span())
        for detector in DETECTORS
        for match in re.finditer(detector.pattern, text)
    ]
    expected = []
    for detector, start, end in sorted(candidates, key=lambda candidate: candidate[1]):
        nearby_roles = {
            other.role
            for other, other_start, other_end in candidates
            if other_start <= end + reach and start <= other_end + reach
        }
        linked_roles = sorted(
            role
            for role in nearby_roles
            if (role == SECRET) != (detector.role == SECRET)
        )
        expected += (
            [(detector.kind, start, end, linked_roles)]
            if linked_roles or not detector.weak
            else []
        )
    assert scan_texts(spark, [text], reach=reach) == [expected]
