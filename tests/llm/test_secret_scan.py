"""Tests for grammar inference and secret scanning. All credentials are synthetic."""

import random
import string

import numpy as np
import pytest

from tablecraft.llm.grammar import ProbabilisticAutomaton
from tablecraft.llm.secret_scan import (
    SecretScanner,
    find_secrets,
    fit_secret_scanner,
    extract_training_examples,
    redact_secrets,
)
from tests.helpers import make_df, collect_sorted
from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_text


def key(seed, prefix="zq_", alphabet=string.ascii_letters + string.digits, length=24):
    return prefix + "".join(random.Random(seed).choices(alphabet, k=length))


def random_long_word(seed):
    return key(seed, "", "etaoinshr", 12 + seed % 20)


def bits(automaton, token):
    return automaton.log2_likelihood(
        np.frombuffer(token.encode(), np.uint8), np.array([0]), np.array([len(token)])
    )[0]


def detected_secrets(scanner, *texts):
    rows = sorted(find_secrets(documents(*texts), scanner).collect())
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.secrets]
        for row in rows
    ]


@pytest.fixture(scope="module")
def scanner():
    texts = [
        *(f"api_key: {key(seed)}" for seed in range(200)),
        *(f"a {random_long_word(seed)} b" for seed in range(300)),
    ]
    return fit_secret_scanner(
        extract_training_examples(documents(*texts, *EDGE_CASE_TEXTS))
    )


def test_state_merging_preserves_literal_prefix_and_collapses_random_suffix():
    automaton = ProbabilisticAutomaton(key(seed) for seed in range(500))
    assert automaton.n_states == 4
    assert bits(automaton, key(1000)) == pytest.approx(-24 * np.log2(62) - 6, abs=3)
    assert bits(automaton, key(1000, "qz_")) < bits(automaton, key(1000)) - 40


def test_state_merging_recovers_alternating_language():
    rng = np.random.default_rng(0)
    automaton = ProbabilisticAutomaton(
        "a1" * repeats for repeats in rng.geometric(0.5, 2000) - 1
    )
    assert automaton.n_states == 2
    assert [bits(automaton, "a1" * repeats) for repeats in (1, 2, 3)] == pytest.approx(
        [-2, -3, -4], abs=0.2
    )


def test_batch_scores_match_individual_scores_for_variable_length_tokens():
    automaton = ProbabilisticAutomaton(key(seed) for seed in range(100))
    tokens = [key(seed, length=seed) for seed in range(100)] + [key(0, length=100_000)]
    ends = np.cumsum([len(token) for token in tokens])
    data = np.frombuffer("".join(tokens).encode(), np.uint8)
    batch_scores = automaton.log2_likelihood(data, np.append(0, ends[:-1]), ends)
    assert batch_scores.tolist() == [bits(automaton, token) for token in tokens]


def test_rules_use_code_point_offsets_and_drop_short_matches():
    hex_digits = "0123456789abcdef"
    access_key = "AKIA" + "Z" * 14
    texts = (
        f'😀 PassWord\' = "{hex_digits}" é {access_key}',
        f"token=short {hex_digits[1:]} {access_key[:-1]} toKen=long-enough-value",
        "secret=token: long-enough-value",
        "apikey:token=long-enough.",
    )
    assert detected_secrets(SecretScanner(), *texts) == [
        [("assign", hex_digits), ("hex", hex_digits), ("access", access_key)],
        [],
        [],
        [("assign", "token=long-enough.")],
    ]


def test_format_learned_from_rule_matches_detects_keys_missed_by_rules(scanner):
    keys = [key(seed) for seed in range(1000, 1100)]
    assert detected_secrets(scanner, *(f"😀 naïve ({secret})" for secret in keys)) == [
        [("learned", secret)] for secret in keys
    ]


def test_ordinary_tokens_are_not_flagged(scanner):
    words = [
        case_fn(random_long_word(seed))
        for seed in range(1000, 1100)
        for case_fn in (str, str.upper, str.title)
    ]
    texts = [
        " ".join(words),
        "getElementsByTagNameAndNamespace2 /usr/local/share/documentation",
        *EDGE_CASE_TEXTS,
    ]
    assert not any(detected_secrets(scanner, *texts, key(1)[:15], key(1)[15:]))


def test_learns_manually_labelled_formats_only_with_enough_examples():
    rows = [("shop", key(seed, "SHOP-", string.digits, 12)) for seed in range(40)] + [
        ("rare", key(1)),
        (None, None),
    ]
    scanner = fit_secret_scanner(make_df("label string, value string", *rows))
    [row] = find_secrets(
        documents(key(99, "SHOP-", string.digits, 12)), scanner
    ).collect()
    assert (
        [fmt.name for fmt in scanner.formats]
        == [span.format for span in row.secrets]
        == ["shop"]
    )


def test_redaction_merges_overlapping_spans_and_scans_long_texts_in_full(scanner):
    long_text = random_text(200_000)
    docs = documents(
        f"é token={key(1)} and {key(2)}", f"{long_text} {key(3)}", *EDGE_CASE_TEXTS
    ).selectExpr("*", "1 AS secrets")
    expected = [
        "é token=<SECRET> and <SECRET>",
        f"{long_text} <SECRET>",
        *EDGE_CASE_TEXTS,
    ]
    assert collect_sorted(redact_secrets(docs, scanner)) == [
        (doc_id, text, 1) for doc_id, text in enumerate(expected)
    ]
    assert (
        find_secrets(docs.union(docs), scanner).filter("size(secrets) > 0").count() == 4
    )


def test_handles_empty_input():
    empty_scanner = fit_secret_scanner(extract_training_examples(documents()))
    assert (
        empty_scanner.formats == ()
        and find_secrets(documents(), empty_scanner).collect() == []
    )
