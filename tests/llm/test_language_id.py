"""Tests for cross-parsing against a naive search, and for language identification on synthetic languages."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablecraft.errors import ConfigError
from tablecraft.llm.language_id import (
    filter_by_language,
    fit_language_identifier,
    identify_language,
)
from tablecraft.llm.suffix_automaton import SuffixAutomaton
from tests.helpers import make_df, collect_sorted
from tests.llm.texts import documents, random_text

LETTERS_BY_LANGUAGE = {"north": "aeknst", "south": "aeiolm", "east": "абвгде"}


def labelled_docs():
    rows = [
        (lang, random_text(80, seed, letters))
        for lang, letters in LETTERS_BY_LANGUAGE.items()
        for seed in range(20)
    ]
    edge_case_rows = [
        (None, random_text(50)),
        ("north", None),
        ("mute", "123"),
        ("tiny", "an"),
        *[("south", "lilo lilo")] * 500,
    ]
    return make_df("lang string, text string", *rows, *edge_case_rows)


@pytest.fixture(scope="module")
def model():
    return fit_language_identifier(labelled_docs())


@settings(deadline=None, database=None)
@given(
    st.text("abc", max_size=60),
    st.text("abcd", min_size=1, max_size=40),
    st.integers(1, 60),
)
def test_phrases_are_the_longest_matches(reference_text, pattern, repeats):
    text, expected, start = pattern * repeats, [], 0
    while start < len(text):
        expected.append(start)
        start += max(
            size
            for size in range(1, 62)
            if size == 1 or text[start : start + size] in reference_text
        )
    start_mask = SuffixAutomaton(reference_text.encode()).phrase_starts(
        np.frombuffer(text.encode(), np.uint8)
    )
    assert np.flatnonzero(start_mask).tolist() == expected


def test_identifies_language_of_unseen_texts(model):
    rows = [
        (lang, random_text(12, seed, letters).upper())
        for lang, letters in LETTERS_BY_LANGUAGE.items()
        for seed in range(100, 130)
    ]
    predictions_df = identify_language(
        make_df("lang string, text string", *rows), model
    )
    assert model.languages == ["east", "north", "south", "tiny"]
    assert predictions_df.filter(
        "lang_pred = lang AND score BETWEEN 0.99 AND 1"
    ).count() == len(rows)


def test_long_texts_are_not_truncated(model):
    text = f"{random_text(40_000, 1, LETTERS_BY_LANGUAGE['north'])} {random_text(80_000, 2, LETTERS_BY_LANGUAGE['south'])}"
    assert collect_sorted(identify_language(documents(text), model), "lang_pred") == [
        ("south",)
    ]


def test_texts_without_letters_are_undetermined_and_colliding_columns_are_replaced(
    model,
):
    docs = documents(None, "", " \n", "12 ?! 😀", "12 ?! 😀").selectExpr(
        "text", "'old' AS score"
    )
    assert (
        collect_sorted(
            identify_language(docs, model), "lang_pred", "score", "bits_per_byte"
        )
        == [("und", 0.0, None)] * 5
    )


def test_filter_drops_noise_and_unselected_languages(model):
    docs = documents(
        random_text(30, 50, LETTERS_BY_LANGUAGE["north"]),
        random_text(30, 50, LETTERS_BY_LANGUAGE["east"]),
        random_text(30, 50, "qwxyz"),
        None,
    )
    assert collect_sorted(filter_by_language(docs, model), "doc_id") == [(0,), (1,)]
    assert collect_sorted(
        filter_by_language(docs, model, languages=["east"])
    ) == collect_sorted(docs.filter("doc_id = 1"))


def test_ties_resolve_to_first_label_in_sort_order():
    tied_model = fit_language_identifier(
        make_df(
            "lang string, text string", ("b", random_text(40)), ("a", random_text(40))
        )
    )
    assert collect_sorted(
        identify_language(documents(random_text(40)), tied_model), "lang_pred", "score"
    ) == [("a", pytest.approx(0.5))]


def test_handles_empty_input_and_rejects_oversized_model(model):
    empty_model = fit_language_identifier(labelled_docs().limit(0))
    assert collect_sorted(
        identify_language(documents("some text"), empty_model), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert identify_language(documents(), model).collect() == []
    with pytest.raises(ConfigError):
        fit_language_identifier(labelled_docs(), max_model_bytes=1000)
