"""Tests for benchmark decontamination, checked against a brute-force reference."""

import random

import pytest

from tablecraft.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.helpers import make_df, sort_rows, get_physical_plan, collect_sorted
from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_text, tokenize_words

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark(*items):
    return make_df("item_id long, text string", *items)


def brute_force_contamination(text, items, ngram_size):
    words = tokenize_words(text, WORD_PATTERN)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text, WORD_PATTERN)
        length = min(ngram_size, len(item_words))
        ngrams = [
            item_words[start : start + length]
            for start in range(len(item_words) - length + 1)
            if length
        ]
        for start in range(len(words)):
            if words[start : start + length] in ngrams:
                hit_positions.update(range(start, start + length))
                item_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        len(hit_positions),
        sorted(item_ids),
        bool(hit_positions),
        sorted(hit_positions),
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_contamination_matches_brute_force(broadcast_bytes):
    rng = random.Random(0)

    def make_text(num_words):
        return "".join(
            rng.choice("aBbéÉ7") + rng.choice([" ", "_", ",\n"])
            for _ in range(num_words)
        )

    items = [(index % 11, make_text(rng.randint(2, 7))) for index in range(14)] + [
        (None, "x"),
        (20, None),
        (21, "?!"),
    ]
    texts = [*EDGE_CASE_TEXTS, *(make_text(rng.randint(1, 60)) for _ in range(80))]
    result_df = find_contamination(
        documents(*texts),
        benchmark(*items),
        window_words=4,
        broadcast_bytes=broadcast_bytes,
    )
    rows = sorted(result_df.collect())
    assert [
        (
            row.n_words,
            row.n_hit,
            row.item_ids,
            row.contaminated,
            [position for span in row.spans for position in range(*span)],
        )
        for row in rows
    ] == [brute_force_contamination(text, items, 4) for text in texts]
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_detects_match_at_end_of_long_text_but_ignores_nine_word_overlap():
    item_text = random_text(14, 1)
    docs_df = documents(
        f"{random_text(100_000)} {item_text.upper()}", " ".join(item_text.split()[:9])
    )
    assert collect_sorted(
        find_contamination(docs_df, benchmark((1, item_text))), "doc_id", "n_hit"
    ) == [(0, 14), (1, 0)]


def test_removal_handles_null_and_duplicate_ids_and_column_name_collisions():
    contaminated_text = "  Keep this: ONE two, three! And that; one two three"
    rows = [
        (1, contaminated_text),
        (1, contaminated_text),
        (1, "one two."),
        (None, "one two three"),
        (None, None),
    ]
    docs_df = make_df("doc_id long, text string", *rows).selectExpr(
        "*", "0 AS key", "0 AS spans", "0 AS n_hit"
    )
    benchmark_df = benchmark((1, "one two three"))
    assert collect_sorted(drop_contaminated(docs_df, benchmark_df)) == [
        (None, None, 0, 0, 0),
        (1, "one two.", 0, 0, 0),
    ]
    assert collect_sorted(
        remove_contaminated_spans(docs_df, benchmark_df), "text", "spans"
    ) == sort_rows(
        (text, 0)
        for text in (
            "  Keep this: And that; ",
            "  Keep this: And that; ",
            "one two.",
            "",
            None,
        )
    )
    assert collect_sorted(find_contamination(docs_df, benchmark_df), "n_hit") == [
        (0,),
        (0,),
        (3,),
        (6,),
        (6,),
    ]


def test_handles_empty_inputs():
    assert collect_sorted(
        find_contamination(documents("a b"), benchmark()), "n_words", "contaminated"
    ) == [(2, False)]
    assert drop_contaminated(documents(), benchmark((1, "a"))).count() == 0
