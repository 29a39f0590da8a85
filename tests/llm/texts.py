"""Synthetic texts and helpers for the corpus operator tests."""

import random
import re
import string

from tests.helpers import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "  Two  WORDS\n",
    "naïve É 😀 漢字 ▁ \x00 \x1c İ",
    "</s> <|endoftext|>",
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(*texts):
    """Create a DataFrame with one row per text and sequential IDs starting at 0."""
    return make_df("doc_id long, text string", *enumerate(texts))


def random_words(n_words, seed=0, letters=string.ascii_lowercase):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n_words)]


def random_text(n_words, seed=0, letters=string.ascii_lowercase):
    return " ".join(random_words(n_words, seed, letters))


def tokenize_words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def brute_force_components(n_nodes, has_edge):
    """Return ``(node, degree, smallest node in its connected component)`` for each node, by brute force."""
    neighbours = [
        [b for b in range(n_nodes) if a != b and has_edge(a, b)] for a in range(n_nodes)
    ]
    roots = {}
    for root in range(n_nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return [(node, len(neighbours[node]), roots[node]) for node in range(n_nodes)]
