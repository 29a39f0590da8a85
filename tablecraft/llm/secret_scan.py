"""Detect and redact credentials using regex rules and formats learned from examples.

Rules require a keyword or a known pattern. A learned format can also detect a credential with no surrounding
context, provided similar credentials have been labelled, either manually or by the rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, length

from tablecraft.llm.arrays import to_byte_buffer
from tablecraft.llm.frames import (
    apply_in_chunks,
    sample_per_label,
    text_or_empty,
    to_valid_utf8,
)
from tablecraft.llm.grammar import ALPHABET, ProbabilisticAutomaton

# Each rule is (kind, regex, minimum secret length). The last capture group of the regex is the secret.
SECRET_RULES = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 18),
    ("hex", r"([0-9a-f]{16,})", 16),
)
LEARNED_KIND = "learned"
ORDINARY_LABEL = "ordinary"
MIN_CANDIDATE_CHARS = 12
MAX_EXAMPLE_CHARS = 256

_SPANS_SCHEMA = "array<struct<kind string, start int, end int, format string, bits double, lead_chars int>>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "format": pa.string(),
        "bits": pa.float64(),
        "lead_chars": pa.int32(),
    }
)
_CANDIDATE_PATTERN = f"[{re.escape(ALPHABET)}]{{{MIN_CANDIDATE_CHARS},}}"
_ALPHABET_MASK = np.isin(np.arange(256), list(ALPHABET.encode()))
_BACKGROUND_NOVELTY_RATE = 0.25
_MAX_FORMATS = 256


class SecretSpan(NamedTuple):
    kind: str
    start: int
    end: int
    format: str | None = None
    bits: float | None = None
    lead_chars: int = 0


@dataclass(frozen=True)
class SecretFormat:
    name: str
    automaton: ProbabilisticAutomaton
    min_chars: int


@dataclass(frozen=True)
class SecretScanner:
    """Scanner that applies the regex rules and any learned formats.

    A format matches when its log2 likelihood ratio against the ``ordinary`` background model is at least ``min_bits``.
    """

    formats: tuple[SecretFormat, ...] = ()
    ordinary: ProbabilisticAutomaton | None = None
    min_bits: float = 20.0

    def scan(self, texts: pa.Array) -> list[list[SecretSpan]]:
        """Return each text's secret spans sorted by start offset, with ties in rule order and learned formats last."""
        spans_by_row = [[] for _ in range(len(texts))]
        for row, span in (*_find_rule_matches(texts), *self._format_matches(texts)):
            spans_by_row[row].append(span)
        return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]

    def _format_matches(self, texts: pa.Array) -> Iterator[tuple[int, SecretSpan]]:
        if not self.formats:
            return
        data, offsets = to_byte_buffer(texts)
        starts, ends = _find_candidate_spans(data, offsets)
        scores = np.full((len(self.formats), len(starts)), -np.inf)
        for format_idx, secret_format in enumerate(self.formats):
            is_long_enough = ends - starts >= secret_format.min_chars
            scores[format_idx, is_long_enough] = (
                secret_format.automaton.log2_likelihood(
                    data, starts[is_long_enough], ends[is_long_enough]
                )
            )
        scores -= self.ordinary.log2_likelihood(data, starts, ends)
        continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
        for match_idx in np.flatnonzero(scores.max(axis=0) >= self.min_bits):
            row = np.searchsorted(offsets, starts[match_idx], "right") - 1
            byte_offsets = np.array([offsets[row], starts[match_idx], ends[match_idx]])
            text_start, start, end = (
                byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            ).tolist()
            best_idx = scores[:, match_idx].argmax()
            yield row, SecretSpan(
                LEARNED_KIND,
                start - text_start,
                end - text_start,
                self.formats[best_idx].name,
                float(scores[best_idx, match_idx]),
            )


def extract_training_examples(
    docs: DataFrame, *, text_column: str = "text"
) -> DataFrame:
    """Extract training examples for :func:`fit_secret_scanner` from an unlabelled corpus.

    Each rule match becomes a ``value`` with the rule's kind as its ``label``. Each text with no matches contributes
    its middle candidate token, labelled ``ordinary``.
    """
    examples = apply_in_chunks(
        _extract_examples,
        text_or_empty(text_column),
        "array<struct<label string, value string>>",
    )
    return docs.select(examples.alias("examples")).select(inline("examples"))


def fit_secret_scanner(
    examples: DataFrame,
    *,
    examples_per_label: int = 2000,
    min_examples: int = 20,
    min_bits: float = 20.0,
) -> SecretScanner:
    """Learn a format for each ``label`` from up to ``examples_per_label`` distinct ``value`` entries.

    The ``ordinary`` label marks non-secret tokens; if there are none, formats are scored against random characters.
    Labels with fewer than ``min_examples`` examples are skipped, as that is too few to distinguish automaton states.
    Null labels, null values and values longer than 256 characters are ignored.
    """
    valid_df = examples.filter(length("value") <= MAX_EXAMPLE_CHARS)
    values_by_label = sample_per_label(valid_df, examples_per_label, _MAX_FORMATS)
    tokens_by_label = {
        label: re.findall(_CANDIDATE_PATTERN, " ".join(values))
        for label, values in values_by_label.items()
    }
    background_model = ProbabilisticAutomaton(
        tokens_by_label.pop(ORDINARY_LABEL, []), min_novelty=_BACKGROUND_NOVELTY_RATE
    )
    formats = tuple(
        SecretFormat(label, ProbabilisticAutomaton(tokens), min(map(len, tokens)))
        for label, tokens in tokens_by_label.items()
        if len(tokens) >= max(min_examples, 1)
    )
    return SecretScanner(formats, background_model, min_bits)


def find_secrets(
    docs: DataFrame, scanner: SecretScanner, *, text_column: str = "text"
) -> DataFrame:
    """Add or replace a ``secrets`` column of spans with ``kind``, ``start`` and exclusive ``end`` in code points.

    Each rule returns its leftmost non-overlapping matches. In addition, every maximal run of 12 or more letters,
    digits or ``+/_-`` is a candidate, scored against each format whose minimum length it meets. If the best
    ``format`` outscores the background model by enough ``bits``, the run is reported with kind ``learned``. Spans of
    different kinds may overlap. Null texts have no spans. All rows and other columns are preserved.

    A span covers only the secret. The full match starts ``lead_chars`` earlier, at the keyword of an assignment.
    """
    spans = apply_in_chunks(
        lambda texts: pa.array(scanner.scan(texts), pa.list_(_SPAN_ARROW_TYPE)),
        text_or_empty(text_column),
        _SPANS_SCHEMA,
    )
    return docs.withColumn("secrets", spans)


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner,
    *,
    placeholder: str = "<SECRET>",
    text_column: str = "text",
) -> DataFrame:
    """Replace the spans from :func:`find_secrets` with a placeholder, merging overlapping or adjacent spans.

    All rows are preserved. Null texts and texts without secrets are left unchanged.
    """

    def redact(texts: pa.Array) -> pa.Array:
        spans_by_row = scanner.scan(texts.fill_null(""))
        redacted_texts = [
            _redact_text(texts[row].as_py(), spans, placeholder)
            for row, spans in enumerate(spans_by_row)
            if spans
        ]
        return pc.replace_with_mask(
            texts,
            pa.array(map(bool, spans_by_row), pa.bool_()),
            pa.array(redacted_texts, texts.type),
        )

    return docs.withColumn(
        text_column, apply_in_chunks(redact, to_valid_utf8(text_column), "string")
    )


def _find_rule_matches(texts: pa.Array) -> Iterator[tuple[int, SecretSpan]]:
    for kind, pattern, min_chars in SECRET_RULES:
        regex = re.compile(pattern, re.ASCII)
        # Prefilter with Arrow: it finds the few matching texts much faster, but does not return match offsets.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in regex.finditer(texts[row].as_py()):
                start, end = match.span(regex.groups)
                if end - start >= min_chars:
                    yield row, SecretSpan(
                        kind, start, end, lead_chars=start - match.start()
                    )


def _find_candidate_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of long runs of credential characters. Runs never cross text boundaries."""
    in_alphabet = _ALPHABET_MASK[data]
    continues_run = np.zeros(len(data) + 1, bool)
    continues_run[1:-1] = in_alphabet[1:] & in_alphabet[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(in_alphabet & ~continues_run[:-1])
    ends = np.flatnonzero(in_alphabet & ~continues_run[1:]) + 1
    is_long_enough = ends - starts >= MIN_CANDIDATE_CHARS
    return starts[is_long_enough], ends[is_long_enough]


def _extract_examples(texts: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffer(texts)
    starts, ends = _find_candidate_spans(data, offsets)
    candidate_offsets = np.searchsorted(starts, offsets)
    examples = [[] for _ in range(len(texts))]
    for row, spans in enumerate(SecretScanner().scan(texts)):
        if spans:
            text = texts[row].as_py()
            examples[row] = [(span.kind, text[span.start : span.end]) for span in spans]
        elif candidate_offsets[row] < candidate_offsets[row + 1]:
            middle_idx = (candidate_offsets[row] + candidate_offsets[row + 1]) // 2
            examples[row] = [
                (
                    ORDINARY_LABEL,
                    data[starts[middle_idx] : ends[middle_idx]].tobytes().decode(),
                )
            ]
    return pa.array(
        examples, pa.list_(pa.struct({"label": pa.string(), "value": pa.string()}))
    )


def _redact_text(text: str, spans: list[SecretSpan], placeholder: str) -> str:
    segments = [text[: spans[0].start]]
    redacted_end = spans[0].end
    for span in spans[1:]:
        if span.start > redacted_end:
            segments.append(text[redacted_end : span.start])
        redacted_end = max(redacted_end, span.end)
    return placeholder.join([*segments, text[redacted_end:]])
