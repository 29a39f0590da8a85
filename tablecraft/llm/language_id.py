"""Language identification using Ziv-Merhav cross-parsing to estimate cross-entropy."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from tablecraft.errors import ConfigError
from tablecraft.llm.arrays import to_byte_buffer, records
from tablecraft.llm.frames import (
    column,
    apply_in_chunks,
    sample_per_label,
    text_or_empty,
    with_struct_fields,
)
from tablecraft.llm.suffix_automaton import SuffixAutomaton
from tablecraft.session import make_unique_name

UNDETERMINED_LANGUAGE = "und"
LETTER_PATTERN = r"\p{L}"
NOISE_BITS_PER_BYTE = 6.0

_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"
_MAX_LANGUAGES = 1000
_END_OF_TEXT = 0xFF
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte > 0x7F or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)


class LanguageIdentifier:
    """Language classifier with one suffix automaton per language, built from that language's reference text."""

    def __init__(
        self, automata: Mapping[str, SuffixAutomaton], reference_sizes: Sequence[int]
    ):
        self.languages = list(automata)
        self._automata = list(automata.values())
        # A phrase costs a pointer into the reference text or one literal byte, which normalizes for reference size.
        self._phrase_bits = np.log2(np.array(reference_sizes) + 256)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        data, offsets = _normalize_texts(texts)
        sizes = np.diff(offsets) - 1
        bits = np.full((len(self.languages) + 1, len(texts)), np.inf)
        for i, automaton in enumerate(self._automata):
            phrase_counts = (
                np.diff(
                    np.searchsorted(
                        np.flatnonzero(automaton.phrase_starts(data)), offsets
                    )
                )
                - 1
            )
            bits[i] = phrase_counts * self._phrase_bits[i]
        min_bits = bits.min(axis=0)
        log_evidence = np.logaddexp2(
            np.logaddexp2.reduce(-bits, axis=0), -NOISE_BITS_PER_BYTE * sizes
        )
        has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_determined = has_letter & bool(self.languages)
        label_indices = np.where(
            is_determined, bits.argmin(axis=0), len(self.languages)
        )
        return records(
            lang_pred=pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(
                label_indices
            ),
            score=np.where(is_determined, np.exp2(-min_bits - log_evidence), 0.0),
            bits_per_byte=pa.array(min_bits / sizes, mask=~is_determined),
        )


def fit_language_identifier(
    labelled_docs: DataFrame,
    *,
    label_column: str = "lang",
    text_column: str = "text",
    rows_per_language: int = 100,
    passage_chars: int = 400,
    max_model_bytes: int = 512 << 20,
) -> LanguageIdentifier:
    """Fit a language identifier on up to ``rows_per_language`` passages per non-null label.

    Each text provides one passage, at an offset derived from its hash. Passages without a letter are skipped, and
    duplicates count once. Raises ``ConfigError`` if the model exceeds ``max_model_bytes``.
    """
    text = text_or_empty(text_column)
    start = pmod(xxhash64(text), greatest(length(text) - passage_chars + 1, lit(1)))
    passages = labelled_docs.select(
        column(label_column).cast("string").alias("label"),
        explode(array(substring(text, start.cast("int") + 1, passage_chars))).alias(
            "value"
        ),
    )
    samples_by_label = sample_per_label(
        passages.filter(col("value").rlike(LETTER_PATTERN)),
        rows_per_language,
        _MAX_LANGUAGES,
    )
    reference_texts = {
        label: _normalize_texts(pa.array([" ".join(samples)]))[0][:-1].tobytes()
        for label, samples in samples_by_label.items()
    }
    automata = {}
    for language, reference_text in reference_texts.items():
        automata[language] = SuffixAutomaton(reference_text)
        if (
            sum(automaton.table.nbytes for automaton in automata.values())
            > max_model_bytes
        ):
            raise ConfigError(
                f"the automata of {len(samples_by_label)} languages are too large; take fewer rows of each"
            )
    return LanguageIdentifier(
        automata, [len(reference_text) for reference_text in reference_texts.values()]
    )


def identify_language(
    docs: DataFrame, model: LanguageIdentifier, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the language whose phrases encode the whole text in the fewest bits.

    Case is ignored, and each run of non-letter ASCII characters counts as one space. ``bits_per_byte`` is the
    predicted language's cross-entropy. ``score`` is its posterior probability over all languages and a noise model,
    so it is low for texts that are ambiguous or in an unknown language. Ties go to the label that sorts first.

    A text that is null or has no letters is labelled ``und`` with score 0, as is every text if the model has no
    languages. All rows and other columns are preserved, but columns named like the output columns are overwritten.
    """
    return with_struct_fields(
        docs,
        apply_in_chunks(model.predict, text_or_empty(text_column), _PREDICTION_SCHEMA),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageIdentifier,
    *,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return, unchanged, the rows predicted as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all languages in the model.
    """
    prediction_column = make_unique_name("_language")
    is_target_language = col(prediction_column)["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    predictions = docs.withColumn(
        prediction_column,
        apply_in_chunks(model.predict, text_or_empty(text_column), _PREDICTION_SCHEMA),
    )
    return predictions.filter(
        is_target_language & (col(prediction_column)["score"] >= min_score)
    ).drop(prediction_column)


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts to lowercase words delimited by single spaces, and return the byte buffer and offsets.

    Each text is terminated by a sentinel byte that never occurs in UTF-8.
    """
    prefix, suffix, separator = (
        pa.scalar(raw, pa.large_binary())
        for raw in (b" ", bytes([ord(" "), _END_OF_TEXT]), b"")
    )
    data, _ = to_byte_buffer(
        pc.binary_join_element_wise(
            prefix, pc.utf8_lower(texts).cast(pa.large_binary()), suffix, separator
        )
    )
    data = _BYTE_NORMALIZATION_TABLE[data]
    is_letter = data != ord(" ")
    data = data[np.append(True, is_letter[1:] | is_letter[:-1])]
    return data, np.append(0, np.flatnonzero(data == _END_OF_TEXT) + 1)
