"""Document scoring with a GRU language model trained on the corpus itself.

The output distribution has three factors: P(class | history) * P(symbol | class, history) * P(word | symbol). Each
frequent word has a dedicated symbol. All other words are bucketed into shared symbols by prefix, and split their
symbol's probability by exact add-one counts. This keeps the network's size fixed, while the unbounded vocabulary
is stored in a table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tablecraft.llm.arrays import (
    EncodedWords,
    iter_chunks,
    build_list_array,
    to_byte_buffer,
    records,
)
from tablecraft.llm.frames import apply_in_chunks, stored, text_or_empty
from tablecraft.llm.gru import END, Architecture, Network, Trainer
from tablecraft.session import make_unique_name

_NUM_SHARED_SYMBOLS = 127
_MAX_LEXICON_WORD_BYTES = 64
_STREAM_BYTES = 16 << 20


@dataclass(frozen=True)
class Lexicon:
    """Counts held in memory by each task: the ``listed`` words by descending count, and each symbol's add-one mass.

    Symbol 0 is end-of-text, followed by the shared symbols and then the dedicated symbols of the most frequent words.
    """

    listed: pa.Array
    counts: np.ndarray
    masses: np.ndarray

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and count of each distinct word. The count is 0 for words not in the lexicon."""
        indices = pc.index_in(self.listed, words).fill_null(len(words)).to_numpy()
        counts = np.zeros(len(words) + 1, np.int64)
        counts[indices] = self.counts
        symbols = np.append(_get_shared_symbols(words), END).astype(np.int32)
        dedicated_symbols = np.arange(1 + _NUM_SHARED_SYMBOLS, len(self.masses))
        symbols[indices[: len(dedicated_symbols)]] = dedicated_symbols
        return symbols[:-1], counts[:-1]


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, plus the ``word`` and ``count`` of every training word, persisted in shared storage."""

    architecture: Architecture
    weights: np.ndarray
    lexicon: Lexicon
    word_counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int


def fit_language_model(
    docs: DataFrame,
    *,
    text_column: str = "text",
    hidden: int = 16,
    network_words: int = 896,
    listed_words: int = 1 << 18,
    averagings: int = 4,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> LanguageModel:
    """Count all tokens in the corpus and train the network on it for one epoch.

    Texts are split on ASCII whitespace, with A-Z lowercased, and each gets one end-of-text token; null is treated as
    an empty text. The epoch has ``averagings`` rounds of parameter averaging. In each round, every task trains on its
    partition from the same starting weights, and the results are averaged, weighted by token count. The weights
    therefore depend slightly on the input partitioning, but not on task retries. Tasks hold the counts of up to
    ``listed_words`` words in memory, which only serves to reduce shuffling. For empty input, the model is uniform
    over its symbols.
    """
    texts = docs.select(text_or_empty(text_column).alias("text"))
    n_texts = texts.count()
    partial_counts = texts.mapInArrow(
        _count_words, "word string, symbol int, count long"
    )
    word_counts = stored(
        partial_counts.groupBy("word", "symbol").agg(F.sum("count").alias("count")),
        "word_counts",
    )
    lexicon, n_words, n_distinct = _build_lexicon(
        word_counts, n_texts, network_words, max(listed_words, network_words)
    )

    architecture = Architecture.for_frequencies(lexicon.masses, hidden)
    weights = architecture.initial_weights(lexicon.masses, seed)
    for round_index in range(averagings):
        decayed_rate = learning_rate * (1 - round_index / averagings)
        train_fn = partial(
            _train_partition,
            lexicon=lexicon,
            architecture=architecture,
            weights=weights,
            learning_rate=decayed_rate,
        )
        averaged_weights = (
            texts.filter(pmod(xxhash64("text"), lit(averagings)) == round_index)
            .mapInArrow(train_fn, "place long, weight float, tokens long")
            .groupBy("place")
            .agg(expr("float(sum(double(weight) * tokens) / sum(tokens)) AS weight"))
            .toArrow()
        )
        if len(averaged_weights):
            weights = averaged_weights.sort_by("place")["weight"].to_numpy()
    totals = (n_texts, n_words + n_texts, n_distinct + (n_texts > 0))
    return LanguageModel(
        architecture, weights, lexicon, word_counts.drop("symbol"), *totals
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Replace the text column with score columns. Other columns are preserved unless an output column overwrites them.

    ``score`` is the log10 probability of the text's ``n_tokens`` tokens, each conditioned on all preceding tokens.
    ``base_score`` is the same under the add-one unigram model, so their difference measures the gain from context.
    ``n_known`` counts the tokens seen in training; all out-of-vocabulary words count as the same event. A null or
    blank text has only the end-of-text token. No id column is required, and duplicate rows are preserved.
    """
    stats_column = make_unique_name("_found")
    row_id_column = make_unique_name("_row")
    score_fn = partial(
        _score_texts,
        lexicon=model.lexicon,
        architecture=model.architecture,
        weights=model.weights,
    )
    stats_schema = "n_tokens long, n_listed long, log_counts double, log_shares double, unlisted array<string>"
    scored = docs.withColumn(
        stats_column,
        apply_in_chunks(
            score_fn, text_or_empty(text_column), stats_schema, _STREAM_BYTES
        ),
    )
    scored = stored(
        scored.drop(text_column).withColumn(
            row_id_column, monotonically_increasing_id()
        ),
        "scores",
    )
    rare_word_stats = (
        scored.select(row_id_column, explode(f"{stats_column}.unlisted").alias("word"))
        .join(model.word_counts, "word")
        .groupBy(row_id_column)
        .agg(
            count("*").alias(f"{row_id_column}_known"),
            F.sum(log10(col("count") + 1)).alias(f"{row_id_column}_log_counts"),
        )
    )
    n_tokens = col(stats_column)["n_tokens"]
    log_counts = col(stats_column)["log_counts"] + coalesce(
        f"{row_id_column}_log_counts", lit(0.0)
    )
    output_columns = {
        "n_tokens": n_tokens,
        "n_known": col(stats_column)["n_listed"]
        + coalesce(f"{row_id_column}_known", lit(0))
        + int(model.n_texts > 0),
        "base_score": log_counts
        - n_tokens * math.log10(model.n_tokens + model.n_distinct + 1),
        "score": log_counts + col(stats_column)["log_shares"],
    }
    return (
        scored.drop(*output_columns)
        .join(rare_word_stats, row_id_column, "left")
        .withColumns(output_columns)
        .drop(stats_column, *rare_word_stats.columns)
    )


def _get_shared_symbols(words: pa.Array) -> np.ndarray:
    """Map each word to a shared symbol by hashing its first two bytes."""
    data, offsets = to_byte_buffer(words)
    first_byte = data[offsets[:-1]]
    second_byte = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
    return 1 + (first_byte.astype(np.int32) * 31 + second_byte) % _NUM_SHARED_SYMBOLS


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in map(EncodedWords.of, iter_chunks(batch["text"], _STREAM_BYTES)):
            counts = np.bincount(words.codes, minlength=len(words.distinct))
            yield pa.record_batch(
                {
                    "word": words.distinct,
                    "symbol": _get_shared_symbols(words.distinct),
                    "count": counts,
                }
            )


def _build_lexicon(
    word_counts: DataFrame, n_texts: int, network_words: int, listed_words: int
) -> tuple[Lexicon, int, int]:
    """Return the lexicon, the total word count and the distinct word count.

    A histogram of log-frequency buckets gives the cutoff above which there are few enough words to collect.
    """
    bucketed = word_counts.withColumn("level", floor(log2("count") * 8))
    histogram = (
        bucketed.groupBy("symbol", "level").agg(count("*"), F.sum("count")).toArrow()
    )
    symbols, buckets, distinct_counts, total_counts = (
        values.to_numpy() for values in histogram.columns
    )
    n_at_or_above = np.cumsum(np.bincount(buckets, distinct_counts)[::-1])[::-1]
    lexicon_filter = f"level >= {(n_at_or_above > listed_words).sum()} AND octet_length(word) <= {_MAX_LEXICON_WORD_BYTES}"
    top_words = (
        bucketed.filter(lexicon_filter)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    counts = top_words["count"].to_numpy()

    dedicated_masses = counts[:network_words] + 1.0
    masses = 1.0 + np.bincount(
        symbols, total_counts + distinct_counts, 1 + _NUM_SHARED_SYMBOLS
    )
    masses -= np.bincount(
        top_words["symbol"].to_numpy()[:network_words], dedicated_masses, len(masses)
    )
    masses[END] = n_texts + 1
    lexicon = Lexicon(
        top_words["word"].combine_chunks(), counts, np.append(masses, dedicated_masses)
    )
    return lexicon, int(total_counts.sum()), int(distinct_counts.sum())


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    lexicon: Lexicon,
    architecture: Architecture,
    weights: np.ndarray,
    learning_rate: float,
) -> Iterator[pa.RecordBatch]:
    trainer = Trainer(Network(architecture, weights), learning_rate)
    n_tokens = 0
    for batch in batches:
        encoded_chunks = map(EncodedWords.of, iter_chunks(batch["text"]))
        stream = np.concatenate(
            [
                words.padded(lexicon.look_up(words.distinct)[0], 1)[0]
                for words in encoded_chunks
            ]
        )
        trainer.learn(stream)
        n_tokens += len(stream)
    if n_tokens:
        indices = np.arange(len(weights))
        yield pa.record_batch(
            {
                "place": indices,
                "weight": trainer.network.flat,
                "tokens": np.full(len(indices), n_tokens),
            }
        )


def _score_texts(
    texts: pa.Array, lexicon: Lexicon, architecture: Architecture, weights: np.ndarray
) -> pa.StructArray:
    """Return each text's partial scores, and the words missing from the lexicon, whose counts must be joined in later.

    A token's probability is its add-one count times a share: its symbol's probability divided by the symbol's mass.
    """
    streams, log_counts, unlisted = [], [], []
    for words in map(EncodedWords.of, iter_chunks(texts)):
        symbols, counts = lexicon.look_up(words.distinct)
        streams.append(words.padded(symbols, 1)[0])
        token_log_counts, offsets = words.padded(np.log10(counts + 1), 1)
        log_counts.append(
            np.add.reduceat(token_log_counts, offsets[:-1])
            + math.log10(lexicon.masses[END])
        )
        unlisted_positions = np.flatnonzero((counts == 0)[words.codes])
        unlisted.append(
            build_list_array(
                words.distinct.take(words.codes[unlisted_positions]),
                np.searchsorted(unlisted_positions, words.offsets),
            )
        )
    stream = np.concatenate(streams)
    unlisted = pa.concat_arrays(unlisted)
    offsets = np.append(0, np.flatnonzero(stream == END) + 1)
    log_shares = (
        Network(architecture, weights).log_probabilities(stream)
        - np.log(lexicon.masses)[stream]
    )
    return records(
        n_tokens=np.diff(offsets),
        n_listed=np.diff(offsets) - 1 - unlisted.value_lengths().to_numpy(),
        log_counts=np.concatenate(log_counts),
        log_shares=np.add.reduceat(log_shares, offsets[:-1]) / math.log(10),
        unlisted=unlisted,
    )
