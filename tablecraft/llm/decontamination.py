"""Detect and remove benchmark contamination in training text using only native Spark expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    translate,
    when,
    xxhash64,
    zip_with,
)

from tablecraft.errors import ConfigError
from tablecraft.llm.frames import (
    broadcast_if_small,
    column,
    row_key,
    stored,
    text_or_empty,
)
from tablecraft.session import make_unique_name

WINDOW_WORDS = 10
BROADCAST_BYTES = 128 << 20

# Every non-alphanumeric ASCII character is a word separator. They are listed individually because Java regex
# matches single characters in a class with one table lookup, but checks ranges sequentially.
_SEPARATOR_CHARS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATOR_CHARS}]+"
_SEPARATOR_PATTERN = f"[{_SEPARATOR_CHARS}]*"
_BYTES_PER_ENTRY = 128


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Flag the words in each document that match a word n-gram (window) of a benchmark item.

    ``benchmark`` must have the columns ``item_id`` and ``text``. Text is split into words on ASCII punctuation,
    whitespace and control characters, and A-Z is lowercased. A window is ``window_words`` consecutive words of an
    item; a shorter item forms a single window. Window hashes are broadcast and looked up at every document
    position, and each match is verified against the words to rule out hash collisions. If the windows exceed
    ``broadcast_bytes``, a shuffle join is used instead, with the same result.

    Adds ``n_words``, ``n_hit``, ``item_ids`` (distinct, as sorted strings), ``spans`` (runs of matched words, as
    zero-based word offsets ``start`` and exclusive ``end``) and ``contaminated``, replacing any existing columns
    with these names. All rows are preserved, including those with null or duplicate ids. Null text is treated as
    empty in both inputs, and a null item id is reported as an empty string.
    """
    text = text_or_empty(text_column)
    key_col = make_unique_name("_key")
    result_col = make_unique_name("_found")
    matches = _find_window_matches(
        docs, benchmark, window_words, id_column, text_column, broadcast_bytes
    )
    matches = _aggregate_matches(matches).select(
        col("key").alias(key_col),
        struct("n_hit", "item_ids", "spans").alias(result_col),
    )
    output_columns = {
        "n_hit": coalesce(f"{result_col}.n_hit", lit(0)),
        "item_ids": coalesce(f"{result_col}.item_ids", array()),
        "spans": coalesce(f"{result_col}.spans", array()),
        "contaminated": col(result_col).isNotNull(),
    }
    doc_columns = {
        key_col: row_key(id_column, text),
        "n_words": regexp_count(text, lit(_WORD_PATTERN)).cast("long"),
    }
    return (
        docs.withColumns(doc_columns)
        .join(matches, key_col, "left")
        .withColumns(output_columns)
        .drop(key_col, result_col)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags and return the rest unchanged."""
    key_col = make_unique_name("_key")
    matches = _find_window_matches(
        docs, benchmark, window_words, id_column, text_column, broadcast_bytes
    )
    contaminated_keys = broadcast_if_small(
        stored(matches.select(col("key").alias(key_col)).distinct(), "contaminated")
    )
    keyed_docs = docs.withColumn(
        key_col, row_key(id_column, text_or_empty(text_column))
    )
    return keyed_docs.join(contaminated_keys, key_col, "left_anti").drop(key_col)


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove each word that :func:`find_contamination` flags, along with its trailing separators.

    All rows and all other content are preserved, including null text. Words that become adjacent after a removal
    are not rescanned.
    """
    text = text_or_empty(text_column)
    key_col, spans_col, tokens_col = (
        make_unique_name(name) for name in ("_key", "_spans", "_pieces")
    )
    matches = _aggregate_matches(
        _find_window_matches(
            docs, benchmark, window_words, id_column, text_column, broadcast_bytes
        )
    )
    has_match = col(spans_col).isNotNull()
    clean_segments = zip_with(
        array_prepend(f"{spans_col}.end", 0),
        array_append(f"{spans_col}.start", size(tokens_col)),
        lambda start, end: array_join(F.slice(tokens_col, start + 1, end - start), ""),
    )
    clean_text = concat(
        regexp_extract(text, f"^{_SEPARATOR_PATTERN}", 0),
        array_join(clean_segments, ""),
    )
    return (
        docs.withColumn(key_col, row_key(id_column, text))
        .join(matches.select("key", "spans").toDF(key_col, spans_col), key_col, "left")
        .withColumn(
            tokens_col,
            when(
                has_match,
                regexp_extract_all(text, lit(_WORD_PATTERN + _SEPARATOR_PATTERN), 0),
            ),
        )
        .withColumn(
            text_column, when(has_match, clean_text).otherwise(column(text_column))
        )
        .drop(key_col, spans_col, tokens_col)
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(
        translate(text, string.ascii_uppercase, string.ascii_lowercase),
        lit(_WORD_PATTERN),
        0,
    )


def _find_window_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    id_column: str,
    text_column: str,
    broadcast_bytes: int,
) -> DataFrame:
    """Return one row per verified window match, with the document ``key``, ``start``, ``length`` and ``item_ids``."""
    benchmark_windows = _extract_benchmark_windows(benchmark, window_words)
    [(estimated_bytes, lengths)] = benchmark_windows.selectExpr(
        f"coalesce(sum(octet_length(window) + octet_length(item_id) + {_BYTES_PER_ENTRY}), 0)",
        "collect_set(length)",
    ).collect()
    can_broadcast = estimated_bytes <= broadcast_bytes
    windows_by_hash = _group_windows_by_hash(benchmark_windows).hint(
        "broadcast" if can_broadcast else "merge"
    )

    text = text_or_empty(text_column)
    positions = docs.select(
        row_key(id_column, text).alias("key"), _words(text).alias("words")
    )
    positions = positions.selectExpr("*", "explode(sequence(0, size(words))) AS start")
    if can_broadcast and len(lengths) > 1:
        # Each distinct window length would cost one lookup per word, so only try the lengths of windows starting with that word.
        first_words = benchmark_windows.groupBy("opener").agg(
            collect_set("length").alias("lengths")
        )
        positions = positions.join(
            broadcast(first_words), expr("get(words, start) = opener")
        )
        candidate_lengths = col("lengths")
    else:
        candidate_lengths = lit(lengths or [window_words])
    return (
        positions.withColumn("length", explode(candidate_lengths))
        .filter("start + length <= size(words)")
        .selectExpr(
            "key", "start", "length", "slice(words, start + 1, length) AS window"
        )
        .join(windows_by_hash, xxhash64("window") == col("hash"))
        .selectExpr(
            "key",
            "start",
            "length",
            "items_by_window[array_join(window, ' ')] AS item_ids",
        )
        .filter("item_ids IS NOT NULL")
    )


def _extract_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per ``window`` of each item, with its ``hash``, ``length`` and first word (``opener``)."""
    if window_words < 1:
        raise ConfigError("a window needs at least one word")
    return (
        benchmark.select(
            text_or_empty("item_id").alias("item_id"),
            _words(text_or_empty("text")).alias("words"),
        )
        .filter("size(words) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(1, size(words) - {window_words - 1}))) AS first",
        )
        .selectExpr("item_id", f"slice(words, first, {window_words}) AS words")
        .selectExpr(
            *("item_id", "xxhash64(words) AS hash", "size(words) AS length"),
            *("words[0] AS opener", "array_join(words, ' ') AS window"),
        )
    )


def _group_windows_by_hash(windows: DataFrame) -> DataFrame:
    """Return one row per ``hash``, with a map from each of its windows to the ids of the items containing it."""
    return (
        windows.groupBy("hash", "window")
        .agg(collect_set("item_id").alias("item_ids"))
        .groupBy("hash")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(window, item_ids))) AS items_by_window"
            )
        )
    )


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    """Aggregate matches by ``key`` into ``n_hit``, ``item_ids`` and ``spans``."""
    span_starts = "filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1)"
    span_ends = "filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1)"
    return (
        matches.groupBy("key")
        .agg(
            expr(
                "sort_array(array_distinct(flatten(collect_set(sequence(start, start + length - 1))))) AS hit"
            ),
            expr(
                "sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"
            ),
        )
        .selectExpr(
            *("key", "bigint(size(hit)) AS n_hit", "item_ids"),
            f"zip_with({span_starts}, {span_ends}, (first, last) -> named_struct('start', first, 'end', last + 1)) AS spans",
        )
    )
