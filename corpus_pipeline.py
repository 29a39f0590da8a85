"""Preprocess raw documents into token ids: filter by language, deduplicate, decontaminate, redact and tokenize.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <input folder> <output folder>

Each stage's output is materialized as Parquet in the shared folder and read back by the next stage. The stages
share executors, so those that run Python code use small Arrow batches.

Every stage processes full texts of any length, returns empty output for empty input, and accepts nulls in any
column. All stages but the last return exactly their input columns, regardless of the column names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, xxhash64

from tablecraft.llm.decontamination import drop_contaminated
from tablecraft.llm.frames import (
    SMALL_ARROW_BATCH_CONF,
    stored,
    text_or_empty,
    use_small_arrow_batches,
)
from tablecraft.llm.jaccard import drop_near_duplicates
from tablecraft.llm.jobs import PIECE_MODEL, tokenizer_path
from tablecraft.llm.language_id import (
    LETTER_PATTERN,
    filter_by_language,
    fit_language_identifier,
)
from tablecraft.llm.pieces import encode_pieces, read_pieces
from tablecraft.llm.secret_scan import (
    fit_secret_scanner,
    extract_training_examples,
    redact_secrets,
)
from tablecraft.session import settings, make_unique_name
from tablecraft.sources.parquet import read_input


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is not classified as one of the corpus's labelled languages.

    Texts that are null, empty or contain no letters are dropped. Rows with a null ``lang`` are excluded from
    training but still classified, and duplicate rows are kept or dropped together. If no text is labelled, all
    texts that contain a letter are kept.
    """
    use_small_arrow_batches(spark)
    model = fit_language_identifier(docs)
    return (
        filter_by_language(docs, model)
        if model.languages
        else docs.filter(text_or_empty("text").rlike(LETTER_PATTERN))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate documents, using a Jaccard similarity threshold of 0.8 on five-word shingles.

    Each cluster keeps the document with the lowest id (nulls last), and duplicate rows are reduced to one. A text
    of fewer than five words is a single shingle. Null and blank texts are not clustered, and are deduplicated by
    id and text.
    """
    use_small_arrow_batches(spark)
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept, and null and empty benchmark items match nothing. Duplicate rows are kept or
    dropped together.
    """
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` for the redacted texts.

    No rows are dropped. Overlapping matches are merged into one placeholder. Unchanged texts, including null and
    empty ones, keep their original ``n_chars``.
    """
    use_small_arrow_batches(spark)
    original_hash_col = make_unique_name("_text_hash")
    redacted_df = redact_secrets(
        docs.withColumn(original_hash_col, xxhash64("text")),
        fit_secret_scanner(extract_training_examples(docs)),
    )
    n_chars = when(
        xxhash64("text") == col(original_hash_col), col("n_chars")
    ).otherwise(length("text"))
    return redacted_df.withColumn("n_chars", n_chars).drop(original_hash_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids and verify that they decode to the original text.

    No rows are dropped. Null text yields null ids, and empty text yields an empty array. Existing ``ids``,
    ``n_tokens`` and ``round_trip`` columns are overwritten.
    """
    use_small_arrow_batches(spark)
    return encode_pieces(
        docs, read_pieces(tokenizer_path(PIECE_MODEL)), verify=True
    ).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_credentials),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` input in ``sf_dir`` and return the filtered, tokenized documents."""
    docs = read_input(spark, sf_dir, "documents")
    with settings(spark, SMALL_ARROW_BATCH_CONF):
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "inputs", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokenized documents")
    arguments = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), arguments.inputs).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
