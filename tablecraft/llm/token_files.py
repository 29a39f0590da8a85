"""Read and write token ids as flat binary training files, with Elias-Fano encoded document boundaries.

A corpus is a directory of parts, ordered by ascending document id:

- ``<part>.bin`` holds the concatenated token ids as little-endian unsigned integers, suitable for memory mapping.
- ``<part>.idx`` holds a header, then the document boundaries and document ids as two Elias-Fano sequences.
- ``manifest`` is a Parquet table that lists the parts and the offset of each in the corpus.

Every task attempt writes to a unique file name, and a part only becomes visible through the manifest, which Spark
commits last. Orphan files from lost executors are therefore never read.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from tablecraft.errors import ConfigError
from tablecraft.llm.arrays import (
    iter_bounded_ranges,
    from_byte_buffer,
    iter_chunks,
    get_lengths,
    build_list_array,
    lengths_to_offsets,
)
from tablecraft.llm.elias_fano import EliasFano
from tablecraft.llm.frames import SMALL_ARROW_BATCH_CONF, column, stored, text_or_empty
from tablecraft.llm.tokenizing import TokenizerFile
from tablecraft.session import settings

DOCUMENTS_PER_PART = 100_000

_MAGIC = b"TCTOKS01"
_HEADER = "<8sB"
_TOKENS_PER_BATCH = 1 << 20
_PARTS_PER_GROUP = 1024


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: TokenizerFile,
    *,
    end_id: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    documents_per_part: int = DOCUMENTS_PER_PART,
) -> DataFrame:
    """Tokenize all documents, append ``end_id`` to each, write the corpus to a new directory and return its manifest.

    Executors write the parts through Arrow file systems, so ``folder`` must be on a shared mount or in HDFS, S3
    or GCS. Token ids are stored in two bytes if the vocabulary fits, otherwise four.

    Null texts are treated as empty. Document ids are integers and nulls sort first. Rows with duplicate ids are all
    kept, ordered by text. If a single id has more than ``documents_per_part`` rows, ties are ordered by text hash
    instead and spread across several parts. Other columns are ignored. Empty input produces a corpus with no parts.
    """
    if end_id is not None and not 0 <= end_id < 1 << 31:
        raise ConfigError("the end id must be a non-negative 32-bit integer")
    spark = docs.sparkSession
    folder = _to_absolute_path(folder)
    texts_df = docs.select(
        column(id_column).cast("long").alias("id"),
        text_or_empty(text_column).alias("text"),
    )
    parts_df = (
        _range_partition_by_id(texts_df, documents_per_part)
        .withColumn("part", spark_partition_id())
        .mapInArrow(
            partial(_write_part, folder=folder, tokenizer=tokenizer, end_id=end_id),
            "part int, name string, n_documents long, n_tokens long",
        )
    )
    with settings(spark, SMALL_ARROW_BATCH_CONF):
        written_parts_df = stored(parts_df, "parts")
    _add_start_offsets(written_parts_df).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Read a corpus as ``doc_id``, ``start`` (the token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` is an integer array or, if ``packed`` is set, binary data of little-endian unsigned 32-bit integers.
    """
    folder = _to_absolute_path(folder)
    manifest_df = spark.read.parquet(f"{folder}/manifest")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    parts_df = manifest_df.repartitionByRange(max(manifest_df.count(), 1), "part")
    return parts_df.mapInArrow(
        partial(_read_parts, folder=folder, packed=packed), schema
    )


class TokenPart:
    """Random-access reader for the documents in one part, for use in training data loaders."""

    def __init__(self, folder: str, name: str):
        self._files, root = _resolve_file_system(folder)
        self._path = f"{root}/{name}"
        with self._files.open_input_stream(f"{self._path}.idx") as index_file:
            index_bytes = index_file.read()
        magic, bytes_per_token = struct.unpack_from(_HEADER, index_bytes)
        if magic != _MAGIC:
            raise ValueError(f"{self._path}.idx is no token index")
        self._dtype = np.dtype(f"<u{bytes_per_token}")
        self.boundaries, remaining_bytes = EliasFano.from_bytes(
            index_bytes[struct.calcsize(_HEADER) :]
        )
        self._doc_ids, _ = EliasFano.from_bytes(remaining_bytes)

    def __len__(self) -> int:
        return self.boundaries.count - 1

    def __getitem__(self, place: int) -> np.ndarray:
        return self.read(place, place + 1)[0]

    def read(self, start_doc: int, end_doc: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the documents in ``[start_doc, end_doc)`` and their boundaries within the part."""
        boundaries = self.boundaries.select(start_doc, end_doc + 1)
        token_offset = int(boundaries[0])
        n_tokens = int(boundaries[-1] - boundaries[0])
        with self._files.open_input_file(f"{self._path}.bin") as data_file:
            token_bytes = data_file.read_at(
                n_tokens * self._dtype.itemsize, token_offset * self._dtype.itemsize
            )
        return np.frombuffer(token_bytes, self._dtype, n_tokens), boundaries

    def doc_ids(self) -> pa.Array:
        non_null_ids = self._doc_ids.select(0, self._doc_ids.count)
        return pa.concat_arrays(
            [
                pa.nulls(len(self) - len(non_null_ids), pa.int64()),
                pa.array(non_null_ids),
            ]
        )


def _range_partition_by_id(texts_df: DataFrame, documents_per_part: int) -> DataFrame:
    """Range-partition the rows by ``id`` and sort within each partition."""
    id_counts_df = texts_df.groupBy("id").count()
    [(total_rows, max_rows_per_id)] = id_counts_df.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).collect()
    n_parts = max(
        -(-total_rows // documents_per_part),
        texts_df.sparkSession.sparkContext.defaultParallelism,
    )
    if max_rows_per_id <= documents_per_part:
        return texts_df.repartitionByRange(n_parts, "id").sortWithinPartitions(
            "id", "text"
        )
    tiebreakers = {"content": xxhash64("text"), "copy": monotonically_increasing_id()}
    numbered_df = stored(texts_df.withColumns(tiebreakers), "numbered")
    return (
        numbered_df.repartitionByRange(n_parts, "id", *tiebreakers)
        .sortWithinPartitions("id", *tiebreakers)
        .drop(*tiebreakers)
    )


def _to_absolute_path(folder: str) -> str:
    return folder if ":/" in folder else str(Path(folder).absolute())


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path or URI to an Arrow file system and the path within it."""
    return FileSystem.from_uri(_to_absolute_path(folder).replace("s3a://", "s3://", 1))


def _write_part(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    tokenizer: TokenizerFile,
    end_id: int | None,
) -> Iterator[pa.RecordBatch]:
    """Tokenize and stream one sorted partition to a part, then yield its manifest row."""
    if (first_batch := next(batches, None)) is None:
        return
    partition_id = first_batch["part"][0].as_py()
    name = f"part-{partition_id:06d}-{uuid.uuid4().hex}"
    encoder = tokenizer.encoder()
    dtype = np.dtype("<u2" if max(encoder.largest_id, end_id or 0) < 1 << 16 else "<u4")
    fs, root = _resolve_file_system(folder)
    fs.create_dir(root)
    doc_ids, doc_lengths = [], []
    with fs.open_output_stream(f"{root}/{name}.bin") as data_file:
        for batch in chain([first_batch], batches):
            doc_ids.append(batch["id"].drop_null().to_numpy().copy())
            for texts in iter_chunks(batch["text"]):
                encoded = encoder.encode(texts)
                token_ids, token_counts = encoded.flatten().to_numpy().astype(
                    dtype
                ), get_lengths(encoded)
                if end_id is not None:
                    token_ids, token_counts = (
                        np.insert(token_ids, np.cumsum(token_counts), end_id),
                        token_counts + 1,
                    )
                data_file.write(token_ids.tobytes())
                doc_lengths.append(token_counts)
    boundaries = lengths_to_offsets(np.concatenate(doc_lengths))
    with fs.open_output_stream(f"{root}/{name}.idx") as index_file:
        index_file.write(struct.pack(_HEADER, _MAGIC, dtype.itemsize))
        index_file.write(EliasFano.encode(boundaries).to_bytes())
        index_file.write(EliasFano.encode(np.concatenate(doc_ids)).to_bytes())
    part_stats = {"n_documents": [len(boundaries) - 1], "n_tokens": boundaries[-1:]}
    yield pa.record_batch(
        {"part": pa.array([partition_id], pa.int32()), "name": [name], **part_stats}
    )


def _add_start_offsets(parts_df: DataFrame) -> DataFrame:
    """Add ``start``, the token count of all earlier parts, using a prefix sum within and then across groups of parts."""
    parts_df = parts_df.withColumn("group", expr(f"part div {_PARTS_PER_GROUP}"))
    group_offsets_df = (
        parts_df.groupBy("group")
        .agg(F.sum("n_tokens").alias("tokens"))
        .select(
            "group",
            (F.sum("tokens").over(Window.orderBy("group")) - col("tokens")).alias(
                "before"
            ),
        )
    )
    offset_in_group = F.sum("n_tokens").over(
        Window.partitionBy("group").orderBy("part")
    ) - col("n_tokens")
    return (
        parts_df.join(group_offsets_df, "group")
        .withColumn("start", col("before") + offset_in_group)
        .drop("group", "before")
    )


def _read_parts(
    manifest: Iterator[pa.RecordBatch], folder: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        part = TokenPart(folder, entry["name"])
        doc_ids = part.doc_ids()
        for start_doc, end_doc in iter_bounded_ranges(
            part.boundaries.select(0, len(part) + 1), _TOKENS_PER_BATCH
        ):
            token_ids, boundaries = part.read(start_doc, end_doc)
            token_ids = token_ids.astype("<i4")
            offsets = boundaries - boundaries[0]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start_doc:end_doc],
                    "start": entry["start"] + boundaries[:-1],
                    "n_tokens": np.diff(boundaries),
                    "ids": (
                        from_byte_buffer(token_ids, offsets * 4).cast(pa.binary())
                        if packed
                        else build_list_array(token_ids, offsets)
                    ),
                }
            )
