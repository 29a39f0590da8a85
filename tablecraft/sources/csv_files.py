"""Read CSV files as raw records, and write raw records back to files.

Quoted fields can contain line breaks, so record boundaries cannot be found from a single line. Spark's
multi-line CSV mode handles this by reading each file in one task. This module instead splits files into
blocks like any text source, and uses a small query to compute the state carried between blocks.
The only text shuffled is that of the few records that span a block or batch boundary.
"""

from __future__ import annotations

import re
import shutil
from pathlib import Path

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from tablecraft.functions.sqltext import text_literal
from tablecraft.session import make_work_path
from tablecraft.sources.csv_blocks import (
    FRAGMENT_SCHEMA,
    BLOCK_SUMMARY_SCHEMA,
    cut_blocks,
    summarise_blocks,
)
from tablecraft.sources.csv_fields import (
    QUOTED_TEXT_PATTERN,
    full_match_sql,
    has_valid_quoting_sql,
)

LINE_END = "\r\n"

# When detecting record boundaries, an opening quote counts only at the start of a field. A stray quote,
# or text after a closing quote, invalidates its own record without affecting the following ones.
_LENIENT_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^,\n]*+'
_COMPLETE_RECORD_PATTERN = rf"{_LENIENT_FIELD_PATTERN}(?:,{_LENIENT_FIELD_PATTERN})*+"
_ENDS_IN_QUOTES_PATTERN = rf'(?:{_LENIENT_FIELD_PATTERN},)*+"{QUOTED_TEXT_PATTERN}'

_PRECEDING_BLOCKS_WINDOW = "OVER (PARTITION BY file ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory as raw records with columns ``file``, ``record_no`` and ``csv_text``.

    ``record_no`` starts at 0 (the header) in each file. The line terminator (LF, CRLF or a final CR)
    is stripped; line breaks inside quotes are preserved.
    """
    return assemble_records(read_record_fragments(spark, path))


def read_record_fragments(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV record fragments. Consider caching them, as :func:`assemble_records` scans them more than once."""
    lines_df = _read_lines(spark, path)
    # Safe to broadcast: one row per split is no more than Spark already holds to plan the scan.
    start_states_df = broadcast(
        _compute_block_start_states(lines_df.filter("file_is_split").drop("text"))
    )
    fallback_state = "if(file_is_split, raise_error('the file was split differently when it was read again'), false)"
    return (
        lines_df.join(start_states_df, ["file", "block", "length"], "left")
        .withColumn("starts_quoted", expr(f"coalesce(starts_quoted, {fallback_state})"))
        .fillna({"first_record": 0})
        .mapInArrow(cut_blocks, FRAGMENT_SCHEMA)
    )


def assemble_records(fragments_df: DataFrame) -> DataFrame:
    """Pass complete records through, and reassemble split records whose fragments all have valid quoting.

    A malformed record keeps only its first fragment, since an unclosed quote can extend it to the end of the file.
    """
    csv_text_expr = (
        r"if(endswith(text, '\r'), left(text, length(text) - 1), text) AS csv_text"
    )
    columns = ("file", "record_no", csv_text_expr)
    is_partial = "starts_quoted OR ends_quoted"
    if fragments_df.filter(is_partial).count() == 0:
        return fragments_df.selectExpr(*columns)
    balanced_text = (
        """concat(if(starts_quoted, '"', ''), text, if(ends_quoted, '"', ''))"""
    )
    is_valid = has_valid_quoting_sql(
        rf"regexp_replace({balanced_text}, '\r\\z', '')", bare_returns=True
    )
    partial_df = fragments_df.filter(is_partial)
    validity_df = partial_df.groupBy("file", "record_no").agg(
        expr(f"every({is_valid}) AND any(NOT ends_quoted) AS sound")
    )
    assembled_df = (
        partial_df.join(validity_df.hint("rebalance"), ["file", "record_no"])
        .filter("sound OR NOT starts_quoted")
        .groupBy("file", "record_no")
        .agg(
            expr(
                r"array_join(sort_array(collect_list(struct(block, stretch, text))).text, '\n') AS text"
            )
        )
    )
    return (
        fragments_df.filter(f"NOT ({is_partial})")
        .selectExpr(*columns)
        .union(assembled_df.selectExpr(*columns))
    )


def write_records(
    records_df: DataFrame, header: str, folder: str, order_by: str | None = None
) -> None:
    """Write the ``csv_text`` of data records to a new directory, with a header in each file.

    With ``order_by``, records are sorted by that column across and within files. A record that would
    merge with adjacent records, such as one with an unclosed quote, is escaped in a way that keeps
    it invalid, so that a reader rejects only that record.
    """
    escaped_text = """concat('"', replace(csv_text, '"', '""'), '" (broken quoting)')"""
    text_df = records_df.selectExpr(
        f"if({full_match_sql('csv_text', _COMPLETE_RECORD_PATTERN)}, csv_text, {escaped_text}) AS text",
        f"{order_by or 0} AS place",
    )
    # Add a null placeholder row so that the header is written even for an empty dataset.
    text_df = records_df.sparkSession.sql(
        "SELECT NULL AS text, NULL AS place"
    ).unionByName(text_df)
    if order_by:
        text_df = text_df.orderBy("place")
    is_first_in_partition = (
        "monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)"
    )
    header_expr = f"if({is_first_in_partition}, {text_literal(header)}, NULL)"
    output_df = text_df.selectExpr(
        f"concat_ws({text_literal(LINE_END)}, {header_expr}, text)"
    )
    output_df.write.options(lineSep=LINE_END, maxRecordsPerFile=0).text(folder)


def distribute_file(spark: SparkSession, file: Path) -> str:
    """Return an executor-readable path for a local file, copying it to the shared directory on a cluster."""
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return f"file:{file.absolute()}"
    staging_dir = make_work_path(spark, "csv")
    fs, root = FileSystem.from_uri(staging_dir.replace("s3a://", "s3://", 1))
    fs.create_dir(root)
    with file.open("rb") as src, fs.open_output_stream(
        f"{root}/{file.name}", compression=None
    ) as dst:
        shutil.copyfileobj(src, dst)
    return staging_dir


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their block metadata, flagging whether each ends inside quotes for both initial states."""
    quote_prefixed_text = """concat('"', text)"""
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "_metadata.file_block_length AS length",
        "_metadata.file_block_length < _metadata.file_size AS file_is_split",
        "value AS text",
    )
    return lines_df.selectExpr(
        "*",
        f"""contains(text, '"') AND {full_match_sql("text", _ENDS_IN_QUOTES_PATTERN)} AS from_outside""",
        f"""NOT contains(text, '"') OR {full_match_sql(quote_prefixed_text, _ENDS_IN_QUOTES_PATTERN)} AS from_inside""",
    )


def _compute_block_start_states(lines_df: DataFrame) -> DataFrame:
    """Compute whether each file block starts inside quotes, and the number of its first record.

    Like a line, a block preserves the quote state, toggles it, or resets it to a fixed value.
    """
    reset_state = "if(from_outside = from_inside, int(from_outside) - flips, NULL)"
    record_count = "if(starts_quoted, records_from_inside, records_from_outside)"
    return (
        lines_df.mapInArrow(summarise_blocks, BLOCK_SUMMARY_SCHEMA)
        .selectExpr(
            "*",
            f"count_if(from_outside AND NOT from_inside) {_PRECEDING_BLOCKS_WINDOW} AS flips",
        )
        .selectExpr(
            "*",
            f"pmod(coalesce(last({reset_state}, true) {_PRECEDING_BLOCKS_WINDOW}, 0) + flips, 2) = 1 AS starts_quoted",
        )
        .selectExpr(
            "file",
            "block",
            "length",
            "starts_quoted",
            f"sum({record_count}) {_PRECEDING_BLOCKS_WINDOW} AS first_record",
        )
    )
