"""Format chat turns as training text with a loss mask, and parse them back, using only native Spark expressions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

from tablecraft.errors import ConfigError
from tablecraft.llm.frames import broadcast_if_small, stored, text_or_empty

TURNS_PER_ROW = 512


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings (special tokens) of a chat format.

    A conversation consists of ``begin``, its messages and ``end``. A message consists of ``role``, the role name,
    ``body``, the texts of that role's consecutive turns separated by ``more``, and ``close``. ``reserved`` lists
    additional strings that a tokenizer would treat as special tokens.

    A control string inside a text or role is escaped by inserting a backslash after its first character, even
    if there are already backslashes there. All other text is left unchanged.
    """

    begin: str = "<s>"
    role: str = "<|role|>"
    body: str = "<|body|>"
    more: str = "<|more|>"
    close: str = "<|close|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        controls = self.controls
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ConfigError(
                "a control string needs two characters or more, and no backslash"
            )
        if any(control[0] in other[1:] for control in controls for other in controls):
            raise ConfigError(
                "a character that opens a control string may not occur inside one"
            )
        if sum(
            control.startswith(other) for control in controls for other in controls
        ) > len(controls):
            raise ConfigError("no control string may start with another")

    @property
    def controls(self) -> tuple[str, ...]:
        return (
            self.begin,
            self.role,
            self.body,
            self.more,
            self.close,
            self.end,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._openers(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._openers() + r"\\", "$1")

    def _openers(self) -> str:
        """Return a regex that captures the first character of any control string, escaped or not."""
        return (
            "("
            + "|".join(
                rf"{re.escape(c[0])}(?=\\*+{re.escape(c[1:])})" for c in self.controls
            )
            + ")"
        )


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    *,
    loss_roles: tuple[str, ...] = ("assistant",),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, integer ``turn``, ``role`` and ``text``. Other columns are ignored.

    Returns ``conv_id``, ``part``, ``section``, ``formatted``, ``n_messages`` and ``loss_spans``. For each turn whose role
    is in ``loss_roles``, ``loss_spans`` holds its text's ``start`` and exclusive ``end`` as zero-based code point offsets.

    A conversation produces one row per non-empty range of ``turns_per_row`` turn numbers, identified by ``part``.
    If duplicate turn numbers push a range over that limit, it is split into several rows, numbered by ``section``
    from 0. Each row is a complete sample, so a very long conversation is neither truncated nor loaded into one task.

    Null texts and roles are treated as empty strings. Ties on turn number are broken by role and text, and duplicate
    rows are preserved. Turns with a null turn number come last, in a separate row group with a null ``part``. Rows
    with a null ``conv_id`` form one conversation.
    """
    if turns_per_row < 1:
        raise ConfigError("a row must hold at least one turn")
    part = expr(f"bigint(turn) div {turns_per_row}").alias("part")
    turns = turns.select(
        "conv_id",
        part,
        "turn",
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )
    return (
        _assign_sections(turns, turns_per_row)
        .groupBy("conv_id", "part", "section")
        .agg(sort_array(collect_list(struct("turn", "role", "text"))).alias("turns"))
        .withColumn("messages", _merge_adjacent_turns(col("turns")))
        .withColumn(
            "pieces",
            flatten(transform("messages", lambda m: _pieces(m, template, loss_roles))),
        )
        .select(
            "conv_id",
            "part",
            "section",
            concat(
                lit(template.begin), array_join("pieces.text", ""), lit(template.end)
            ).alias("formatted"),
            size("messages").alias("n_messages"),
            _compute_loss_spans(col("pieces"), len(template.begin)).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Parse formatted text into the ``role`` and ``text`` of each turn, reversing the merging and escaping."""

    def parse_message(message: Column) -> Column:
        role = template.unescape(substring_index(message, template.body, 1))
        texts = split(
            substring_index(message, template.body, -1), re.escape(template.more)
        )
        return zip_with(
            array_repeat(role, size(texts)),
            texts,
            lambda speaker, text: struct(
                speaker.alias("role"), template.unescape(text).alias("text")
            ),
        )

    message_pattern = f"(?s){re.escape(template.role)}(.*?){re.escape(template.close)}"
    return flatten(
        transform(regexp_extract_all(formatted, lit(message_pattern), 1), parse_message)
    )


def extract_loss_texts(
    formatted: Column, spans: Column, template: ChatTemplate = DEFAULT_TEMPLATE
) -> Column:
    """Return the unescaped text covered by each span of a loss mask."""
    return transform(
        spans,
        lambda span: template.unescape(
            substring(formatted, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _assign_sections(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Add each turn's ``section``. Only parts with more than ``turns_per_row`` turns need to be ranked."""
    turns = turns.withColumn("group", struct("conv_id", "part"))
    oversized_counts = (
        turns.groupBy("conv_id", "part").count().filter(col("count") > turns_per_row)
    )
    oversized_groups = stored(
        oversized_counts.select(struct("conv_id", "part").alias("group")), "crowded"
    )
    first_section = lit(0).cast("long")
    if oversized_groups.isEmpty():
        return turns.withColumn("section", first_section)
    oversized_groups = broadcast_if_small(oversized_groups)
    ranked_turns = _ranked(turns.join(oversized_groups, "group", "left_semi"))
    sectioned_turns = ranked_turns.selectExpr(
        *turns.columns, f"rank div {turns_per_row} AS section"
    )
    return (
        turns.join(oversized_groups, "group", "left_anti")
        .withColumn("section", first_section)
        .unionByName(sectioned_turns)
    )


def _ranked(turns: DataFrame) -> DataFrame:
    """Add each turn's zero-based ``rank`` within its ``group``.

    A global sort range-partitions each group, including duplicates of a single turn. The rank is a turn's position in
    its partition plus the group's row count in earlier partitions, so it does not depend on partition boundaries.
    """
    turns_with_id = stored(
        turns.withColumn("copy", monotonically_increasing_id()), "numbered"
    )
    position_columns = {
        "slice": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    sorted_turns = stored(
        turns_with_id.orderBy("group", "turn", "role", "text", "copy").withColumns(
            position_columns
        ),
        "ordered",
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("group").orderBy("slice")
    ) - col("count")
    partition_offsets = (
        sorted_turns.groupBy("group", "slice")
        .agg(count("*").alias("count"), F.min("place").alias("first"))
        .select("group", "slice", (preceding_count - col("first")).alias("shift"))
    )
    return sorted_turns.join(partition_offsets, ["group", "slice"]).withColumn(
        "rank", col("place") + col("shift")
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into messages, each with a ``role`` and its ``texts``."""

    def add_turn(messages: Column, turn: Column) -> Column:
        last_message = try_element_at(messages, lit(-1))
        merged_message = last_message.withField(
            "texts", array_append(last_message["texts"], turn["text"])
        )
        with_merged = array_append(
            F.slice(messages, 1, size(messages) - 1), merged_message
        )
        with_new = array_append(
            messages,
            struct(turn["role"].alias("role"), array(turn["text"]).alias("texts")),
        )
        return when(last_message["role"] == turn["role"], with_merged).otherwise(
            with_new
        )

    return aggregate(
        turns, array().cast("array<struct<role string, texts array<string>>>"), add_turn
    )


def _pieces(
    message: Column, template: ChatTemplate, loss_roles: tuple[str, ...]
) -> Column:
    """Render a message as consecutive ``text`` segments, each flagged with whether it counts towards the ``loss``."""

    def make_segment(text: Column, in_loss: Column) -> Column:
        return struct(text.alias("text"), in_loss.alias("loss"))

    def render_turn(text: Column, index: Column) -> Column:
        delimiter = when(index + 1 < size(message["texts"]), template.more).otherwise(
            template.close
        )
        return array(
            make_segment(template.escape(text), message["role"].isin(*loss_roles)),
            make_segment(delimiter, lit(False)),
        )

    header = concat(
        lit(template.role), template.escape(message["role"]), lit(template.body)
    )
    return array_prepend(
        flatten(transform(message["texts"], render_turn)),
        make_segment(header, lit(False)),
    )


def _compute_loss_spans(segments: Column, start_offset: int) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        end = acc["offset"] + length(segment["text"])
        span = struct(acc["offset"].alias("start"), end.alias("end"))
        spans = when(segment["loss"], array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct(end.alias("offset"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start int, end int>>")
    return aggregate(
        segments,
        struct(lit(start_offset).alias("offset"), empty_spans.alias("spans")),
        add_segment,
    )["spans"]
