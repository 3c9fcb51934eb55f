"""Convert multi-speaker conversations into one training example per speaker.

In each example, the target speaker's turns get the assistant role and contribute to the loss.
Other speakers become named users, and system turns keep the system role.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from serieslake.llm.arrays import lengths_to_offsets, to_list_array
from serieslake.llm.chunks import Columns, broadcast, map_chunks
from serieslake.llm.numbering import with_exclusive_prefix_sum
from serieslake.llm.storage import stored
from serieslake.llm.tokenizing import Encoder
from serieslake.operators.frames import repartition_by_keys
from serieslake.operators.skew import fits_broadcast, lookup_join

UNKNOWN_SPEAKER = "unknown"
# Use large chunks because the encoder scans its word cache once per chunk.
_CHUNK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters, ChatML by default. ``%s`` is a placeholder for the user's name."""

    system: str = "<|im_start|>system\n"
    user: str = "<|im_start|>user name=%s\n"
    assistant: str = "<|im_start|>assistant\n"
    end: str = "<|im_end|>"
    separator: str = "\n"


def rotate_perspectives(
    turns_df: DataFrame,
    speaker_col: str = "role",
    system_speakers: Sequence[str] = ("system",),
    template: ChatTemplate | None = None,
    encoder: Encoder | None = None,
    part_turns: int = 512,
) -> DataFrame:
    """Build one example per conversation and participant from ``conv_id, turn, text`` rows.

    Each example has ``conv_id``, ``part``, the target ``speaker``, ``messages`` with reassigned
    roles, the rendered ``text``, and ``loss_spans``: the character ranges of the speaker's content
    and its end markers. With an ``encoder`` it also has ``input_ids`` and ``loss_mask``; no token
    crosses a span boundary. Masks are computed from offsets, so message text cannot spoof them.

    Conversations longer than ``part_turns`` are split into consecutive parts, each yielding one
    example per speaker in that part; nothing is truncated. Null text is treated as empty and a null
    speaker as ``unknown``. Turns are sorted by number, nulls last, with ties broken by speaker and
    text hash. Rows are deduplicated, and rows with a null ``conv_id`` form one conversation. Other
    columns are ignored. Empty or system-only parts produce no examples.
    """
    template = template or ChatTemplate()

    def is_system(name: Column) -> Column:
        return name.isin(list(system_speakers))

    def to_message(turn: Column) -> Column:
        role = F.when(is_system(turn.speaker), "system").when(
            turn.speaker == F.col("speaker"), "assistant"
        )
        name = F.when(role.isNull(), F.regexp_replace(turn.speaker, r"\s+", "_"))
        return F.struct(
            role.otherwise("user").alias("role"),
            name.alias("name"),
            turn.text.alias("content"),
        )

    participants = F.filter(
        F.array_distinct("turns.speaker"), lambda name: ~is_system(name)
    )
    examples_df = (
        _split_conversations(turns_df, speaker_col, part_turns)
        .select("*", F.explode(participants).alias("speaker"))
        .select(
            "conv_id",
            "part",
            "speaker",
            F.transform("turns", to_message).alias("messages"),
        )
        .withColumn(
            "pieces",
            F.flatten(
                F.transform(
                    "messages", lambda message: _message_segments(message, template)
                )
            ),
        )
        .withColumn("text", F.array_join("pieces.text", ""))
    )
    return _with_loss_masks(examples_df, encoder)


def _split_conversations(
    turns_df: DataFrame, speaker_col: str, part_turns: int
) -> DataFrame:
    """Collect sorted ``turns`` per ``conv_id, part``. Only long conversations need row numbers."""
    text = F.coalesce("text", F.lit(""))
    sort_key = F.struct(
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        F.coalesce(F.col(speaker_col).cast("string"), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        F.xxhash64(text).alias("content"),
    )
    keyed_df = turns_df.select(
        F.struct("conv_id").alias("key"), sort_key.alias("order"), text.alias("text")
    )
    long_keys_df = stored(
        keyed_df.groupBy("key")
        .count()
        .filter(F.col("count") > part_turns)
        .select("key")
    )
    can_broadcast = fits_broadcast(long_keys_df.select("key.*"))

    short_df = lookup_join(
        keyed_df, long_keys_df, ["key"], "left_anti", can_broadcast
    ).withColumn("place", F.lit(0))
    long_df = lookup_join(
        keyed_df, long_keys_df, ["key"], "left_semi", can_broadcast
    ).distinct()
    numbered_df = short_df.unionByName(
        with_exclusive_prefix_sum(long_df, "place", F.lit(1), ["order"], ["key"])
    )
    numbered_df = numbered_df.select(
        "key.conv_id", F.expr(f"place div {part_turns}").alias("part"), "order", "text"
    )
    sorted_turns = F.sort_array(F.collect_set(F.struct("order.*", "text"))).alias(
        "turns"
    )
    return (
        repartition_by_keys(numbered_df, "conv_id", "part")
        .groupBy("conv_id", "part")
        .agg(sorted_turns)
    )


def _message_segments(message: Column, template: ChatTemplate) -> Column:
    """Return a message's header, content, end marker and separator, each with a loss flag."""
    is_assistant = message.role == "assistant"
    header = (
        F.when(is_assistant, template.assistant)
        .when(message.role == "system", template.system)
        .otherwise(F.replace(F.lit(template.user), F.lit("%s"), message["name"]))
    )
    texts = header, message.content, F.lit(template.end), F.lit(template.separator)
    loss_flags = F.lit(False), is_assistant, is_assistant, F.lit(False)
    return F.array(
        *(
            F.struct(text.alias("text"), flag.alias("learned"))
            for text, flag in zip(texts, loss_flags)
        )
    )


def _with_loss_masks(examples_df: DataFrame, encoder: Encoder | None) -> DataFrame:
    """Replace ``pieces`` with loss masks, encoding each distinct segment once per chunk."""
    broadcast_encoder = broadcast(examples_df.sparkSession, encoder)

    def compute_masks(chunk: pa.RecordBatch) -> Columns:
        n_segments = chunk["pieces"].value_lengths().to_numpy()
        segments = chunk["pieces"].flatten()
        bounds = lengths_to_offsets(n_segments)
        texts = segments.field("text")
        loss_flags = segments.field("learned").to_numpy(zero_copy_only=False)
        char_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())[:-1]
        char_offsets -= np.repeat(char_offsets[bounds[:-1]], n_segments)
        starts, stops = (
            np.flatnonzero(np.diff(loss_flags, prepend=False)).reshape(-1, 2).T
        )
        spans = pa.StructArray.from_arrays(
            [char_offsets[starts], char_offsets[stops]], ["start", "stop"]
        )
        columns = dict(zip(chunk.schema.names, chunk.columns, strict=True))
        columns["loss_spans"] = to_list_array(np.searchsorted(starts, bounds), spans)
        if broadcast_encoder.value:
            dict_array = texts.dictionary_encode()
            token_ids = broadcast_encoder.value.encode(dict_array.dictionary).take(
                dict_array.indices
            )
            offsets = token_ids.offsets.to_numpy()
            columns["input_ids"] = to_list_array(offsets[bounds], token_ids.values)
            columns["loss_mask"] = to_list_array(
                offsets[bounds], np.repeat(loss_flags, np.diff(offsets))
            )
        return columns

    extra_ddl = "loss_spans array<struct<start: int, stop: int>>"
    extra_ddl += ", input_ids array<int>, loss_mask array<boolean>" if encoder else ""
    schema = StructType(
        [*examples_df.drop("pieces").schema, *StructType.fromDDL(extra_ddl)]
    ).toNullable()
    return map_chunks(examples_df, compute_masks, schema, chunk_bytes=_CHUNK_BYTES)
