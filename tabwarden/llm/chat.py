"""Convert dialogues with any number of speakers into chat training examples.

Each dialogue is rendered once per participant, with that speaker as the assistant and the others as
named users. Only the assistant's messages contribute to the loss.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    explode,
    expr,
    length,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tabwarden.llm.documents import text_or_empty
from tabwarden.llm.tokenizing import Encoder, Vocabulary
from tabwarden.operators.joins import small_lookup_join
from tabwarden.operators.ordered import is_large, sum_before, with_window_aggregates
from tabwarden.runtime import checkpointed

SYSTEM_ROLE = "system"
PART_CHARS = 1_000_000

_MESSAGE_OVERHEAD = 64
_RENDERED_SCHEMA = "text string, loss_spans array<struct<start: bigint, stop: bigint>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Message headers and delimiters. Loss spans include ``end`` but not the trailing ``gap``."""

    system: str = "<|im_start|>system\n"
    user: str = "<|im_start|>user name={name}\n"
    assistant: str = "<|im_start|>assistant\n"
    end: str = "<|im_end|>"
    gap: str = "\n"
    nameless: str = "unknown"

    def render(
        self, messages: Sequence[Mapping], speaker: str
    ) -> tuple[str, list[tuple]]:
        """Return the text with ``speaker`` as the assistant, and its loss spans in code points."""
        parts, spans, offset = [], [], 0
        for message in messages:
            header = self._header(message["role"], speaker)
            body = message["text"] + self.end
            if message["role"] == speaker:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            parts.append(header + body + self.gap)
            offset += len(parts[-1])
        return "".join(parts), spans

    def _header(self, role: str | None, speaker: str) -> str:
        if role == speaker:
            return self.assistant
        if role == SYSTEM_ROLE:
            return self.system
        return self.user.format(name="_".join((role or "").split()) or self.nameless)


def render_per_speaker(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render each dialogue once per participant, from ``conv_id``, ``turn``, ``role`` and ``text``.

    The result has ``conv_id``, ``speaker``, ``part``, ``n_turns``, ``text`` and ``loss_spans``, the
    half-open code point ranges to train on. To bound row and task size, dialogues longer than
    ``part_chars`` are split into parts at turn boundaries. Concatenating the parts in order gives
    the full rendered text.

    Every role except ``system`` and null is a participant; a dialogue without participants produces
    no rows. A null role is rendered as an unnamed user and a null text as empty. Texts are never
    truncated or modified. Turns are ordered by number with nulls last, with ties broken by role and
    then by text hash. Rows are deduplicated. All rows with a null ``conv_id`` form one dialogue.
    Other columns are ignored.
    """
    sort_key = struct(
        expr("turn IS NULL AS unnumbered"),
        "turn",
        "role",
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    messages_df = turns_df.select(
        struct("conv_id").alias("dialogue"),
        sort_key.alias("order"),
        text_or_empty().alias("text"),
    )
    overflow_turns_df, participants_df = _split_long_dialogues(messages_df, part_chars)
    parts_df = (
        small_lookup_join(messages_df, overflow_turns_df, ["dialogue", "order"])
        .groupBy("dialogue", expr("coalesce(part, 0) AS part"))
        .agg(
            expr("sort_array(collect_set(struct(order, order.role, text))) AS messages")
        )
    )
    part_speakers = F.filter(
        array_distinct("messages.role"), lambda role: role != SYSTEM_ROLE
    )
    speakers = when(col("member").isNull(), part_speakers).otherwise(array("member"))
    rendered_type = to_arrow_type(StructType.fromDDL(_RENDERED_SCHEMA))

    @arrow_udf(_RENDERED_SCHEMA)
    def render(dialogues: pa.Array, speaker_names: pa.Array) -> pa.Array:
        pairs = zip(dialogues, speaker_names.to_pylist())
        return pa.array(
            [template.render(messages.as_py(), speaker) for messages, speaker in pairs],
            rendered_type,
        )

    return (
        small_lookup_join(parts_df, participants_df, ["dialogue"])
        .withColumn("speaker", explode(speakers))
        .withColumns(
            {"n_turns": size("messages"), "rendering": render("messages", "speaker")}
        )
        .select("dialogue.conv_id", "speaker", "part", "n_turns", "rendering.*")
    )


def with_token_masks(rendered_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``input_ids``, and a ``loss_mask`` that is true for tokens that overlap a loss span."""

    @arrow_udf("input_ids array<bigint>, loss_mask array<boolean>")
    def tokenize(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        row_type = pa.struct(
            {"input_ids": pa.list_(pa.int64()), "loss_mask": pa.list_(pa.bool_())}
        )
        for texts, span_lists in batches:
            rows = [
                _encode_with_loss_mask(encoder, text.as_py(), spans.as_py())
                for text, spans in zip(texts, span_lists)
            ]
            yield pa.array(rows, row_type)

    tokens = tokenize("text", "loss_spans")
    return rendered_df.withColumns(
        {name: tokens[name] for name in ("input_ids", "loss_mask")}
    )


def _encode_with_loss_mask(
    encoder: Encoder, text: str, spans: Iterable[Mapping]
) -> tuple[np.ndarray, np.ndarray]:
    char_mask = np.zeros(len(text) + 1, np.int64)
    for span in spans:
        char_mask[span["start"] + 1 : span["stop"] + 1] = 1
    encoding = encoder.tokenizer.encode(text, add_special_tokens=False)
    prefix_sums = char_mask.cumsum()[
        np.array(encoding.offsets, np.int64).reshape(-1, 2)
    ]
    return np.array(encoding.ids, np.int64), prefix_sums[:, 1] > prefix_sums[:, 0]


def _split_long_dialogues(
    messages_df: DataFrame, part_chars: int
) -> tuple[DataFrame, DataFrame]:
    """Assign turns to parts and return two lookup tables for the dialogues that are split.

    The first gives the ``part`` of each turn after part 0. The second has one row per participant
    (``member``) of each split dialogue.
    """
    sizes_df = messages_df.select(
        "dialogue", "order", length("text").alias("size")
    ).distinct()
    aggregates = {"before": sum_before(f"size + {_MESSAGE_OVERHEAD}")}
    turn_parts_df = checkpointed(
        with_window_aggregates(
            sizes_df, ["dialogue"], ["order"], aggregates, is_large(messages_df)
        ).selectExpr("dialogue", "order", f"before DIV {part_chars} AS part")
    )
    overflow_turns_df = turn_parts_df.where("part > 0")
    roles_df = turn_parts_df.select(
        "dialogue", col("order.role").alias("member")
    ).distinct()
    participants_df = roles_df.where(col("member") != SYSTEM_ROLE).join(
        overflow_turns_df.select("dialogue").distinct(), "dialogue", "left_semi"
    )
    return overflow_turns_df, checkpointed(participants_df)
