"""Digests of formatted chats, for round-trip verification of turns and loss masks."""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from churnlab.llm.chat_templates import InstructTemplate
from churnlab.llm.tasks import distribute_library

_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, rewrites_history boolean"
)
_ROWS_PER_BATCH = 10_000


def _digest_conversation(
    conv_id: int, segments: Iterable[dict], template: InstructTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    rewrites_history = False
    for segment in segments:
        text = segment["text"]
        formatted_chars += len(text)
        rewrites_history |= segment["rewrites_history"]
        for turn in template.parse(text):
            n_turns += 1
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
        for span in filter(itemgetter("loss"), segment["spans"]):
            loss_text = template.unescape(text[span["text_start"] : span["text_end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "rewrites_history": rewrites_history,
    }


def _digest_partition(
    batches: Iterator[pa.RecordBatch], template: InstructTemplate
) -> Iterator[pa.RecordBatch]:
    segments = (segment for batch in batches for segment in batch.to_pylist())
    digests = (
        _digest_conversation(*chat, template)
        for chat in groupby(segments, itemgetter("conv_id"))
    )
    for rows in batched(digests, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(rows))


def compute_chat_digests(formatted: DataFrame, template: InstructTemplate) -> DataFrame:
    """Compute counts and SHA-256 digests for each conversation in the output of ``format_chats``.

    ``turns_sha256`` covers the role and text of every parsed turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text selected by the loss mask. SHA-256
    is sequential, so a long conversation's segments stream through one task, a batch at a time.
    """
    distribute_library(formatted.sparkSession)
    digest = partial(_digest_partition, template=template)
    whole_chats = formatted.filter("is_whole")
    split_chats = formatted.filter(~col("is_whole"))
    sorted_segments = split_chats.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return whole_chats.mapInArrow(digest, _DIGEST_SCHEMA).union(
        sorted_segments.mapInArrow(digest, _DIGEST_SCHEMA)
    )
