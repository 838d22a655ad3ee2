"""Format conversations as training windows that fit a token budget.

A window is a sequence of whole turns, selected using prefix sums of their token counts. Each window after the first
starts with the conversation's system turn and a short history. These repeated turns are context only: each assistant
message contributes to the loss in exactly one window.
"""

import base64
import hashlib
import os
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, batched, groupby
from pathlib import Path
from typing import NamedTuple

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    sequence,
    size,
    when,
    zeroifnull,
)

from claimhouse.llm.chat_template import (
    TURN_END,
    escape,
    format_header,
    parse,
    unescape,
)
from claimhouse.llm.rows import map_rows
from claimhouse.operators.ordering import number_rows
from claimhouse.operators.skew import join_lookup
from claimhouse.storage import materialise

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Tokenization time is superlinear in the length of an unbroken run, so long texts are encoded in chunks.
# Chunks end at word boundaries, which leaves the tokens unchanged. Only runs longer than a chunk are split elsewhere.
TEXT_CHUNK_PATTERN = re.compile(
    r".{1,20000}(?:\Z|(?<=\S)(?=[ \n]))|.{20000}", re.DOTALL
)

WINDOW_SCHEMA = (
    "conv_id long, segment long, window_no int, text string, n_repeated int, "
    "loss_spans array<struct<start: int, end: int>>, token_ids array<int>, loss_mask array<boolean>"
)
DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "n_windows long"
)


class WindowBudget(NamedTuple):
    """Limits on window size, repeated history, and the number of turns a task formats at a time."""

    max_tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256
    segment_turns: int = 256


class Turn(NamedTuple):
    """A formatted turn in three pieces (header, text, end marker), with the token ids of each."""

    role: str
    pieces: tuple[str, str, str]
    token_ids: list[list[int]]

    @property
    def cost(self) -> int:
        return sum(map(len, self.token_ids))


def format_chats(
    conversations_df: DataFrame,
    budget: WindowBudget = WindowBudget(),
    vocabulary: str | None = None,
) -> DataFrame:
    """Format ``conv_id``, ``turn``, ``role`` and ``text`` rows as windows, sequenced by ``segment``, ``window_no``.

    Each window has its ``text``, the number of repeated leading turns (``n_repeated``), ``loss_spans`` as code point
    offsets, and ``token_ids`` with their ``loss_mask``. ``vocabulary`` is the path to a BPE rank file and defaults to
    ``VOCABULARY_FILE`` in ``$TOKENIZER_DIR``.

    Turns are sorted by number (nulls last), then role and text. Duplicate rows are kept. A null role or text is treated
    as empty, and rows with a null ``conv_id`` form one conversation. A system turn is the system prompt only if it
    comes first. Turns are never truncated: if one does not fit alongside the system prompt, its window is flagged
    ``over_budget``. Other columns are ignored, and empty input produces no windows.
    """
    if not 0 <= budget.history_turns < budget.segment_turns:
        raise ValueError("A segment must have more turns than a window may repeat.")
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    broadcast_tokenizer = conversations_df.sparkSession.sparkContext.broadcast(
        tiktoken.Encoding(
            path.stem, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
    )

    def encode(text: str) -> list[int]:
        return [
            token
            for chunk in TEXT_CHUNK_PATTERN.findall(text)
            for token in broadcast_tokenizer.value.encode_ordinary(chunk)
        ]

    def format_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        for segment_key, segment_rows in groupby(rows, lambda row: row[:2]):
            for window_no, window in enumerate(
                _iter_windows((row[2:] for row in segment_rows), budget, encode)
            ):
                yield *segment_key, window_no, *window

    sorted_df = (
        _assign_segments(conversations_df, budget)
        .repartition("conv_id", "segment")
        .sortWithinPartitions(
            "conv_id", "segment", asc_nulls_last("turn"), "role", "text"
        )
        .select("conv_id", "segment", "role", "text", "opens", "lent")
    )
    windows_df = map_rows(sorted_df, format_segments, WINDOW_SCHEMA)
    return windows_df.withColumn("over_budget", size("token_ids") > budget.max_tokens)


def plan_windows(
    token_counts: Sequence[int],
    is_target: Sequence[bool],
    start: int,
    capacity: int,
    budget: WindowBudget,
) -> Iterator[tuple[int, int, int]]:
    """Split the turns from ``start`` into windows of ``capacity`` tokens, yielding (history start, first new turn, end)
    indices. Windows end on a target turn where possible, so that a question stays with its answer.
    """
    prefix_sums = list(accumulate(token_counts, initial=0))
    while start < len(token_counts):
        history_budget = min(budget.history_tokens, capacity - token_counts[start])
        history_start = min(
            max(
                bisect_left(prefix_sums, prefix_sums[start] - history_budget),
                start - budget.history_turns,
            ),
            start,
        )
        end = max(
            bisect_right(prefix_sums, prefix_sums[history_start] + capacity) - 1,
            start + 1,
        )
        if end < len(token_counts):
            end = next(
                (
                    boundary
                    for boundary in range(end, start, -1)
                    if is_target[boundary - 1]
                ),
                end,
            )
        yield history_start, start, end
        start = end


def compute_conversation_digests(windows_df: DataFrame) -> DataFrame:
    """Parse the windows and compute per-conversation digests of the turns and of the text in the loss spans.

    SHA-256 is sequential, so each conversation's windows are streamed through a single task, one at a time.
    """
    sorted_df = windows_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment", "window_no"
    )
    return map_rows(
        sorted_df.select("conv_id", "text", "n_repeated", "loss_spans"),
        _iter_digests,
        DIGEST_SCHEMA,
    )


def _assign_segments(conversations_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn a ``segment`` so that long conversations are distributed across tasks.

    ``opens`` flags a conversation's first turn. A leading system turn is copied to all later segments, and a segment's
    last turns to the next one; ``lent`` flags these copies. Only turns in long conversations need row numbers.
    """
    text_cols = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    turns_df = conversations_df.select(col("conv_id").cast("long"), "turn", *text_cols)
    long_convs_df = materialise(
        turns_df.groupBy("conv_id").count().filter(col("count") > budget.segment_turns)
    )
    long_conv_turns_df = join_lookup(
        turns_df.select("conv_id", "turn"),
        long_convs_df,
        ["conv_id"],
        "semi",
        rows_per_key="count",
    )
    numbered_df = number_rows(
        long_conv_turns_df.distinct(), "number", "conv_id", asc_nulls_last("turn")
    )
    conv_stats_df = numbered_df.groupBy("conv_id").agg(
        F.min("number").alias("first"), count("*").alias("turns")
    )
    positions_df = join_lookup(
        numbered_df, materialise(conv_stats_df), ["conv_id"], rows_per_key="turns"
    )
    indexed_df = join_lookup(
        turns_df, materialise(positions_df), ["conv_id", "turn"], "left"
    )

    turn_index = zeroifnull(col("number") - col("first"))
    base_segment, overlap_segment, final_segment = (
        floor(index / budget.segment_turns)
        for index in (
            turn_index,
            turn_index + budget.history_turns,
            zeroifnull(col("turns") - 1),
        )
    )
    end_segment = when(
        (turn_index == 0) & (col("role") == "system"), final_segment
    ).otherwise(least(overlap_segment, final_segment))
    exploded_df = indexed_df.withColumn(
        "segment", explode(sequence(base_segment, end_segment))
    )
    return exploded_df.select(
        *turns_df.columns,
        "segment",
        (turn_index == 0).alias("opens"),
        (col("segment") > base_segment).alias("lent"),
    )


def _iter_windows(
    rows: Iterable[tuple], budget: WindowBudget, encode: Callable[[str], list[int]]
) -> Iterator[tuple]:
    """Yield one segment's windows. Duplicate turn numbers can make it large, so it is read in bounded batches."""
    system_turns, turns, system_is_new = [], [], False
    for batch in batched(rows, budget.segment_turns + budget.history_turns + 1):
        start = len(turns)
        for role, text, is_first_turn, is_copy in batch:
            pieces = format_header(role), escape(text), TURN_END
            turn = Turn(role, pieces, list(map(encode, pieces)))
            if is_first_turn and role == "system" and not system_turns and not turns:
                system_turns, system_is_new = [turn], not is_copy
            else:
                turns.append(turn)
                start += is_copy
        token_counts = [turn.cost for turn in turns]
        is_target = [turn.role == "assistant" for turn in turns]
        capacity = budget.max_tokens - sum(turn.cost for turn in system_turns)
        for history_start, new_start, end in plan_windows(
            token_counts, is_target, start, capacity, budget
        ):
            yield _build_window(
                [*system_turns, *turns[history_start:end]],
                0 if system_is_new else len(system_turns) + new_start - history_start,
            )
            system_is_new = False
        turns = turns[max(len(turns) - budget.history_turns, 0) :]
    if system_is_new:
        yield _build_window(system_turns, 0)


def _build_window(turns: Sequence[Turn], n_repeated: int) -> tuple:
    text = ""
    loss_spans = []
    token_ids = []
    loss_mask = []
    for turn_index, turn in enumerate(turns):
        is_target = turn.role == "assistant" and turn_index >= n_repeated
        for piece, tokens, in_loss in zip(
            turn.pieces, turn.token_ids, (False, is_target, False)
        ):
            if in_loss:
                loss_spans.append((len(text), len(text) + len(piece)))
            text += piece
            token_ids += tokens
            loss_mask += [in_loss] * len(tokens)
    return text, n_repeated, loss_spans, token_ids, loss_mask


def _iter_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, windows in groupby(rows, lambda row: row[0]):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = n_windows = 0
        for _, formatted, n_repeated, loss_spans in windows:
            for role, text in parse(formatted)[n_repeated:]:
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in loss_spans:
                target_text = unescape(formatted[span["start"] : span["end"]])
                loss_hash.update(target_text.encode())
                loss_chars += len(target_text)
            formatted_chars += len(formatted)
            n_windows += 1
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, n_windows
