"""Format pairs of chosen and rejected conversations for preference training."""

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    arrow_udf,
    col,
    collect_set,
    concat,
    expr,
    flatten,
    lit,
    struct,
    transform,
    when,
)

from sitelens.llm import arrays
from sitelens.plans.lineage import materialize, save_with_metrics
from sitelens.plans.ordering import with_position
from sitelens.plans.skew import broadcast_if_small

SIDES = ("chosen", "rejected")
# Pre-tokenization pattern used by the common 50,000-token byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_TURN_SORT_COLUMNS = ("is_unnumbered", "turn", "role", "text")
# A million consecutive whitespace characters overflow the pre-tokenizer's stack, so such runs are
# split in long texts.
_MAX_SAFE_LENGTH = 100_000
_LONG_WHITESPACE_PATTERN = re.compile(r"(\s{1024})")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, newline, text, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"


def _collect_pair_turns(turns: DataFrame) -> DataFrame:
    """Return ``pair_id, part, chosen, rejected, common``: each side's turns and the common prefix length."""
    turn_lists = [
        array_sort(
            collect_set(when(col("side") == side, struct(*_TURN_SORT_COLUMNS)))
        ).alias(side)
        for side in SIDES
    ]
    matches_sql = (
        "zip_with(chosen, rejected, (a, b) -> a.role <=> b.role AND a.text <=> b.text)"
    )
    prefix_length = expr(
        f"int(array_position(array_append({matches_sql}, false), false)) - 1"
    )
    return (
        turns.groupBy("pair_id", "part")
        .agg(*turn_lists)
        .withColumn("common", prefix_length)
    )


def _join_by_pair_id(df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    lookup = lookup.withColumnRenamed("pair_id", "of_pair")
    return df.join(lookup, expr("pair_id <=> of_pair"), how).drop("of_pair")


def _collect_long_pair_turns(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Apply :func:`_collect_pair_turns` in parts. ``common`` is 0 after the part where the sides diverge."""
    indexed = with_position(
        turns.distinct(), ["pair_id", "side", *_TURN_SORT_COLUMNS], "position"
    )
    starts = (
        indexed.groupBy("pair_id").pivot("side", list(SIDES)).agg(F.min("position"))
    )
    part = expr(
        f"(position - if(side = 'chosen', chosen, rejected)) DIV {turns_per_row}"
    )
    parts = materialize(
        _collect_pair_turns(
            _join_by_pair_id(indexed, materialize(starts)).withColumn("part", part)
        )
    )
    divergence_points = parts.groupBy("pair_id").agg(
        expr(
            "min(part) FILTER (WHERE common < greatest(size(chosen), size(rejected))) AS fork"
        )
    )
    prefix_length = expr("if(part > fork, 0, common)")
    return (
        _join_by_pair_id(parts, materialize(divergence_points))
        .withColumn("common", prefix_length)
        .drop("fork")
    )


def _segments(turns: Column, template: ChatTemplate, is_completion: bool) -> Column:
    def make_segment(text: Column, is_marker: bool, trained: Column) -> Column:
        return struct(
            text.alias("text"),
            lit(is_marker).alias("is_marker"),
            trained.alias("trained"),
        )

    def render_turn(turn: Column) -> Column:
        trained = (turn.role == template.trained_role) & is_completion
        untrained = lit(False)
        return array(
            make_segment(lit(template.opening), True, untrained),
            make_segment(concat(turn.role, lit("\n")), False, untrained),
            make_segment(turn.text, False, trained),
            make_segment(lit(template.closing), True, trained),
            make_segment(lit("\n"), False, untrained),
        )

    return flatten(transform(turns, render_turn))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Split each pair of conversations into a shared prompt and two completions.

    Both inputs have ``conv_id, turn, role, text`` and are paired on ``conv_id``. The prompt is the
    longest common prefix of turns, compared by role and text. The output columns are:

    - ``pair_id`` and ``part``. A pair is a single row, part 0, unless a side has more than
      ``turns_per_row`` turns. In that case, concatenating the parts in order gives the full texts;
    - ``prompt_turns``, and ``prompt, chosen, rejected`` as rendered text;
    - ``prompt_segments, chosen_segments, rejected_segments``: the same texts as arrays of ``text,
      is_marker, trained``. Only the text and closing marker of a completion's assistant turns are
      trained on.

    Turns are sorted by number, nulls last, then by role and text; duplicate rows count once. A null
    role or text is treated as empty, and all null ids form one pair. A side that is missing, or that
    ends with the prompt, has an empty completion. Empty inputs return no rows.
    """
    chosen_turns, rejected_turns = (
        df.selectExpr(
            "conv_id AS pair_id",
            f"'{side}' AS side",
            "turn IS NULL AS is_unnumbered",
            "turn",
            "coalesce(make_valid_utf8(role), '') AS role",
            "coalesce(make_valid_utf8(text), '') AS text",
        )
        for side, df in zip(SIDES, (chosen, rejected))
    )
    turns = chosen_turns.union(rejected_turns)
    long_pairs = (
        turns.groupBy("pair_id", "side").count().filter(col("count") > turns_per_row)
    )
    long_pairs, metrics = save_with_metrics(
        long_pairs.select("pair_id"), count=F.count("*")
    )
    if metrics["count"]:
        long_pairs = broadcast_if_small(long_pairs, metrics["count"])
        pairs = _collect_pair_turns(
            _join_by_pair_id(turns, long_pairs, "anti").withColumn("part", lit(0))
        )
        pairs = pairs.unionByName(
            _collect_long_pair_turns(
                _join_by_pair_id(turns, long_pairs, "semi"), turns_per_row
            )
        )
    else:
        pairs = _collect_pair_turns(turns.withColumn("part", lit(0)))

    segments = {
        "prompt_segments": _segments(expr("slice(chosen, 1, common)"), template, False)
    }
    for side in SIDES:
        completion = expr(f"slice({side}, common + 1, size({side}))")
        segments[f"{side}_segments"] = _segments(completion, template, True)
    return pairs.withColumns(segments).select(
        "pair_id",
        col("part").cast("long"),
        col("common").alias("prompt_turns"),
        *(
            array_join(f"{name}_segments.text", "").alias(name)
            for name in ("prompt", *SIDES)
        ),
        *segments,
    )


def _tokenize_text(tokenizer: tiktoken.Encoding, text: str) -> np.ndarray:
    parts = (
        _LONG_WHITESPACE_PATTERN.split(text) if len(text) > _MAX_SAFE_LENGTH else [text]
    )
    return np.concatenate(
        [tokenizer.encode_to_numpy(part, disallowed_special=()) for part in parts]
    )


def _encode_segments(
    tokenizer: tiktoken.Encoding, segment_lists: pa.ListArray
) -> pa.StructArray:
    """Return the token ``ids`` and loss ``mask`` for each list of segments."""
    segments = segment_lists.flatten()
    token_ids = [
        (
            [tokenizer.encode_single_token(text)]
            if is_marker
            else _tokenize_text(tokenizer, text)
        )
        for text, is_marker in zip(
            *(segments.field(name).to_pylist() for name in ("text", "is_marker"))
        )
    ]
    lengths = np.array([len(ids) for ids in token_ids], np.int64)
    offsets = arrays.lengths_to_offsets(lengths)[
        arrays.lengths_to_offsets(np.asarray(segment_lists.value_lengths()))
    ]
    columns = {
        "ids": np.concatenate([[], *token_ids], dtype=np.int32, casting="unsafe"),
        "mask": np.repeat(np.asarray(segments.field("trained"), bool), lengths),
    }
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values) for values in columns.values()
    ]
    return pa.StructArray.from_arrays(list_arrays, list(columns))


def tokenize_preferences(
    pairs: DataFrame,
    ranks_file: str,
    split_pattern: str = SPLIT_PATTERN,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Replace the segments from :func:`format_preferences` with token ids and loss masks.

    The new columns are ``prompt_ids, chosen_ids, chosen_mask, rejected_ids, rejected_mask``.
    ``ranks_file`` is a ``.tiktoken`` vocabulary and is only needed on the driver. The two markers
    become special tokens with the next available ids. Segments are encoded separately, so no token
    crosses a mask boundary, and a literal marker inside a turn is encoded as ordinary text.
    """
    entries = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    special_tokens = dict(
        zip((template.opening, template.closing), count(max(ranks.values()) + 1))
    )
    vocabulary = pairs.sparkSession.sparkContext.broadcast(ranks)

    @arrow_udf("array<struct<ids: array<int>, mask: array<boolean>>>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = tiktoken.Encoding(
            "chat",
            pat_str=split_pattern,
            mergeable_ranks=vocabulary.value,
            special_tokens=special_tokens,
        )
        for batch in batches:
            offsets = arrays.lengths_to_offsets(np.asarray(batch.value_lengths()))
            yield pa.ListArray.from_arrays(
                offsets, _encode_segments(tokenizer, batch.flatten())
            )

    segment_cols = [f"{name}_segments" for name in ("prompt", *SIDES)]
    tokens = col(segment_cols[0])
    columns = {"prompt_ids": tokens[0].ids}
    for index, side in enumerate(SIDES, 1):
        columns |= {
            f"{side}_ids": tokens[index].ids,
            f"{side}_mask": tokens[index].mask,
        }
    return (
        pairs.withColumn(segment_cols[0], encode(array(*segment_cols)))
        .withColumns(columns)
        .drop(*segment_cols)
    )
