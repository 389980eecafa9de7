"""Convert chat logs to training text using only DataFrame operations.

Many loggers write the full conversation after each exchange, so logs contain many snapshots that are
prefixes of longer ones. A rolling hash over each conversation's turns identifies every prefix, an
anti-join drops conversations that are a prefix of a longer one, and the rest are rendered.

Conversations are split into *parts* of consecutive turn numbers, so no task has to hold a very long one in full.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    length,
    lit,
    lower,
    nullif,
    pmod,
    replace,
    row_number,
    sha2,
    sort_array,
    struct,
    trim,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from playledger.llm.documents import text_or_empty
from playledger.operators.ordering import sum_preceding
from playledger.sources.scratch import materialize

TURNS_PER_PART = 1024

_ROLE_ORDER = ("system", "user", "assistant")
_TURN_SORT_KEYS = ["turn", "precedence", "digest"]
_PART_KEYS = ["conv_id", "part"]
_HASH_HALVES = ("high", "low")
_NULL_TURN_SENTINEL = 1 << 62


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, newline, text, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def defused(self, text: Column) -> Column:
        """Escape turn delimiters in logged text by inserting a space, so they cannot open or close a turn."""
        for delimiter in (self.opening, self.closing):
            text = replace(text, lit(delimiter), lit(f"{delimiter[0]} {delimiter[1:]}"))
        return text


def _prepare_turns(conversations: DataFrame, turns_per_part: int) -> DataFrame:
    role = coalesce(nullif(lower(trim("role")), lit("")), lit("unknown"))
    turns = conversations.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        col("turn").cast("long").alias("turn"),
        role.alias("role"),
        text_or_empty().alias("text"),
    )
    content_key = concat_ws(":", length("role"), "role", "text")
    # Null turn numbers sort last and are hashed across sixteen extra parts to limit skew.
    fallback_turn = (
        _NULL_TURN_SENTINEL + pmod(xxhash64(content_key), lit(16)) * turns_per_part
    )
    numbered_turns = turns.withColumn("turn", coalesce("turn", fallback_turn))
    return numbered_turns.withColumns(
        {
            "part": col("turn") - pmod("turn", lit(turns_per_part)),
            "precedence": array_position(lit(list(_ROLE_ORDER)), col("role")),
            "digest": unhex(sha2(content_key, 256)),
        }
    )


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute a 128-bit hash of every conversation prefix, flagging full conversations with ``is_whole``.

    The hash is a cumulative XOR of per-turn hashes, each based on the turn's content and position.
    XOR is associative, so each part is hashed independently and then combined with the preceding parts' total.
    """
    turn_window = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy(*_TURN_SORT_KEYS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    part_window = Window.partitionBy("conv_id").orderBy("part")
    preceding_window = part_window.rowsBetween(Window.unboundedPreceding, -1)

    digests = materialize(turns.select(*_PART_KEYS, *_TURN_SORT_KEYS).distinct())
    part_sizes = digests.groupBy(*_PART_KEYS).count()
    total_turns = F.sum("count").over(Window.partitionBy("conv_id"))
    part_offsets = part_sizes.select(
        *_PART_KEYS,
        sum_preceding("count", part_window).alias("before"),
        total_turns.alias("length"),
    )
    position = col("before") + row_number().over(turn_window)
    turn_hashes = (
        digests.join(part_offsets, _PART_KEYS)
        .withColumn("position", position)
        .withColumns(
            {half: xxhash64(lit(half), "position", "digest") for half in _HASH_HALVES}
        )
    )
    part_hashes = turn_hashes.groupBy(*_PART_KEYS).agg(
        *(bit_xor(half).alias(half) for half in _HASH_HALVES)
    )
    carry_cols = (
        zeroifnull(bit_xor(half).over(preceding_window)).alias(f"carried_{half}")
        for half in _HASH_HALVES
    )
    hash_cols = (
        bit_xor(half).over(turn_window).bitwiseXOR(col(f"carried_{half}")).alias(half)
        for half in _HASH_HALVES
    )
    is_whole = (col("position") == col("length")).alias("is_whole")
    return materialize(
        turn_hashes.join(
            part_hashes.select(*_PART_KEYS, *carry_cols), _PART_KEYS
        ).select("conv_id", is_whole, *hash_cols)
    )


def find_maximal_conversations(
    conversations: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return ``conv_id`` and the number of ``copies`` of each conversation that is not a prefix of a longer one.

    Identical conversations are deduplicated to the smallest id. Comparison uses the ordered roles and texts
    of the turns, not the turn numbers themselves. Diverging branches are all kept.
    """
    prefixes = _compute_prefix_hashes(_prepare_turns(conversations, turns_per_part))
    # Both sides of the join have one row per hash, however many conversations share a prefix.
    full_hashes = (
        prefixes.filter("is_whole")
        .groupBy(*_HASH_HALVES)
        .agg(F.min("conv_id"), count("*"))
    )
    proper_prefixes = prefixes.filter("NOT is_whole").select(*_HASH_HALVES).distinct()
    return (
        full_hashes.join(proper_prefixes, list(_HASH_HALVES), "left_anti")
        .drop(*_HASH_HALVES)
        .toDF("conv_id", "copies")
    )


def render_conversations(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations in a chat log (``conv_id``, ``turn``, ``role``, ``text``).

    Conversations are selected by ``find_maximal_conversations``. Returns ``conv_id``, ``part``, ``n_turns``,
    ``text`` and ``trained_spans``: the ``start`` and exclusive ``end`` code point offsets of the trained role's
    messages, including the closing delimiter. Each row covers ``turns_per_part`` turn numbers starting at
    ``part``, so all but the longest conversations produce a single row with part 0. Concatenating a
    conversation's rows in part order gives its full text.

    Roles are trimmed and lowercased, and default to "unknown". Null text renders as an empty turn, and text
    is never truncated. Duplicate rows count once. Ties on turn number are ordered by role (other, system,
    user, assistant), then by digest; null turn numbers sort last, in separate parts. Rows with a null
    ``conv_id`` are dropped, and empty input produces empty output.
    """
    turns = _prepare_turns(conversations, turns_per_part)
    maximal_ids = find_maximal_conversations(conversations, turns_per_part)
    maximal_parts = (
        turns.select(*_PART_KEYS).distinct().join(maximal_ids, "conv_id", "left_semi")
    )
    # Shuffle the text only once: the join, window and aggregation below all reuse this partitioning.
    distinct_turns = (
        turns.repartition(*_PART_KEYS)
        .join(maximal_parts, _PART_KEYS, "left_semi")
        .distinct()
    )

    header = concat(lit(template.opening), template.defused(col("role")), lit("\n"))
    body = concat(template.defused(col("text")), lit(template.closing))
    rendered_turns = distinct_turns.withColumns({"header": header, "body": body})
    turns_with_size = rendered_turns.withColumn(
        "size", length("header") + length("body") + 1
    )
    body_start = sum_preceding(
        "size", Window.partitionBy(*_PART_KEYS).orderBy(*_TURN_SORT_KEYS)
    ) + length("header")
    span = struct("start", (col("start") + length("body")).alias("end"))
    sorted_turns = sort_array(
        collect_list(struct("start", concat("header", "body", lit("\n")).alias("text")))
    )
    return (
        turns_with_size.withColumn("start", body_start)
        .groupBy(*_PART_KEYS)
        .agg(
            count("*").alias("n_turns"),
            array_join(sorted_turns["text"], "").alias("text"),
            sort_array(
                collect_list(when(col("role") == template.trained_role, span))
            ).alias("trained_spans"),
        )
    )
