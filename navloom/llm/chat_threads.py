"""Reconstruct conversations from threads with quoted replies, and strip the quotations.

Quoted passages are normalised, hashed and joined to their source messages. This identifies each
message's parent and which of its marked lines are quotations. The first reply to a message
continues its conversation, and each later reply starts a branch. Links are computed from keys and
hashes, the text is joined back and stripped last, and no step needs a whole thread in one task.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    floor,
    format_string,
    inline,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from navloom.llm.arrays import sizes_to_offsets, to_list_array
from navloom.llm.columns import drop_positions
from navloom.llm.numbering import with_group_row_number
from navloom.llm.quotes import parse_message
from navloom.llm.texts import TextBuffer, build_byte_table, map_texts, utf8_bytes
from navloom.operators.joins import lookup
from navloom.scratch import materialize

UNKNOWN_ROLE = "unknown"
ASSISTANT_ROLE = "assistant"

# Maximum number of consecutive messages of a thread whose quotations are matched in one task.
MESSAGES_PER_BLOCK = 4096

_LINE_FIELDS = ("depth", "piece", "length", "n_probes")
_PARSED_SCHEMA = (
    "struct<pieces: array<string>, mentions: array<struct<"
    "depth: int, piece: int, length: int, n_probes: int, passages: array<long>>>>"
)
_NON_NEWLINE_CLASS = build_byte_table(b"\n", negate=True)


def link_replies(
    messages: DataFrame, *, block_messages: int = MESSAGES_PER_BLOCK
) -> DataFrame:
    """Link each message to its parent, using ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns those columns with quotations stripped from the text, plus ``position`` (the zero-based
    index within the thread), ``parent`` (the parent's position) and ``quotes_parent``. The parent
    is the earlier message in the thread that is quoted at the lowest depth, with ties broken by
    greatest quoted length and then by recency. A passage found in several earlier messages is
    attributed to the latest, with its length divided by the number of sources. A message that
    quotes none links to the previous message. ``block_messages`` does not affect the result.

    A line starting with ``>`` is a quotation if most of its passages occur in earlier messages.
    Any four consecutive words, or a complete shorter sentence or line, can be matched. Other such
    lines (e.g. a prompt or a verse) are kept, unless they follow an attribution like "Kim wrote:".
    Those are removed even though their source is not in the thread, and are counted in
    ``n_unsourced_lines``.

    Duplicate rows count once. Messages with the same turn are ordered by role and then by hash, and
    null turns sort first. Rows with a null ``conv_id`` form one thread. A null role becomes
    "unknown" and null text becomes empty. Other columns are ignored, and empty input stays empty.
    """
    parsed = materialize(_parse_messages(messages))
    linked = _with_unquoted_text(_build_reply_links(parsed, block_messages), parsed)
    return linked.select(
        "key.conv_id",
        "key.turn",
        "key.role",
        "text",
        "position",
        "parent",
        "quotes_parent",
        "n_unsourced_lines",
    )


def build_conversations(messages: DataFrame, *, max_messages: int = 256) -> DataFrame:
    """Return one row per reply chain found by :func:`link_replies`, with its ``messages``.

    ``branch`` is the position of the chain's first message, and ``replies_to`` is the parent
    position of the row's first message. Chains longer than ``max_messages`` are split across rows,
    numbered from 0 in ``part``. Each message appears in ``messages`` of exactly one row, after its
    parent. ``context`` holds the first message's parent and, if that is an assistant message, its
    prompt. This makes each row self-contained without training on any message twice.
    """
    parsed = materialize(_parse_messages(messages))
    links = materialize(_build_reply_links(parsed, MESSAGES_PER_BLOCK))
    distance = coalesce("distance", lit(0))
    chains = lookup(
        links, _find_chain_positions(links), ["thread", "position"], "left"
    ).withColumns(
        {"branch": coalesce("head", "position"), "part": floor(distance / max_messages)}
    )

    def get_parents(replies: DataFrame) -> DataFrame:
        parent_keys = replies.select(
            "thread", "branch", "part", col("parent").alias("position")
        )
        return lookup(parent_keys, links, ["thread", "position"])

    parents = materialize(get_parents(chains.filter(distance % max_messages == 0)))
    context = parents.unionByName(
        get_parents(parents.filter(col("key.role") == ASSISTANT_ROLE))
    )
    own_rows = chains.select(*context.columns, lit(True).alias("is_own"))
    rows = _with_unquoted_text(
        own_rows.unionByName(context.withColumn("is_own", lit(False))), parsed
    )
    is_own = col("is_own")
    message = struct("position", "key.turn", "key.role", "text")
    return rows.groupBy("key.conv_id", "branch", "part").agg(
        F.max(when(~is_own, col("position"))).alias("replies_to"),
        count_if(is_own & col("quotes_parent")).alias("n_quote_links"),
        F.sum(when(is_own, col("n_unsourced_lines"))).alias("n_unsourced_lines"),
        sort_array(collect_list(when(~is_own, message))).alias("context"),
        sort_array(collect_list(when(is_own, message))).alias("messages"),
    )


def render_chat(
    messages: Column | str, template: str = "<|%s|>\n%s<|end|>\n"
) -> Column:
    """Render the messages as one training string. ``template`` takes the role and the text."""
    turns = transform(messages, lambda msg: format_string(template, msg.role, msg.text))
    return array_join(turns, "")


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message and add a ``key`` for deduplication and ordering.

    The ``message`` ids are non-deterministic, so materialise the result before relying on them.
    """

    def parse_batch(texts: list[bytes]) -> pa.Array:
        parsed = [parse_message(text.decode(errors="replace")) for text in texts]
        *columns, passages = zip(
            *(mention for msg in parsed for mention in msg.mentions)
        )
        lines = TextBuffer(["\n".join(group).encode() for group in passages]).words(
            _NON_NEWLINE_CLASS
        )
        fields = {
            name: pa.array(values, pa.int32())
            for name, values in zip(_LINE_FIELDS, columns)
        }
        fields["passages"] = to_list_array(lines.hashes().view("<i8"), lines.bounds)
        n_mentions = [len(msg.mentions) for msg in parsed]
        mentions = to_list_array(
            pa.record_batch(fields).to_struct_array(), sizes_to_offsets(n_mentions)
        )
        pieces = pa.array([msg.pieces for msg in parsed], pa.list_(pa.string()))
        return pa.record_batch(
            {"pieces": pieces, "mentions": mentions}
        ).to_struct_array()

    # Wrapping the key columns in a struct makes the joins null-safe.
    role = coalesce("role", lit(UNKNOWN_ROLE)).alias("role")
    key = struct("conv_id", "turn", role, xxhash64(utf8_bytes("text")).alias("digest"))
    parsed = messages.select(
        key.alias("key"), map_texts(parse_batch, "text", _PARSED_SCHEMA).alias("parsed")
    )
    return parsed.select(
        monotonically_increasing_id().alias("message"), "key", "parsed.*"
    )


def _with_unquoted_text(links: DataFrame, parsed: DataFrame) -> DataFrame:
    """Add ``text`` with quoted pieces removed, and count the lines removed without a source."""
    remaining = col("left")
    joined = lookup(links, parsed.select("message", "pieces"), ["message"])
    stripped = joined.withColumn(
        "left", drop_positions(col("pieces"), col("quoted_pieces"))
    )
    return stripped.select(
        *links.columns,
        array_join(remaining, "\n").alias("text"),
        (size(remaining) - size(array_compact(remaining))).alias("n_unsourced_lines"),
    )


def _build_reply_links(parsed: DataFrame, block_messages: int) -> DataFrame:
    """Deduplicate messages by key and add ``position``, ``parent`` and ``quoted_pieces``."""
    keys = parsed.groupBy("key").agg(F.min("message").alias("message"))
    keys = keys.withColumn("thread", struct("key.conv_id"))
    numbered = materialize(with_group_row_number(keys, "thread", ["key"], "position"))
    with_blocks = numbered.withColumn("block", floor(col("position") / block_messages))
    mentions = _extract_mentions(with_blocks, parsed)
    long_threads = numbered.filter(col("position") == block_messages).select("thread")
    if not long_threads.isEmpty():
        long_thread_mentions = _extract_mentions(
            lookup(with_blocks, long_threads, ["thread"]), parsed
        )
        mentions = mentions.unionByName(_aggregate_earlier_blocks(long_thread_mentions))
    prev_position = when(col("position") > 0, col("position") - 1)
    return lookup(
        numbered, _resolve_quotations(mentions), ["thread", "position"], "left"
    ).select(
        *numbered.columns,
        coalesce("quoted", prev_position).alias("parent"),
        col("quoted").isNotNull().alias("quotes_parent"),
        "quoted_pieces",
    )


def _extract_mentions(with_blocks: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return each message's original and quoted passages. ``n`` is the message count per row."""
    joined = with_blocks.join(parsed.select("message", "mentions"), "message")
    return joined.select("thread", "block", "position", lit(1).alias("n"), "mentions")


def _explode_passages(messages: DataFrame) -> DataFrame:
    lines = messages.select("thread", "block", "position", "n", inline("mentions"))
    return lines.withColumn("passage", explode("passages")).drop("passages")


def _aggregate_earlier_blocks(messages: DataFrame) -> DataFrame:
    """For each passage quoted in a block, aggregate its sources in earlier blocks into one row."""
    is_original = col("depth") == 0
    passages = _explode_passages(messages)
    block_stats = passages.groupBy("thread", "passage", "block").agg(
        F.max(when(is_original, col("position"))).alias("position"),
        count_if(is_original).alias("n"),
        bool_or(~is_original).alias("is_quoted"),
    )
    window = Window.partitionBy("passage", "thread").orderBy("block")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    running_aggs = {
        "position": F.max("position").over(window),
        "n": F.sum("n").over(window),
    }
    sources = block_stats.withColumns(running_aggs).filter(
        col("is_quoted") & (col("n") > 0)
    )
    zero_fields = [lit(0).alias(name) for name in _LINE_FIELDS]
    mentions = array(struct(*zero_fields, array("passage").alias("passages"))).alias(
        "mentions"
    )
    return sources.select("thread", "block", "position", "n", mentions)


def _resolve_quotations(messages: DataFrame) -> DataFrame:
    """Return each quoting message's ``quoted_pieces`` and most directly ``quoted`` position.

    Quotations are matched to their sources with an as-of join on position, implemented as a window
    over each passage. This avoids join fan-out, however many messages contain a passage.
    """
    message_key = ("thread", "block", "position")
    is_original = col("depth") == 0
    passages = _explode_passages(messages.repartition("thread", "block"))
    # Sort a message's quotations before its original text so that it cannot match itself.
    window = Window.partitionBy("passage", "thread", "block").orderBy(
        "position", is_original
    )
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    source_cols = {
        "quoted": F.max(when(is_original, col("position"))).over(window),
        "n_sources": F.sum(when(is_original, col("n"))).over(window),
    }
    matched = passages.withColumns(source_cols).filter(
        ~is_original & col("quoted").isNotNull()
    )
    lines = matched.groupBy(*message_key, *_LINE_FIELDS, "quoted").agg(
        count("*").alias("n_hits"), F.min("n_sources").alias("n_sources")
    )

    n_found = F.sum("n_hits").over(Window.partitionBy(*message_key, "piece"))
    quoted_lines = lines.withColumn("n_found", n_found).filter(
        2 * col("n_found") > col("n_probes")
    )
    hit_ratio = least("n_hits", "n_probes") / col("n_probes")
    candidates = quoted_lines.groupBy(*message_key, "depth", "quoted").agg(
        F.sum(ceil(col("length") * hit_ratio / col("n_sources"))).alias("weight"),
        collect_list("piece").alias("pieces"),
    )
    best_source = max_by("quoted", struct(-col("depth"), "weight", "quoted")).alias(
        "quoted"
    )
    pieces = flatten(collect_list("pieces")).alias("quoted_pieces")
    return candidates.groupBy(*message_key).agg(best_source, pieces).drop("block")


def _find_chain_positions(links: DataFrame) -> DataFrame:
    """Return the chain ``head`` of each first reply and its ``distance`` from that head.

    Uses pointer jumping, so the number of iterations is logarithmic in the chain length.
    """
    replies = links.filter(col("parent").isNotNull())
    first_replies = replies.groupBy("thread", col("parent").alias("head")).agg(
        F.min("position")
    )
    columns = ("thread", "head", "position", "distance")
    pointers = materialize(
        first_replies.select("*", lit(1).cast("long")).toDF(*columns)
    )
    stride, distance = 1, col("distance")
    while not (active := pointers.filter(distance == stride)).isEmpty():
        ancestors = pointers.toDF("thread", "next_head", "head", "further")
        updated = lookup(active, ancestors, ["thread", "head"], "left").select(
            "thread",
            coalesce("next_head", "head"),
            "position",
            distance + coalesce("further", lit(0)),
        )
        pointers = materialize(pointers.filter(distance < stride).union(updated))
        stride *= 2
    return pointers
