"""Render conversations as training examples from each participant's perspective."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    floor,
    length,
    lit,
    pmod,
    regexp_replace,
    reverse,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from fanpulse.llm.corpus import text_or_empty
from fanpulse.operators.joins import join_lookup, semi_join
from fanpulse.workspace import materialize

# ChatML message delimiters, and a pattern that matches them in user-supplied text.
MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>"
CHATML_MARKER_PATTERN = r"<\|(im_start|im_end)\|>"
SYSTEM, UNNAMED = "system", "unknown"
LAST_TURN = (1 << 63) - 1
TIEBREAK_BUCKETS = 1 << 30
# Running totals use nested turn ranges, each this many bits wider than the last, so that window partitions stay
# bounded regardless of conversation length.
RANGE_BITS = (9, 18, 18)
PART_KEY = ["conversation", "part"]


def _escape_chatml_markers(text: Column) -> Column:
    return regexp_replace(text, CHATML_MARKER_PATTERN, "<| $1 |>")


def _prepare_messages(turns: DataFrame, speaker_column: str) -> DataFrame:
    name = trim(
        regexp_replace(
            _escape_chatml_markers(text_or_empty(speaker_column)), r"\s+", " "
        )
    )
    messages = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        struct("conv_id").alias("conversation"),
        coalesce(col("turn").cast("long"), lit(LAST_TURN)).alias("turn"),
        when(name == "", UNNAMED).otherwise(name).alias("speaker"),
        _escape_chatml_markers(text_or_empty("text")).alias("text"),
    )
    return messages.withColumn(
        "lot", pmod(xxhash64("speaker", "text"), lit(TIEBREAK_BUCKETS))
    )


def _with_preceding_size(
    sizes: DataFrame, range_bits: tuple[int, ...] = RANGE_BITS
) -> DataFrame:
    """Add ``earlier``, the total size of the conversation's preceding turns, to ``(conversation, turn, size)`` rows."""
    if not range_bits:
        running_total = F.sum("size").over(
            Window.partitionBy("conversation").orderBy("turn")
        )
        return sizes.withColumn("earlier", running_total - col("size"))
    keys = ["conversation", "range"]
    bucketed = sizes.withColumn("range", shiftright("turn", range_bits[0]))
    totals = (
        bucketed.groupBy(*keys).agg(F.sum("size")).toDF("conversation", "turn", "size")
    )
    offsets = (
        _with_preceding_size(totals, range_bits[1:])
        .select("conversation", "turn", "earlier")
        .toDF(*keys, "offset")
    )
    preceding_size = (
        col("offset")
        + F.sum("size").over(Window.partitionBy(*keys).orderBy("turn"))
        - col("size")
    )
    return bucketed.join(offsets, keys).select(
        "conversation", "turn", "size", preceding_size.alias("earlier")
    )


def _with_parts(
    messages: DataFrame, long_conversations: DataFrame, part_size: int
) -> DataFrame:
    """Split long conversations into parts by the running count of distinct messages.

    Messages with the same turn are ordered and assigned to parts by their tiebreak hash, ``lot``.
    """
    sort_keys = semi_join(
        messages.select("conversation", "turn", "lot"),
        long_conversations,
        ["conversation"],
    ).distinct()
    sizes = materialize(
        sort_keys.groupBy("conversation", "turn").agg(count("*").alias("size"))
    )
    overflow = materialize(
        _with_preceding_size(sizes).filter(col("earlier") + col("size") > part_size)
    )
    position = col("earlier") + floor(col("size") * (col("lot") / TIEBREAK_BUCKETS))
    part = coalesce(floor(position / part_size), lit(0)).alias("part")
    joined = join_lookup(messages, overflow, ["conversation", "turn"], "left")
    return joined.select(
        "conversation", part, struct("turn", "lot", "speaker", "text").alias("message")
    )


def _collect_messages(messages: DataFrame) -> DataFrame:
    return messages.groupBy(*PART_KEY).agg(
        sort_array(collect_set("message")).alias("messages")
    )


def _build_part_contexts(messages: DataFrame, context_size: int) -> DataFrame:
    """Build the context for each part after the first: the earliest prior system message and the previous part's tail."""
    tail = F.slice(reverse("messages"), 1, context_size).alias("end")
    tails = materialize(
        _collect_messages(messages).select(
            "conversation", (col("part") + 1).alias("part"), tail
        )
    )
    first = F.min(struct("part", "message")).alias("opening")
    system_prompts = materialize(
        messages.filter(col("message.speaker") == SYSTEM)
        .groupBy("conversation")
        .agg(first)
    )
    system_prompt = when(col("opening.part") < col("part"), col("opening.message"))
    context = sort_array(
        array_distinct(array_compact(array_append("end", system_prompt)))
    )
    return join_lookup(tails, system_prompts, ["conversation"], "left").select(
        *PART_KEY, context.alias("context")
    )


def _build_segment(message: Column) -> Column:
    speaker = message["speaker"]
    is_assistant = speaker == col("participant")
    role = (
        when(is_assistant, "assistant")
        .when(speaker == SYSTEM, SYSTEM)
        .otherwise(concat(lit("user name="), speaker))
    )
    header = concat(lit(MESSAGE_START), role, lit("\n"))
    body = concat(message["text"], lit(MESSAGE_END))
    return struct(header.alias("header"), body.alias("body"), is_assistant.alias("own"))


def _render_segments(segments: Column) -> Column:
    return concat_ws(
        "",
        transform(segments, lambda seg: concat(seg["header"], seg["body"], lit("\n"))),
    )


def _extend_mask(so_far: Column, segment: Column) -> Column:
    start = so_far["length"] + length(segment["header"])
    end = start + length(segment["body"])
    extended = array_append(
        so_far["spans"], struct(start.alias("start"), end.alias("end"))
    )
    spans = when(segment["own"], extended).otherwise(so_far["spans"])
    return struct((end + 1).alias("length"), spans.alias("spans"))


def rotate_perspectives(
    turns: DataFrame,
    speaker_column: str = "role",
    part_size: int = 512,
    context_size: int = 32,
) -> DataFrame:
    """Render each conversation in ChatML once per participant, from ``(conv_id, turn, <speaker_column>, text)`` rows.

    The ``participant`` takes the assistant role and the others become named users. ``system`` keeps its role and is
    not treated as a participant. ``loss_spans`` is the loss mask: the code point ranges of ``text`` to train on,
    covering the participant's messages and their end markers. ChatML markers in messages or names are escaped.

    A conversation of at most ``part_size`` messages is rendered whole, regardless of its turn numbers. Longer ones are
    split into rows of about that many messages, numbered by ``part``. Each later part starts with the conversation's
    first system message and the last ``context_size`` messages of the previous part, excluded from the mask.
    ``offset`` marks where the row's own ``n_messages`` begin, so concatenating each part's text from that offset
    reconstructs the full rendering. Messages are never truncated.

    Null text is treated as empty, a null or blank speaker becomes ``unknown``, null turns sort last, and rows with a
    null ``conv_id`` form one conversation. Duplicate rows are dropped. Messages with the same turn are all kept and
    ordered by hash. Other columns are ignored. Empty input and system-only conversations produce no rows.
    """
    prepared = _prepare_messages(turns, speaker_column)
    long_conversations = materialize(
        prepared.groupBy("conversation").count().filter(col("count") > part_size)
    )
    messages = _with_parts(prepared, long_conversations, part_size)
    contexts = _build_part_contexts(
        semi_join(messages, long_conversations, ["conversation"]), context_size
    )
    speakers = prepared.filter(col("speaker") != SYSTEM).select(
        "conversation", col("speaker").alias("participant")
    )
    participants = join_lookup(
        messages.select(*PART_KEY).distinct(),
        materialize(speakers.distinct()),
        ["conversation"],
    )
    perspectives = (
        _collect_messages(messages)
        .join(contexts, PART_KEY, "left")
        .join(participants, PART_KEY)
    )
    prefix = _render_segments(transform("context", _build_segment))
    segments = transform("messages", _build_segment)

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_mask = struct(length("opening").alias("length"), empty_spans.alias("spans"))
    return perspectives.withColumns({"opening": prefix, "segments": segments}).select(
        "conversation.conv_id",
        "participant",
        "part",
        size("segments").alias("n_messages"),
        concat("opening", _render_segments(col("segments"))).alias("text"),
        length("opening").alias("offset"),
        aggregate("segments", initial_mask, _extend_mask)["spans"].alias("loss_spans"),
    )
