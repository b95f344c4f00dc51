"""Rendering a conversation among several parties once from the side of each.

Everything here is built-in SQL, and the texts are shuffled once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    floor,
    length,
    lit,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from isotherm.llm.frames import lookup_join, evaluate_once, total, clean_text
from isotherm.operators.grouping import aggregate
from isotherm.operators.skew import salted_join
from isotherm.operators.timeline import Timeline, running
from isotherm.sources.storage import materialize

# The markers of the ChatML format.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"


def build_speaker_examples(
    turns: DataFrame,
    speaker: str = "role",
    narrators: Sequence[str] = ("system",),
    part_turns: int = 512,
) -> DataFrame:
    """One training example per conversation and participant, who plays the ``assistant``.

    ``turns`` has ``conv_id``, ``turn``, ``text`` and the column ``speaker``. The other participants
    become named users, and ``narrators`` give system messages. An example has its ``messages``, the
    rendered ``text``, and a ``mask``: the code points, end excluded, of what the assistant says,
    with the closing marker. ``n_trained`` is their number. Markers within a message are defused.

    A conversation longer than ``part_turns`` continues in a further ``part``, which is rendered for
    those who speak in it. It opens with all earlier system messages, outside the mask, and each
    once where it last stood. So no turn or instruction is lost, and only these add to a part.

    A null speaker is named ``unknown``, a null text is empty, and a null ``conv_id`` is an id like
    any other. Null turn numbers come first, and ties are ordered by a hash of the message. Repeated
    rows count once. Other columns are ignored. Narrators alone, or no rows, give no example.
    """
    if part_turns < 1:
        raise ValueError("a part needs at least one turn")
    name = coalesce(col(speaker).cast("string"), lit(UNKNOWN_SPEAKER))
    said = turns.select(
        "conv_id", "turn", name.alias("speaker"), clean_text().alias("text")
    )
    said = said.withColumn("digest", xxhash64("speaker", "text"))
    said, part = _assign_parts(said, part_turns)
    said = said.select(
        "conv_id", part.alias("part"), "turn", "digest", "speaker", "text"
    )
    said = _propagate_system_messages(said, narrators)
    dialogues = said.groupBy("conv_id", "part").agg(
        sort_array(collect_set(struct("turn", "digest", "speaker", "text"))).alias(
            "said"
        )
    )

    participants = array_except(
        "said.speaker", lit(list(narrators)).cast("array<string>")
    )
    views = dialogues.withColumn("assistant", explode(participants))
    views, messages = evaluate_once(
        views, transform("said", lambda turn: _build_message(turn, narrators))
    )
    views, mask = evaluate_once(views, _build_loss_mask(messages))
    return views.select(
        "conv_id",
        "part",
        "assistant",
        messages.alias("messages"),
        array_join(transform(messages, _render_message), "").alias("text"),
        mask.alias("mask"),
        total(transform(mask, lambda span: span["end"] - span["start"])).alias(
            "n_trained"
        ),
    )


def _assign_parts(said: DataFrame, part_turns: int) -> tuple[DataFrame, Column]:
    """The part that each message falls into, worked out from counts without moving any text.

    Messages with one turn number share its stretch of the conversation, ordered by hash.
    """
    counts = aggregate(said, ["conv_id", "turn"], "count(DISTINCT digest) AS n")
    places = (
        Timeline.of(counts, ["conv_id"], ["turn"]).add(reach=running("sum", "n")).rows()
    )
    beyond_first = places.filter(col("reach") > part_turns)
    keys = {name: col(name) for name in ("conv_id", "turn")}
    said, place = lookup_join(said, beyond_first, col("digest"), **keys)
    among_ties = floor((col("digest") / 2.0**64 + 0.5) * place["n"])
    position = coalesce(place["reach"] - place["n"] + among_ties, lit(0))
    return said, floor(position / part_turns)


def _propagate_system_messages(said: DataFrame, narrators: Sequence[str]) -> DataFrame:
    """Copy the system messages into all later parts, where their turn numbers put them first."""
    # Within a struct, null ids join like any other.
    conversation = struct("conv_id").alias("conversation")
    later = materialize(said.filter("part > 0").select(conversation, "part").distinct())
    if later.isEmpty():
        return said
    narrated = said.filter(col("speaker").isin(*narrators)).withColumnRenamed(
        "part", "origin"
    )
    copies = salted_join(
        materialize(narrated.select("*", conversation)), later, ["conversation"]
    )
    keys = ["conv_id", "part", "digest", "speaker", "text"]
    return said.unionByName(
        aggregate(copies.filter("origin < part"), keys, "max(turn) AS turn")
    )


def _build_message(turn: Column, narrators: Sequence[str]) -> Column:
    own = turn["speaker"] == col("assistant")
    narrated = turn["speaker"].isin(*narrators)
    name = regexp_replace(turn["speaker"], r"[\s<|>]+", "_")
    return struct(
        when(own, "assistant").when(narrated, "system").otherwise("user").alias("role"),
        when(~own & ~narrated, name).alias("name"),
        replace(turn["text"], lit("<|im_"), lit("<| im_")).alias("content"),
    )


def _render_header(message: Column) -> Column:
    speaker = concat_ws(" name=", message["role"], message["name"])
    return concat(lit(OPEN), speaker, lit("\n"))


def _render_message(message: Column) -> Column:
    return concat(_render_header(message), message["content"], lit(f"{CLOSE}\n"))


def _build_loss_mask(messages: Column) -> Column:
    def step(so_far: Column, message: Column) -> Column:
        start = so_far["length"] + length(_render_header(message))
        end = start + length(message["content"]) + len(CLOSE)
        more = array_append(
            so_far["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["role"] == "assistant", more).otherwise(so_far["spans"])
        return struct((end + 1).alias("length"), spans.alias("spans"))

    nothing = expr("struct(0L, array())").cast(
        "struct<length: long, spans: array<struct<start: long, end: long>>>"
    )
    return F.aggregate(messages, nothing, step)["spans"]
