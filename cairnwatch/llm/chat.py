"""Render a multi-party conversation once per participant, as training text with loss masks.

From a participant's perspective, their own turns have the assistant role and every other
participant is a named user. For example, from ``bob``'s perspective::

    <|im_start|>user name=alice
    Is the pass open?<|im_end|>
    <|im_start|>assistant
    Since Monday.<|im_end|>

Only ``Since Monday.<|im_end|>`` contributes to the loss.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnwatch.operators.joins import lookup_join
from cairnwatch.operators.ordered import with_row_index
from cairnwatch.sources.workspace import stage

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"


def render_speaker_perspectives(
    turns: DataFrame, speaker: str = "role", turns_per_part: int = 512
) -> DataFrame:
    """Render each conversation from the perspective of each of its participants.

    Returns ``conv_id``, ``perspective``, ``part``, ``n_turns``, ``text`` and ``loss_spans``.

    ``turns`` must have ``conv_id``, ``turn``, ``text`` and the ``speaker`` column. Every speaker
    except ``system`` is a participant. ``loss_spans`` are end-exclusive code point ranges in
    ``text`` that cover the participant's messages and their end markers. Conversations longer than
    ``turns_per_part`` are split into parts, numbered from 0, that concatenate to the full text.

    Turns are ordered by turn number (nulls first), with ties broken by speaker and text hash.
    Duplicate rows are kept, and null text is treated as empty. Turns with a null speaker appear as
    the user ``unknown`` in all perspectives, and turns with a null ``conv_id`` are dropped. Turn
    markers in names and text are sanitized so that a speaker cannot inject a turn.
    """
    text = F.replace(F.coalesce("text", F.lit("")), F.lit("<|im_"), F.lit("< |im_"))
    messages = turns.select(
        "conv_id", "turn", F.col(speaker).alias("speaker"), text.alias("text")
    )
    messages = messages.filter(F.isnotnull("conv_id")).withColumn(
        "check", F.xxhash64("text")
    )
    indexed = with_row_index(
        messages, ["turn", "speaker", "check"], "position", per=["conv_id"]
    )
    parts = indexed.groupBy(
        "conv_id", F.floor(F.col("position") / turns_per_part).alias("part")
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "speaker", "text")))

    speakers = messages.filter(F.col("speaker") != SYSTEM).select("conv_id", "speaker")
    participants = stage(speakers.distinct().toDF("conv_id", "perspective"))
    perspectives = lookup_join(
        parts.agg(sorted_turns.alias("turns")), participants, ["conv_id"]
    )
    perspectives = perspectives.withColumn("turns", F.transform("turns", _format_turn))
    rendered = F.transform(
        "turns", lambda turn: F.concat(turn.header, turn.body, F.lit("\n"))
    )
    return perspectives.select(
        "conv_id",
        "perspective",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(rendered, "").alias("text"),
        _loss_spans().alias("loss_spans"),
    )


def _format_turn(turn: Column) -> Column:
    """Build a turn's ``header``, ``body`` and ``own`` flag for the row's perspective."""
    is_own = turn.speaker.eqNullSafe(F.col("perspective"))
    name = F.regexp_replace(
        F.coalesce(turn.speaker, F.lit(UNKNOWN_SPEAKER)), r"(?U)[\s<>]", "_"
    )
    role = F.when(is_own, "assistant").when(turn.speaker == SYSTEM, SYSTEM)
    role = role.otherwise(F.concat(F.lit("user name="), name))
    return F.struct(
        F.concat(F.lit(TURN_START), role, F.lit("\n")).alias("header"),
        F.concat(turn.text, F.lit(TURN_END)).alias("body"),
        is_own.alias("own"),
    )


def _loss_spans() -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.length + F.length(turn.header)
        end = start + F.length(turn.body)
        appended = F.concat(
            acc.spans, F.array(F.struct(start.alias("start"), end.alias("end")))
        )
        spans = F.when(turn.own, appended).otherwise(acc.spans)
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
    return F.aggregate("turns", initial, accumulate_spans).spans
