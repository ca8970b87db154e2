"""Convert a conversation into one training text per participant, with that participant as the assistant.

Turns are rendered in ChatML format. The loss mask covers the assistant's messages, including their end markers.
"""

from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common.expressions import let, prefix_scan, with_struct_fields_once
from feedlens.operators.ordering import with_row_numbers
from feedlens.workspace import materialize, materialize_with_count


@dataclass(frozen=True)
class ChatTemplate:
    """The start and end markers of a turn, the system speaker's name, and the placeholder for a null speaker."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system: str = "system"
    unknown: str = "unknown"


def render_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 256,
) -> DataFrame:
    """Render each conversation once per participant, with them as the assistant and the others as named users.

    ``turns`` must have ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_col``; other columns are
    ignored. The result has ``conv_id``, ``perspective``, ``part``, ``n_turns``, ``text`` and ``mask``, an array of
    ``start`` and exclusive ``end`` offsets in code points. Conversations are split into parts of up to ``part_turns``
    turns, numbered from 0, whose texts concatenate to the full rendering. Even a conversation that makes up most of
    the table is therefore never collected in a single task.

    Turns are ordered by ``turn``, nulls last, then by speaker and text; duplicate rows are kept as separate turns.
    Null text is treated as empty, a null speaker becomes ``template.unknown``, and rows with a null ``conv_id`` form
    one conversation. System turns keep their role, and system-only conversations produce no rows. Text is not
    escaped, but masks are computed by position, so markers inside the text do not affect them.
    """
    rows = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.struct(
            F.col("turn").isNull().alias("unnumbered"),
            "turn",
            F.coalesce(
                F.col(speaker_col).cast("string"), F.lit(template.unknown)
            ).alias("speaker"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).alias("turn"),
    )
    sorted_turns = F.sort_array(F.collect_list("turn")).alias("turns")
    long_convs, long_conv_count = materialize_with_count(
        rows.groupBy("conversation").count().filter(F.col("count") > part_turns)
    )

    # Group by conv_id rather than the struct join key, so the join gets its own shuffle and AQE can split it if skewed.
    short_convs = (
        rows.join(long_convs, "conversation", "left_anti")
        .groupBy("conversation.conv_id")
        .agg(sorted_turns)
    )
    perspectives = short_convs.selectExpr(
        "conv_id",
        "0L AS part",
        "turns",
        "explode(array_distinct(turns.speaker)) AS perspective",
    )
    if long_conv_count:
        numbered = with_row_numbers(
            rows.join(long_convs, "conversation", "left_semi"), "conversation", ["turn"]
        )
        parts = numbered.groupBy(
            "conversation", F.expr(f"(position - 1) div {part_turns} AS part")
        ).agg(sorted_turns)
        speakers = materialize(
            numbered.select(
                "conversation", F.col("turn.speaker").alias("perspective")
            ).distinct()
        )
        perspectives = perspectives.union(
            parts.join(speakers, "conversation").select(
                "conversation.conv_id", *perspectives.columns[1:]
            )
        )

    perspectives = perspectives.filter(F.col("perspective") != template.system)
    rendered = with_struct_fields_once(
        perspectives,
        _render_conversation(F.col("turns"), F.col("perspective"), template),
    )
    return rendered.select(
        "conv_id",
        "perspective",
        "part",
        F.size("turns").alias("n_turns"),
        "text",
        "mask",
    )


def _render_conversation(
    turns: Column, perspective: Column, template: ChatTemplate
) -> Column:
    def render_turn(turn: Column) -> Column:
        user_role = F.concat(
            F.lit("user name="), F.regexp_replace(turn["speaker"], r"\s", "_")
        )
        role = F.when(turn["speaker"] == perspective, "assistant").when(
            turn["speaker"] == template.system, "system"
        )
        header = F.concat(F.lit(template.start), role.otherwise(user_role), F.lit("\n"))
        return F.concat(header, turn["text"], F.lit(f"{template.end}\n"))

    def build_loss_mask(offsets: Column) -> Column:
        def get_assistant_span(turn: Column, index: Column) -> Column:
            end = offsets[index + 1] - 1
            start = end - len(template.end) - F.length(turn["text"])
            return F.when(
                turn["speaker"] == perspective,
                F.struct(start.alias("start"), end.alias("end")),
            )

        return F.array_compact(F.transform(turns, get_assistant_span))

    def build_text_and_mask(rendered_turns: Column) -> Column:
        offsets = let(
            F.transform(rendered_turns, lambda x: F.length(x)),
            lambda lengths: prefix_scan(lengths, add),
        )
        return F.struct(
            F.concat_ws("", rendered_turns).alias("text"),
            let(offsets, build_loss_mask).alias("mask"),
        )

    return let(F.transform(turns, render_turn), build_text_and_mask)
