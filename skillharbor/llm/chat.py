"""Convert chat logs to training text using only built-in expressions: replay events into messages, then render them.

A log has the columns conv_id, turn (message position), seq (event order), event, role and text.
It is partitioned by conversation and part (a fixed-size range of turns), so all steps share a single
shuffle and very long conversations are distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MESSAGE, DELTA, EDIT, REGENERATE, DELETE = EVENTS = (
    "message",
    "delta",
    "edit",
    "regenerate",
    "delete",
)
TURNS_PER_PART = 64
_PART_KEY = ["conv_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``begin``, role, ``body``, text and ``end``.

    These control strings and the ``reserved`` ones are escaped in roles and text by inserting a backslash after
    their first character. If backslashes are already there, one more is added, so escaping is reversible
    and leaves all other text unchanged.
    """

    begin: str = "<s>"
    body: str = "<|text|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "A control string needs two characters, no backslash, and none that opens one inside it"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.begin, self.body, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        pattern = "|".join(
            rf"\Q{control[0]}\E(?=\\*+\Q{control[1:]}\E)" for control in self.controls
        )
        return F.regexp_replace(text, pattern, r"$0\\")

    def unescape(self, text: Column) -> Column:
        lookarounds = "|".join(
            rf"(?<=\Q{control[0]}\E\\)(?=\\*+\Q{control[1:]}\E)"
            for control in self.controls
        )
        return F.regexp_replace(text, rf"\\(?:{lookarounds})", "")


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (conv_id, turn, role, text) to an event log with one message event per row."""
    return turns.selectExpr(
        "conv_id",
        "turn",
        "bigint(null) as seq",
        f"'{MESSAGE}' as event",
        "role",
        "text",
    )


def _concat_ordered(order_by: Sequence[Column | str], text: Column | str) -> Column:
    """Return an aggregate expression that concatenates a group's text values in the given order."""
    value = (F.col(text) if isinstance(text, str) else text).alias("value")
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_by, value)))["value"], ""
    )


def replay_events(event_log: DataFrame, part_turns: int = TURNS_PER_PART) -> DataFrame:
    """Replay a log into its final messages: conv_id, part, turn, ``place`` (1-based within the part), role and text.

    Events within a turn are applied in ``seq`` order. A message event starts a new message, as does the turn's
    first event of any type. A delta appends text to the latest message. An edit or regenerate event replaces that
    message's text, and a delete removes the message until one of those follows. The last non-null role is used.

    Redelivered events with the same ``seq`` are deduplicated; events without a ``seq`` are all kept.
    Unknown event types are skipped. Null turn and ``seq`` values sort last; ties are broken by event, role and text.
    A null role or text becomes an empty string, and rows with a null ``conv_id`` form one conversation.
    """
    part = F.floor(F.col("turn") / part_turns).alias("part")
    events = event_log.filter(F.col("event").isin(*EVENTS)).select(
        "conv_id", part, "turn", "seq", "event", "role", "text"
    )
    order_by = (
        F.asc_nulls_last("seq"),
        F.desc("event"),
        F.asc_nulls_last("role"),
        F.coalesce("text", F.lit("")),
    )
    turn_window = Window.partitionBy(*_PART_KEY, "turn").orderBy(*order_by)
    running_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    dedup_key = F.struct("seq", "event", "role", "text")
    is_duplicate = F.isnotnull("seq") & dedup_key.eqNullSafe(
        F.lag(dedup_key).over(turn_window)
    )
    deduplicated = (
        events.repartition(*_PART_KEY)
        .withColumn("again", is_duplicate)
        .filter("not again")
    )
    numbered = deduplicated.withColumns(
        {
            "step": F.row_number().over(turn_window),
            "message": F.count_if(F.col("event") == MESSAGE).over(running_window),
            "draft": F.count_if(F.col("event") != DELTA).over(running_window),
        }
    )
    message_key = [*_PART_KEY, "turn", "message"]
    with_final_flag = numbered.withColumn(
        "final", F.col("draft") == F.max("draft").over(Window.partitionBy(*message_key))
    )
    messages = with_final_flag.groupBy(*message_key).agg(
        F.coalesce(
            F.max_by("role", F.when(F.isnotnull("role"), F.col("step"))), F.lit("")
        ).alias("role"),
        _concat_ordered(["step"], F.when(F.col("final"), F.col("text"))).alias("text"),
        F.bool_or(F.col("final") & (F.col("event") == DELETE)).alias("deleted"),
    )
    position = F.row_number().over(
        Window.partitionBy(*_PART_KEY).orderBy(F.asc_nulls_last("turn"), "message")
    )
    return messages.filter("not deleted").select(
        *_PART_KEY, "turn", position.alias("place"), "role", "text"
    )


def format_chats(
    event_log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Replay and render a log as one row per conv_id and part, with the ``formatted`` text and its ``loss_mask``.

    The mask holds the start and exclusive end offsets, in code points, of each message text from ``trained_roles``.
    Concatenate the parts in order, null last, to get a full conversation. See ``replay_events`` for how nulls,
    ties and duplicates are handled. Other columns are ignored, and an empty log returns no rows.
    """
    header = F.concat(
        F.lit(template.begin), template.escape(F.col("role")), F.lit(template.body)
    )
    messages = replay_events(event_log, part_turns).withColumns(
        {"header": header, "text": template.escape(F.col("text"))}
    )
    running_window = (
        Window.partitionBy(*_PART_KEY)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(F.length("header") + F.length("text") + len(template.end)).over(
        running_window
    ) - len(template.end)
    span = F.struct((F.col("end") - F.length("text")).alias("start"), "end")
    return (
        messages.withColumn("end", end)
        .groupBy(*_PART_KEY)
        .agg(
            _concat_ordered(
                ["place"], F.concat("header", "text", F.lit(template.end))
            ).alias("formatted"),
            F.sort_array(
                F.collect_list(F.when(F.col("role").isin(*trained_roles), span))
            ).alias("loss_mask"),
        )
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into an array of unescaped (role, text) structs."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(
            F.substring_index(turn, template.body, 1), template.begin, -1
        )
        text = F.substring_index(turn, template.body, -1)
        return F.struct(
            template.unescape(role).alias("role"), template.unescape(text).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{template.end}\E"), ""), parse_turn
    )


def extract_masked_text(
    formatted: Column, loss_mask: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the spans covered by the loss mask, unescaped and concatenated without a separator."""
    texts = F.transform(
        loss_mask,
        lambda span: formatted.substr(span["start"] + 1, span["end"] - span["start"]),
    )
    return F.array_join(F.transform(texts, template.unescape), "")


def compute_chat_digests(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation for validating formatted chats against their source.

    A digest needs its entire input, so unlike formatting, this collects each conversation into a single row.
    """
    formatted = F.col("formatted")
    newline = F.lit("\n")
    lines = F.transform(
        parse_turns(formatted, template),
        lambda turn: F.concat(turn.role, newline, turn.text, newline),
    )
    loss_text = extract_masked_text(formatted, F.col("loss_mask"), template)
    parsed = chats.select(
        *_PART_KEY,
        lines.alias("turns"),
        loss_text.alias("loss"),
        F.length(formatted).alias("chars"),
    )
    order_by = [F.isnull("part"), "part"]
    return parsed.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sha2(_concat_ordered(order_by, F.array_join("turns", "")), 256).alias(
            "turns_sha256"
        ),
        F.sum(F.length("loss")).alias("loss_chars"),
        F.sha2(_concat_ordered(order_by, "loss"), 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )
