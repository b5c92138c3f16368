"""Rebuild conversations from a chat service's event log and render them for training.

An event has a message key (``conv_id``, ``turn`` and ``variant``, where variants are alternative
messages in the same turn), plus ``seq``, ``kind``, ``role`` and ``text``. Events are applied in
``seq`` order: ``delta`` appends text, ``edit`` replaces the message, ``regenerate`` resets it, and
``delete`` removes it until it is edited or regenerated.

A turn is rendered as ``<turn>role<text>text</turn>`` followed by a newline. In roles and texts,
backslashes are doubled and markers are escaped with a backslash after the ``<``, so message content
cannot inject a turn.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.texts import text_or_empty

DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"
OPEN = "<turn>"
BODY = "<text>"
CLOSE = "</turn>\n"
TURNS_PER_PART = 256

_NEEDS_ESCAPE = r"\\|(?<=<)(?=/?turn>|text>)."
_PART_KEYS = ["conv_id", "part"]
_MESSAGE_KEYS = [*_PART_KEYS, "turn", "variant"]


def build_messages(events: DataFrame, part_turns: int = TURNS_PER_PART) -> DataFrame:
    """Replay the event log and return the final state of each message.

    The output has ``conv_id``, ``part``, ``turn``, ``variant``, ``role`` and ``text``. The log is
    shuffled once, by conversation and ``part`` (a chunk of ``part_turns`` turns), so that a very
    long conversation is spread across tasks. Each message takes its latest non-null role.

    Events are deduplicated, and those with an unknown or null kind are dropped. Within the same
    ``seq``, deltas sort last and remaining ties are broken by value; a null ``seq`` sorts first. A
    null text or role becomes an empty string, and nulls in the message key are grouped like any
    other value. Other columns are ignored.
    """
    valid_events = events.where(F.col("kind").isin(DELTA, EDIT, REGENERATE, DELETE))
    part = F.floor(F.col("turn") / part_turns).alias("part")
    event_log = valid_events.select(
        "conv_id", part, "turn", "variant", "seq", "kind", "role", "text"
    )
    window = Window.partitionBy(_MESSAGE_KEYS).orderBy(
        "seq", F.col("kind") == DELTA, "kind", "text", "role"
    )
    numbered = (
        event_log.repartition(*_PART_KEYS)
        .distinct()
        .withColumn("step", F.row_number().over(window))
    )

    last_reset_step = F.max(F.when(F.col("kind") != DELTA, F.col("step")).otherwise(0))
    is_current = F.col("step") >= last_reset_step.over(
        Window.partitionBy(_MESSAGE_KEYS)
    )
    role_step = F.when(F.col("role").isNotNull(), F.col("step"))
    fragments = F.sort_array(
        F.collect_list(F.when(F.col("current"), F.struct("step", "text")))
    )
    return (
        numbered.withColumn("current", is_current)
        .groupBy(_MESSAGE_KEYS)
        .agg(
            text_or_empty(F.max_by("role", role_step)).alias("role"),
            F.array_join(fragments["text"], "").alias("text"),
            F.bool_or(F.col("current") & (F.col("kind") == DELETE)).alias("deleted"),
        )
        .where(~F.col("deleted"))
        .drop("deleted")
    )


def render_conversations(
    messages: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """Render messages as ``formatted`` text with ``loss_spans``, per ``conv_id`` and ``part``.

    The spans (in code points, ``end`` exclusive) cover exactly the texts of ``trained_role``.
    Concatenating the parts in order gives the full conversation. Null parts, turns and variants
    sort last. Adds no shuffle after :func:`build_messages`.
    """
    window = Window.partitionBy(_PART_KEYS).orderBy(
        F.asc_nulls_last("turn"), F.asc_nulls_last("variant")
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rendered = F.concat(F.lit(OPEN), escape("role"), F.lit(BODY), "body", F.lit(CLOSE))
    end = F.sum(F.length("rendered")).over(cumulative_window) - len(CLOSE)
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    sorted_turns = F.sort_array(F.collect_list(F.struct("end", "rendered")))
    return (
        messages.withColumn("body", escape("text"))
        .withColumn("rendered", rendered)
        .withColumn("end", end)
        .groupBy(_PART_KEYS)
        .agg(
            F.array_join(sorted_turns["rendered"], "").alias("formatted"),
            F.sort_array(
                F.collect_list(F.when(F.col("role") == trained_role, span))
            ).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse each turn's ``role`` and ``text`` from the output of :func:`render_conversations`."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(F.substring_index(turn, BODY, 1), OPEN, -1)
        text = F.substring_index(turn, BODY, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, CLOSE), ""), parse_turn)


def extract_loss_span_texts(
    formatted: Column | str, loss_spans: Column | str
) -> Column:
    """Return the unescaped text of each loss span."""

    def extract_text(span: Column) -> Column:
        return unescape(
            F.substring(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return F.transform(loss_spans, extract_text)


def escape(text: Column | str) -> Column:
    """Escape backslashes and turn markers so that the text contains no literal marker."""
    return F.regexp_replace(text, _NEEDS_ESCAPE, r"\\$0")


def unescape(text: Column | str) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, r"\\(.)", "$1")
