"""Build training text from chat logs using only built-in Spark functions.

A log has one row per event: ``conv_id``, ``turn``, ``seq``, ``kind``, ``role`` and ``text``. The
events of a turn are applied in ``seq`` order:

* ``message`` starts a new message with a role and optional initial text;
* ``delta`` appends streamed text to it;
* ``edit`` and ``regenerate`` replace its text, and later deltas append to the new text;
* ``delete`` removes it, unless an edit or regeneration follows.

Logs are partitioned by conversation and by chunk of turns (the ``stretch`` column) to avoid skew
from very long conversations. Chunks are rendered first, then concatenated per conversation.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.frames import SPANS_TYPE, sanitize_text, with_columns_evaluated_once

# Listed in tie-break order for events with the same sequence number.
EVENT_KINDS = ["message", "regenerate", "edit", "delta", "delete"]
TURNS_PER_CHUNK = 256
_LAST_CHUNK = 2**63 - 1
_PAGE_CHARS = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    In roles and text, ``&`` is escaped as ``&amp;`` and the first character of each control string
    as a numeric entity, so message content cannot terminate its turn or inject another.
    """

    turn_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    also_reserved: tuple[str, ...] = ("<s>",)
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        forbidden_chars = "&#;amp0123456789" + "".join(
            control[1:] for control in self.controls
        )
        prefix_count = sum(
            a.startswith(b) for a in self.controls for b in self.controls
        )
        if any(char in forbidden_chars for char in first_chars) or prefix_count > len(
            self.controls
        ):
            raise ValueError(
                "control strings must not be able to overlap each other or an escape"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.also_reserved

    def _escapes(self) -> list[tuple[str, str]]:
        entities = [
            (control, f"&#{ord(control[0])};{control[1:]}") for control in self.controls
        ]
        return [("&", "&amp;"), *entities]

    def escape(self, text: Column) -> Column:
        for raw, escaped in self._escapes():
            text = F.replace(text, F.lit(raw), F.lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        for raw, escaped in reversed(self._escapes()):
            text = F.replace(text, F.lit(escaped), F.lit(raw))
        return text

    def header(self, role: Column) -> Column:
        return F.concat(F.lit(self.turn_start), self.escape(role), F.lit(self.role_end))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (``role``, ``text``) structs, one per turn."""

        def parse_turn(rendered: Column) -> Column:
            header = F.substring_index(rendered, self.role_end, 1)
            role = F.substr(header, F.lit(len(self.turn_start) + 1))
            text = F.substring_index(rendered, self.role_end, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        segments = F.split(formatted, re.escape(self.turn_end))
        return F.transform(
            F.filter(segments, lambda segment: segment != ""), parse_turn
        )


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert complete turns (``conv_id``, ``turn``, ``role``, ``text``) to ``message`` events."""
    return turns.selectExpr(
        "conv_id",
        "turn",
        "CAST(NULL AS long) AS seq",
        "'message' AS kind",
        "role",
        "text",
    )


def reconstruct_messages(
    events: DataFrame, turns_per_stretch: int = TURNS_PER_CHUNK
) -> DataFrame:
    """Replay the event log and return the final state of each message.

    The output columns are ``conv_id``, ``stretch``, ``turn``, ``message``, ``role`` and ``text``.
    Other columns are dropped, and an empty log produces an empty result.

    Each ``message`` event in a turn starts a separate message. Events are deduplicated unless
    ``seq`` is null; those events sort first. Ties are broken by ``EVENT_KINDS`` order, then role,
    then text. A null kind defaults to ``message``, and unknown kinds are ignored. A message takes
    the first non-null role among its events. A null role or text is treated as empty. Null ids are
    grouped into one conversation, and null turns sort last within a conversation.
    """
    turn_keys = ["conv_id", "stretch", "turn"]
    chunk_id = F.coalesce(F.expr(f"turn div {turns_per_stretch}"), F.lit(_LAST_CHUNK))
    kind = F.coalesce("kind", F.lit("message"))
    event_window = Window.partitionBy(*turn_keys).orderBy(
        "seq", F.array_position(F.lit(EVENT_KINDS), F.col("kind")), "role", "text"
    )
    cumulative_window = event_window.rowsBetween(Window.unboundedPreceding, 0)
    event = F.struct("seq", "kind", "role", "text")
    sequenced_events = (
        events.select(
            "conv_id", "turn", "seq", "role", kind.alias("kind"), sanitize_text()
        )
        .filter(F.col("kind").isin(EVENT_KINDS))
        .withColumn("stretch", chunk_id)
        .repartition("conv_id", "stretch")
        .withColumn("again", event.eqNullSafe(F.lag(event).over(event_window)))
        .filter("seq IS NULL OR NOT again")
        .withColumns(
            {
                "place": F.row_number().over(event_window),
                "message": F.count_if(F.col("kind") == "message").over(
                    cumulative_window
                ),
                "draft": F.count_if(F.col("kind") != "delta").over(cumulative_window),
            }
        )
    )
    revisions = sequenced_events.groupBy(*turn_keys, "message", "draft").agg(
        _first_role("place"),
        F.array_join(_collect_ordered("place", F.col("text")), "").alias("text"),
        F.bool_or(F.col("kind") == "delete").alias("deleted"),
    )
    return (
        revisions.groupBy(*turn_keys, "message")
        .agg(
            _first_role("draft"),
            F.max_by(F.when(~F.col("deleted"), F.col("text")), "draft").alias("text"),
        )
        .filter("text IS NOT NULL")
        .withColumn("role", sanitize_text("role"))
    )


def render_chunks(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render the output of ``reconstruct_messages`` as one row per ``conv_id`` and ``stretch``.

    Each row has the columns described in ``format_chats``. No additional shuffle is needed, and
    row size stays bounded regardless of conversation length.
    """
    header = template.header(F.col("role"))
    body = template.escape(F.col("text"))
    span = F.struct(F.length(header), F.length(header) + F.length(body))
    spans = F.when(
        F.col("role").isin(*template.trained_roles), F.array(span).cast(SPANS_TYPE)
    )
    rendered = messages.withColumns(
        {
            "formatted": F.concat(header, body, F.lit(template.turn_end)),
            "loss_spans": F.coalesce(spans, F.array()),
        }
    )
    return _concat_formatted_pieces(
        rendered, ["conv_id", "stretch"], ["turn", "message"]
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_stretch: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Return the ``formatted`` text and its ``loss_spans`` for each ``conv_id``.

    Spans are zero-based, end-exclusive code point ranges over the escaped text of trained roles.
    Conversations with no remaining messages are omitted. See ``reconstruct_messages`` for edge cases.
    """
    chunks = render_chunks(reconstruct_messages(events, turns_per_stretch), template)
    return _concat_formatted_pieces(chunks, ["conv_id"], ["stretch"])


def parse_formatted_chats(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add the parsed ``turns`` and the ``loss_text`` covered by the loss spans, both unescaped."""

    # Indexing by code point is a linear scan, so extract spans from short, fixed-size pages.
    def extract_span(span: Column) -> Column:
        first_page, last_page = (
            F.floor(span[bound] / _PAGE_CHARS).cast("int") for bound in ("start", "end")
        )
        text = F.array_join(
            F.slice("pages", first_page + 1, last_page - first_page + 1), ""
        )
        return F.substr(
            text, span["start"] % _PAGE_CHARS + 1, span["end"] - span["start"]
        )

    pages = F.regexp_extract_all("formatted", F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    loss_text = template.unescape(
        F.array_join(F.transform("loss_spans", extract_span), "")
    )
    return (
        with_columns_evaluated_once(
            chats, {"pages": pages, "turns": template.parse(F.col("formatted"))}
        )
        .withColumn("loss_text", loss_text)
        .drop("pages")
    )


def compute_fingerprints(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return counts and SHA-256 digests of the parsed chats, to reconcile with the source log."""
    turns = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parse_formatted_chats(chats, template).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def _first_role(order_col: str) -> Column:
    return F.min_by("role", F.when(F.col("role").isNotNull(), F.col(order_col))).alias(
        "role"
    )


def _collect_ordered(order_col: str, value: Column) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, value.alias("value"))))[
        "value"
    ]


def _concat_formatted_pieces(
    segments: DataFrame, keys: list[str], order_cols: list[str]
) -> DataFrame:
    """Concatenate the formatted segments for each key, shifting spans by their segment's offset."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.col("offset")
    shifted_spans = F.transform(
        "loss_spans",
        lambda span: F.struct(span["start"] + offset, span["end"] + offset),
    )
    return (
        segments.withColumn(
            "offset", F.zeroifnull(F.sum(F.length("formatted")).over(preceding_window))
        )
        .groupBy(*keys)
        .agg(
            F.array_join(_collect_ordered("offset", F.col("formatted")), "").alias(
                "formatted"
            ),
            F.flatten(_collect_ordered("offset", shifted_spans.cast(SPANS_TYPE))).alias(
                "loss_spans"
            ),
        )
    )
