"""Chats as training text: a template of segments, a state machine over roles, and a loss mask.

Everything is built-in SQL functions on one row per conversation.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, which roles may follow each other, and whose texts are learned.

    ``follows`` maps each role to the roles it may come after; ``None`` is the
    beginning of the chat.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: Mapping[str, tuple[str | None, ...]] = field(
        default_factory=lambda: {"system": (None,), "user": (None, "system", "assistant"), "assistant": ("user",)}
    )


CHAT = ChatTemplate()


def escape(text: Column) -> Column:
    """Text without ``<|``, the start of all control strings: each gets a backslash inside."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def escape_role(role: Column) -> Column:
    """A role on one line, so that the line's end closes it."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: Column) -> Column:
    parts = F.split(unescape(role), r"\\\\")
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def _after(roles: Column, template: ChatTemplate) -> Column:
    """Run the state machine: the last role, or ``!`` once a role came out of turn."""
    moves = [
        F.lit(f"{'' if earlier is None else earlier}>{role}")
        for role, earliers in template.follows.items()
        for earlier in earliers
    ]
    allowed = F.array(*moves)
    return F.aggregate(
        roles,
        F.lit(""),
        lambda state, role: F.when(F.array_contains(allowed, F.concat(state, F.lit(">"), role)), role).otherwise("!"),
    )


def format_chats(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """One row per ``conv_id``: its ``segments`` (``text``, ``loss``), in order, and ``valid``.

    The chat's training text is the segments' texts joined; the loss counts
    where ``loss`` is set.  Turns are ordered by ``turn`` (null first), then
    role and text, so repeated rows give repeated turns.  A null role or text is
    empty.  A chat whose roles are out of order is formatted all the same, with
    ``valid`` false.
    """
    empty = F.lit("")
    turn = F.struct(
        F.col("turn"),
        F.coalesce(F.col("role").cast("string"), empty).alias("role"),
        F.coalesce(F.col("text").cast("string"), empty).alias("text"),
    )
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written_turn(t: Column) -> Column:
        opening = F.concat(F.lit(template.before_role), escape_role(t["role"]), F.lit(template.after_role))
        return F.array(
            segment(opening, F.lit(False)),
            segment(escape(t["text"]), t["role"].isin(*template.learned)),
            segment(F.lit(template.after_text), F.lit(False)),
        )

    state = _after(F.col("turns.role"), template)
    return chats.select("conv_id", F.flatten(F.transform("turns", written_turn)).alias("segments"), (state != "!").alias("valid"))


def training_text(segments: str | Column) -> Column:
    """The whole text of a formatted chat."""
    segments = F.col(segments) if isinstance(segments, str) else segments
    return F.array_join(segments["text"], "")


def read_turns(text: Column, template: ChatTemplate = CHAT) -> Column:
    """The turns (``role``, ``text``) of a formatted chat, read back from its text."""
    pieces = F.split(text, "\\Q" + template.before_role + "\\E")

    def turn(piece: Column) -> Column:
        line = F.instr(piece, F.lit(template.after_role))
        start = line + len(template.after_role)
        body = F.substr(piece, start, F.length(piece) - start + 1 - len(template.after_text))
        return F.struct(
            unescape_role(F.substr(piece, F.lit(1), line - 1)).alias("role"), unescape(body).alias("text")
        )

    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def chat_digests(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """Sizes and digests of all chats, read back from their formatted text and loss mask."""
    chats = format_chats(turns, template).withColumn("formatted", training_text("segments"))
    chats = chats.withColumn("read", read_turns(F.col("formatted"), template))
    lines = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    chats = chats.withColumn("learned", F.array_join(learned, ""))
    return chats.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
