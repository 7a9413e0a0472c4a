"""Formatting conversations as training text.

A declarative template says which role may follow which, which roles are
learned from, and which control strings mark turns.  Conversations come out as
segments of text, each with a flag that says whether the loss counts it.
Control strings inside texts are escaped, so that only the template can write
one, and the original turns can be read back.  Everything runs as DataFrame
operations.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, INVALID = "start", "invalid"


@dataclass(frozen=True)
class ChatTemplate:
    """``open`` role ``body`` text ``close`` for every turn.

    ``follows`` is a finite-state machine: the roles that may come after a
    role (or after ``START``); ``ends`` are the roles that may come last.
    Control strings hold no backslash and are at least two characters long.
    """

    open: str = "<turn>"
    body: str = "### "
    close: str = "</turn>\n"
    learned: Sequence[str] = ("assistant",)
    follows: Mapping[str, Sequence[str]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    ends: Sequence[str] = ("assistant",)

    def controls(self) -> list[str]:
        """What texts must not hold; the white space around a control string is not part of it."""
        return [c.strip() for c in (self.open, self.body, self.close)]


CHAT = ChatTemplate()


def _quoted(text: str) -> str:
    return re.sub(r"([^\w\s])", r"\\\1", text)


def escape(text: Column, template: ChatTemplate = CHAT) -> Column:
    """Double every backslash and put one behind the first character of every control string."""
    starts = "|".join(f"{_quoted(c[0])}(?={_quoted(c[1:])})" for c in template.controls())
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), starts, r"$0\\")


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """One row per conversation, from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``segments`` (text and loss flag, in order),
    ``formatted`` (all segments joined) and ``valid`` (whether the roles follow
    the template).  Turns with equal numbers are ordered by role and text, a
    missing number comes first; a null role or text is empty.  Conversations
    out of order are formatted too; repeated rows are turns of their own.
    """
    empty = F.lit("")
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")))).alias("turns"))
    moves = F.create_map(*[F.lit(x) for state, roles in template.follows.items() for role in roles
                           for x in (f"{state} {role}", role)])
    last = F.aggregate("turns", F.lit(START), lambda state, turn: F.coalesce(
        F.try_element_at(moves, F.concat_ws(" ", state, turn["role"])), F.lit(INVALID)))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("turns", lambda turn: F.array(
        segment(F.concat(F.lit(template.open), escape(turn["role"], template), F.lit(template.body)), F.lit(False)),
        segment(escape(turn["text"], template), turn["role"].isin(*template.learned)),
        segment(F.lit(template.close), F.lit(False)))))
    return (ordered.select("conv_id", segments.alias("segments"), last.isin(*template.ends).alias("valid"))
            .select("conv_id", "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
                    "valid"))


def read_turns(formatted: Column, template: ChatTemplate = CHAT) -> Column:
    """Roles and texts of a formatted conversation, as they were before formatting."""
    turns = F.split(formatted, _quoted(template.close))
    parts = F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda turn: F.split(turn, _quoted(template.body), 2))
    return F.transform(parts, lambda part: F.struct(
        unescape(F.substring(part[0], len(template.open) + 1, 1 << 30)).alias("role"), unescape(part[1]).alias("text")))


def chat_digests(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """Format conversations and sum up what can be read back from the result."""
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (format_chats(turns, template)
            .select("conv_id", "formatted", "valid", read_turns(F.col("formatted"), template).alias("turns"), learned.alias("learned"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
                    F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars"), "valid"))
