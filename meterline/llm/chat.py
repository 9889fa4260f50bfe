"""Conversations as training text, with a loss flag for each piece of it.

A finite-state machine over the roles tells whether the turns come in order. A
template then writes each turn between its control strings; those that occur
in a text are escaped, so the conversation can be read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

# From each state, the roles that may speak next; a turn's role is the next state.
TURN_ORDER = {"": ["system", "user"], "system": ["user"], "user": ["assistant"], "assistant": ["user"]}


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written: ``start``, role, ``middle``, text, ``end``.

    Control strings must not hold a backslash. Only texts of ``trained_roles``
    count for the loss.
    """

    start: str = "[INST]"
    middle: str = "[/INST]"
    end: str = "</s>"
    trained_roles: tuple[str, ...] = ("assistant",)
    order: dict[str, list[str]] = field(default_factory=lambda: TURN_ORDER)

    def _escapes(self) -> list[tuple[str, str]]:
        return [("\\", "\\\\"), *((c, f"{c[0]}\\{c[1:]}") for c in (self.start, self.middle, self.end))]

    def escape(self, text: Column) -> Column:
        """Double backslashes, then break control strings up with one."""
        return reduce(lambda t, e: F.replace(t, F.lit(e[0]), F.lit(e[1])), self._escapes(), text)

    def unescape(self, text: Column) -> Column:
        return reduce(lambda t, e: F.replace(t, F.lit(e[1]), F.lit(e[0])), reversed(self._escapes()), text)


def in_order(roles: Column, order: dict[str, list[str]]) -> Column:
    """Whether the state machine accepts an array of roles: every turn is
    allowed after the one before, and the assistant has the last word."""
    allowed = F.array(*(F.lit(f"{state}>{role}") for state, roles_ in order.items() for role in roles_))
    step = lambda state, role: F.when(F.array_contains(allowed, F.concat(state, F.lit(">"), role)), role).otherwise("rejected")
    return F.aggregate(roles, F.lit(""), step) == "assistant"


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``,
    ``text``): ``conv_id``, ``segments`` and ``valid``.

    ``segments`` is an array of ``text`` and ``loss``; its texts in order are
    the training text. ``valid`` tells whether the turns are in order; others
    are formatted all the same. Turns with equal numbers go by role and text,
    and repeated rows are repeated. Null roles and texts are empty. Rows without
    ``conv_id`` are one conversation. A conversation is one value and so has to
    fit in one row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))

    def written(t: Column) -> Column:
        head = F.concat(F.lit(template.start), template.escape(t.role), F.lit(template.middle))
        return F.array(piece(head, F.lit(False)), piece(template.escape(t.text), t.role.isin(*template.trained_roles)),
                       piece(F.lit(template.end), F.lit(False)))

    talks = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return talks.select("conv_id", F.flatten(F.transform("turns", written)).alias("segments"),
                        in_order(F.transform("turns", lambda t: t.role), template.order).alias("valid"))


def read_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns in a training text, as an array of ``role`` and ``text``."""
    quoted = lambda s: "".join(f"\\x{{{ord(c):x}}}" for c in s)
    written = F.filter(F.split(text, quoted(template.end)), lambda t: t != "")
    without_start = lambda t: F.substring(t, F.lit(len(template.start) + 1), F.char_length(t))
    part = lambda t, n: template.unescape(F.get(F.split(without_start(t), quoted(template.middle)), F.lit(n)))
    return F.transform(written, lambda t: F.struct(part(t, 0).alias("role"), part(t, 1).alias("text")))


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations and read them back from the formatted text: sizes
    and digests of all turns and of the text that counts for the loss."""
    formatted = format_conversations(turns, template).select(
        "conv_id", "valid", F.array_join(F.transform("segments", lambda s: s.text), "").alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: template.unescape(s.text)), "").alias("trained"))
    back = formatted.withColumn("turns", read_turns(F.col("formatted"), template))
    line = lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))
    return back.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.char_length("trained").cast("bigint").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"), "valid")
