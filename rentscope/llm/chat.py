"""Conversations as training text, by a template and a state machine over roles.

A template states the marks around a turn of each role, which roles may follow
which, and whose texts are learnt. Control strings that occur inside a text get a
backslash after their first character, so the formatted text can be read back
exactly. Everything runs as column expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Marks:
    """What stands before and after the text of a turn, and whether the text is learnt."""

    before: str
    after: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """Marks by role, control strings and the state machine of turn order.

    States are the role that spoke last, "" at the start; ``follows`` lists the roles that each
    state accepts and ``ends`` the states in which a conversation may end. Roles without marks are
    written out between the three strings of ``other``. Every mark must hold a control string, and
    all control strings start with "<" or "[" and hold no other one.
    """

    roles: dict[str, Marks]
    other: tuple[str, str, str]
    control: tuple[str, ...]
    follows: dict[str, tuple[str, ...]]
    ends: tuple[str, ...] = field(default=("assistant",))


INSTRUCT = Template(
    roles={
        "system": Marks("<<SYS>>\n", "\n<</SYS>>\n"),
        "user": Marks("<s>[INST] ", " [/INST]"),
        "assistant": Marks("<reply> ", " </s>", loss=True),
    },
    other=("<turn>", "<says>", "</turn>"),
    control=("<<SYS>>", "<</SYS>>", "<s>", "</s>", "[INST]", "[/INST]", "<reply>", "<turn>", "<says>", "</turn>"),
    follows={"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
)


def _control_start(template: Template, escaped: bool) -> str:
    """Pattern of the start of a control string: its first character, backslashes, then the rest follows."""
    rests = "|".join(re.escape(mark[1:]) for mark in template.control)
    return rf"([<\[]){'\\\\' if escaped else ''}(\\*)(?={rests})"


def escaped(text: Column, template: Template = INSTRUCT) -> Column:
    """``text`` with one more backslash inside each control string."""
    return F.regexp_replace(text, F.lit(_control_start(template, False)), F.lit(r"$1\\$2"))


def unescaped(text: Column, template: Template = INSTRUCT) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, F.lit(_control_start(template, True)), F.lit("$1$2"))


def format_conversations(turns: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    ``segments``: the pieces of the formatted text in order, each with its ``loss`` flag. A turn
    gives three: mark, text, mark. ``misplaced``: number, from 1, of the first turn whose role the
    state machine doesn't accept, else NULL. The machine then goes on from that role, and nothing is
    left out. ``complete``: whether the conversation ends where it may.

    Turns are ordered by ``turn``, NULL first, then by role and text; repeated rows stay. NULL texts
    and roles count as empty. Rows without a conv_id form one conversation. An empty table gives
    no row. Other columns are ignored. A conversation is one training text, and so one row.
    """
    role, text = F.coalesce("role", F.lit("")), escaped(F.coalesce("text", F.lit("")), template)
    before = F.concat(F.lit(template.other[0]), escaped(role, template), F.lit(template.other[1]))
    after, loss = F.lit(template.other[2]), F.lit(False)
    for name, marks in template.roles.items():
        before = F.when(role == name, marks.before).otherwise(before)
        after = F.when(role == name, marks.after).otherwise(after)
        loss = F.when(role == name, marks.loss).otherwise(loss)
    marked = turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text"), before.alias("before"),
                                              after.alias("after"), loss.alias("loss")).alias("of"))
    ordered = marked.groupBy("conv_id").agg(F.sort_array(F.collect_list("of")).alias("turns"))

    accepted = [F.struct(F.lit(state).alias("state"), F.lit(name).alias("role"))
                for state, names in template.follows.items() for name in names]

    def step(turn: Column, at: Column) -> Column:
        """Whether the machine accepts the turn in the state that the turn before it left."""
        state = F.when(at == 0, "").otherwise(F.get("turns", at - 1)["role"])
        return F.struct(state.alias("state"), turn["role"].alias("role")).isin(accepted)

    def pieces(turn: Column) -> Column:
        def piece(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        return F.array(piece(turn["before"], F.lit(False)), piece(turn["text"], turn["loss"]),
                       piece(turn["after"], F.lit(False)))

    return ordered.select(
        "conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"),
        F.nullif(F.array_position(F.transform("turns", step), F.lit(False)), F.lit(0)).cast("int").alias("misplaced"),
        F.element_at("turns", -1)["role"].isin(*template.ends).alias("complete"))


def formatted_text(segments: Column | str) -> Column:
    """The whole training text of a conversation."""
    return F.array_join(F.transform(segments, lambda segment: segment["text"]), "")


def learnt_text(segments: Column | str, template: Template = INSTRUCT) -> Column:
    """The texts under the loss mask as they were before formatting, end to end."""
    under_loss = F.filter(segments, lambda segment: segment["loss"])
    return F.array_join(F.transform(under_loss, lambda segment: unescaped(segment["text"], template)), "")


def read_turns(formatted: Column, template: Template = INSTRUCT) -> Column:
    """Role and text of each turn, read from the formatted text alone."""
    start, says, end = template.other
    turn = "|".join(re.escape(m.before) + ".*?" + re.escape(m.after)
                    for m in (*template.roles.values(), Marks(start, end)))

    def parsed(piece: Column) -> Column:
        def inner(before: Column, after: str) -> Column:
            text = F.substring(piece, before + 1, F.char_length(piece) - before - len(after))
            return unescaped(text, template)

        said = F.instr(piece, says) - 1
        role = unescaped(F.substring(piece, F.lit(len(start) + 1), said - len(start)), template)
        text = inner(said + len(says), end)
        for name, marks in template.roles.items():
            here = F.startswith(piece, F.lit(marks.before))
            role = F.when(here, name).otherwise(role)
            text = F.when(here, inner(F.lit(len(marks.before)), marks.after)).otherwise(text)
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(f"(?s){turn}"), F.lit(0)), parsed)


def read_back(conversations: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """What formatted ``conversations`` hold: turns and learnt text as digests and lengths."""
    read = conversations.select("*", formatted_text("segments").alias("_text")).select(
        "*", read_turns(F.col("_text"), template).alias("_turns"), learnt_text("segments", template).alias("_learnt"))
    lines = F.transform("_turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("_learnt").cast("long").alias("loss_chars"), F.sha2("_learnt", 256).alias("loss_sha256"),
        F.char_length("_text").cast("long").alias("formatted_chars"), "misplaced", "complete")
