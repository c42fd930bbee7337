r"""Conversations as training text that can be read back exactly.

Each turn is wrapped in the marks of its role: `[INST] … [/INST]` for users, a plain ` … </s>` for assistants,
`<<SYS>> … <</SYS>>` for the system, and `[ROLE] name [/ROLE] … [END]` for any other role. A finished text is parsed
again. Turns whose text was taken for marks are escaped, with a backslash after a mark's first character, until the
parser recovers exactly the turns that went in.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role, text

MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": (" ", " </s>"), "system": ("<<SYS>> ", " <</SYS>>")}
NAMED = ("[ROLE] ", " [/ROLE] ", " [END]")
_REST = r"(?=/?INST\]|/?ROLE\]|END\]|/s>|</?SYS>>)"
_ESCAPABLE = re.compile(r"([\[<]\\*)" + _REST)
_ESCAPED = re.compile(r"([\[<]\\*)\\" + _REST)


def escape(text: str) -> str:
    return _ESCAPABLE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render(turns: list[Turn], escaped: list[bool]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text and the places of the assistants' words in it."""
    parts, loss, at = [], [], 0
    for (role, text), guard in zip(turns, escaped, strict=True):
        text = escape(text) if guard else text
        head, tail = MARKS.get(role) or (NAMED[0] + (escape(role) if guard else role) + NAMED[1], NAMED[2])
        if role == "assistant":
            loss.append((at + len(head), at + len(head) + len(text)))
        parts += [head, text, tail]
        at += len(head) + len(text) + len(tail)
    return "".join(parts), loss


def parse(formatted: str) -> list[Turn] | None:
    """The turns of a formatted text, or None if it doesn't follow the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        role = next((r for r, (head, _) in MARKS.items() if formatted.startswith(head, at)), None)
        if role is not None:
            head, tail = MARKS[role]
            at += len(head)
        elif formatted.startswith(NAMED[0], at):
            name = formatted.find(NAMED[1], at := at + len(NAMED[0]))
            if name < 0:
                return None
            role, at, tail = unescape(formatted[at:name]), name + len(NAMED[1]), NAMED[2]
        else:
            return None
        end = formatted.find(tail, at)
        if end < 0:
            return None
        turns.append((role, unescape(formatted[at:end])))
        at = end + len(tail)
    return turns


def format_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """Render, parse and compare; escape the turns that don't survive on their own, then all, until the turns match."""
    plain = [False] * len(turns)
    for guard in (plain, [parse(render([t], [False])[0]) != [t] for t in turns], [True] * len(turns)):
        formatted, loss = render(turns, guard)
        if parse(formatted) == turns:
            return formatted, loss
    raise ValueError("a conversation can't be read back from its formatted text")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted text for each conversation.

    Takes `conv_id`, `turn`, `role` and `text`, one row per turn; returns `conv_id`, `formatted` and `loss`, the places
    (start, end in code points) to train on. Null texts and roles count as empty. Turns that share a number follow each
    other by role, then text; turns without a number come first. Rows without `conv_id` form one conversation.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.select("conv_id", row.alias("row")).groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            done = [format_turns([(r["role"], r["text"]) for r in rows]) for rows in frame["rows"]]
            loss = [[{"start": a, "end": b} for a, b in places] for _, places in done]
            yield pd.DataFrame({"conv_id": frame["conv_id"], "formatted": [text for text, _ in done], "loss": loss})

    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, formatted string, loss array<struct<start: int, end: int>>"
    # array_sort puts nulls last; a conversation's unnumbered turns are moved to its front.
    unnumbered = F.filter("rows", lambda r: r["turn"].isNull())
    numbered = F.filter("rows", lambda r: r["turn"].isNotNull())
    return whole.select("conv_id", F.concat(unnumbered, numbered).alias("rows")).mapInPandas(write, schema)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Turns and trained-on text read back from formatted conversations: `conv_id`, `turns`, `loss_text`, `formatted_chars`."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            turns = [[{"role": r, "text": t} for r, t in parse(text) or []] for text in frame["formatted"]]
            loss = [
                "".join(unescape(text[p["start"] : p["end"]]) for p in places)
                for text, places in zip(frame["formatted"], frame["loss"], strict=True)
            ]
            yield pd.DataFrame({"conv_id": frame["conv_id"], "turns": turns, "loss_text": loss,
                                "formatted_chars": frame["formatted"].map(len)})

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "loss").mapInPandas(
        read, f"conv_id {kind}, turns array<struct<role: string, text: string>>, loss_text string, formatted_chars long"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and digest what was recovered."""
    back = read_conversations(format_conversations(turns))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
