"""Secrets in text: known shapes, and values that would be hard to guess where a credential is expected.

Assigned passwords and tokens, cloud access keys and long hexadecimal strings are always reported. Other values that
follow a credential word are judged by the fewest guesses that would find them: the cheapest way to cut the value into
common words, dates, repeats, keyboard walks and random characters, found by dynamic programming. Such a value may reach
beyond a known shape that ends at its first symbol; both are reported then.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.batches import use_small_batches

BASE = {
    # Letters of the names are matched in either case, ASCII only.
    "assign": re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA[A-Z0-9]{12,}"),
    "hex": re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}"),
}
KINDS = [*BASE, "guess"]
CONTEXT = re.compile(
    r"""(?ai:pwd|passphrase|passcode|credentials?|private_?key|access_?key|secret_?key|client_?secret|bearer|auth"""
    r"""|password|passwd|secret|token|api_?key)["']?(?:(\x20*[:=]\x20*)|\x20+)"""
    r"""(?:"+([!#-~]{8,})|'+([!-&(-~]{8,})|(?!["'])([!-&(-~]{8,}))"""  # a quoted value ends at its quote
)
CLOSING = ",;:)]}>`\""  # at the end of a value, these more likely belong to the text around it
MIN_ASSIGNED = 8
MIN_GUESSES = 10.0  # decimal exponent

# Common words and passwords, most frequent first.
WORDS = (
    "password the and you that for are with this have not from your qwerty letmein welcome admin login dragon monkey "
    "master hello love secret sunshine princess football baseball shadow superman batman summer winter spring autumn "
    "monday friday january december example test user guest root default change please company server database "
    "account service private public system token access key value name none null true false".split()
)
_RANK = {word: rank for rank, word in enumerate(WORDS, 1)}
_LONGEST = max(map(len, WORDS))
_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz", "0123456789")
_WALKS = {pair for row in _ROWS for line in (row, row[::-1]) for pair in zip(line, line[1:], strict=False)}
_DATE = re.compile(r"(?:19|20)\d\d[-/._]?[01]?\d[-/._]?[0-3]?\d|[0-3]?\d[-/._]?[01]?\d[-/._]?(?:19|20)\d\d|(?:19|20)\d\d")


def guess_exponent(value: str) -> float:
    """Decimal exponent of the fewest guesses that find `value`; time grows with its length alone."""
    low = value.lower()
    pool = sum(n for n, kind in ((10, r"\d"), (26, "[a-z]"), (26, "[A-Z]"), (32, r"[^\dA-Za-z]")) if re.search(kind, value))
    each = math.log10(max(pool, 2))
    best = [0.0] + [math.inf] * len(value)

    def offer(start: int, end: int, cost: float) -> None:
        best[end] = min(best[end], best[start] + cost)

    dates: dict[int, int] = {m.end(): m.start() for m in _DATE.finditer(low)}
    repeat_from = walk_from = 0
    for end in range(1, len(value) + 1):
        last = end - 1
        if last and low[last] != low[last - 1]:
            repeat_from = last
        if last and (low[last - 1], low[last]) not in _WALKS:
            walk_from = last
        offer(last, end, each)
        for start in range(max(0, end - _LONGEST), end - 2):
            rank = _RANK.get(low[start:end])
            if rank:
                offer(start, end, math.log10(rank * (1 if value[start:end] == low[start:end] else 3)) + 1)
        if end - repeat_from >= 3:
            offer(repeat_from, end, each + math.log10(end - repeat_from))
        if end - walk_from >= 3:
            offer(walk_from, end, 1.5 + math.log10(end - walk_from))
        if end in dates:
            offer(dates[end], end, 4.6)  # a day of the last hundred years
    return best[-1]


def find_secrets(text: str) -> list[tuple[int, int, str, float]]:
    """(start, end, kind, guess exponent) of all secrets, by start, then in the order of :data:`KINDS`."""
    found = []
    for kind, pattern in BASE.items():
        for match in pattern.finditer(text):
            value = match[1] if kind == "assign" else match[0]
            if kind != "assign" or len(value) >= MIN_ASSIGNED:
                found.append((match.start(), match.end(), kind, guess_exponent(value)))
    found.sort()
    starts, ends = [s[0] for s in found], [0, *accumulate((s[1] for s in found), max)]
    at = 0
    while match := CONTEXT.search(text, at):
        value, (start, at) = match[match.lastindex], match.span(match.lastindex)
        if ends[bisect_right(starts, start)] >= start + len(value.rstrip(CLOSING)):
            continue  # a known shape covers the whole value
        # After blanks alone, a value without a digit is most likely the next word of a sentence.
        if (match[1] or any(c.isdigit() for c in value)) and (cost := guess_exponent(value)) >= MIN_GUESSES:
            found.append((start, at, "guess", cost))
        else:
            at = start  # what stands here may be the next credential word
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def secret_spans(docs: DataFrame) -> DataFrame:
    """Secrets in every whole text.

    Takes `doc_id` and `text`; returns one row per input row: `doc_id` and `spans`, an array of structs (`start`, `end`,
    `kind`, `guesses`). Places count code points and ends are exclusive. A null or empty text has none. Repeated rows are scanned
    as often as they occur; other columns are ignored.
    """

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            spans = [
                [dict(zip(("start", "end", "kind", "guesses"), s, strict=True)) for s in find_secrets(t or "")]
                for t in frame["text"]
            ]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "spans": spans})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        scan, f"doc_id {kind}, spans array<struct<start: int, end: int, kind: string, guesses: double>>"
    )


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """`docs` with every secret in `text` replaced by `mark`; all other columns and rows stay."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: text if text is None else _without(text, mark))

    use_small_batches(docs.sparkSession)
    return docs.withColumn("text", clean("text"))


def _without(text: str, mark: str) -> str:
    parts, at = [], 0
    for start, end, kind, _ in find_secrets(text):
        if end <= at:
            continue
        if kind == "assign":  # the name before the value stays
            start = BASE["assign"].match(text, start).start(1)
        if start >= at:  # else the last mark stands for this secret too
            parts += [text[at:start], mark]
        at = end
    return "".join(parts) + text[at:] if parts else text


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
