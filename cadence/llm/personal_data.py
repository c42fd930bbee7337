"""Personal data in text: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything is a column expression, so the whole scan stays inside Spark's own execution. E-mail addresses, IPv4
addresses, payment cards and phone numbers are always reported when their checks hold. Bank accounts (IBAN, confirmed
modulo 97) and national id numbers (three, two and four digits) are reported when their score reaches `ACCEPT`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCEPT = 0.6
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
BLOCK = 128  # matches of a text whose spans are listed together


@dataclass(frozen=True)
class Kind:
    """One kind of span. `hint` is a cheap test that every text with a match passes."""

    name: str
    pattern: str
    hint: str
    score: float
    context: str


# Possessive quantifiers and the guards in front keep every pattern linear on long runs of one character class; they
# accept the same spans as the plain patterns. \G lets a match begin right where the last one ended.
KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         r"@", 0.7, r"mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", 0.6, r"\bip\b|host|server|address"),
    Kind("card", r"[0-9](?:[ -]?[0-9]){13,}+", r"[0-9][0-9 -]{12}", 0.7, r"card|visa|credit|payment"),
    Kind("phone", r"\+[0-9](?:[ ().-]*+[0-9])++", r"\+[0-9]", 0.6, r"phone|call|tel|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])",
         r"[A-Z]{2}[0-9]{2}", 0.6, r"iban|account|bank|konto"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"[0-9]-[0-9]{2}-[0-9]", 0.4,
         r"ssn|social security|national id|taxpayer"),
]
ALWAYS = ("email", "ip", "card", "phone")


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """Doubling every second digit from the right, the digit sums add up to a multiple of ten."""
    digits = F.transform(F.split(F.reverse(_digits(match)), ""), lambda d: d.cast("int"))

    def weigh(digit: Column, place: Column) -> Column:
        doubled = digit * (1 + place % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.transform(digits, weigh), F.lit(0), lambda total, d: total + d) % 10 == 0


def _mod97(match: Column) -> Column:
    """Country and check digits moved to the end, letters read as 10 to 35: the number leaves 1 modulo 97."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def _valid(kind: Kind, match: Column) -> Column:
    size = F.length(_digits(match))
    if kind.name == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind.name == "card":
        return F.when(size.between(14, 19), _luhn(match)).otherwise(False)
    if kind.name == "phone":
        return size.between(10, 15)
    if kind.name == "iban":
        return _mod97(match)
    return F.lit(True)


_SPANS = "array<struct<start: int, rank: int, kind: string, end: int, score: double>>"


def _steps(text: Column, kind: Kind, found: Column) -> Column:
    """Each match with the text between it and the one before, and the text that follows it."""
    after = F.regexp_extract_all(text, F.lit(f"{kind.pattern}(?=((?s:.{{0,{CONTEXT_CHARS}}})))"), F.lit(1))
    gaps = F.slice(F.split(text, kind.pattern, -1), 1, F.size(found))
    return F.when(F.size(found) > 0, F.arrays_zip(gaps.alias("gap"), found.alias("match"), after.alias("after")))


def _passed(done: Column, item: Column) -> tuple[Column, Column]:
    """Where the text stands after a match, and the last characters before that."""
    end = done["at"] + F.length(item["gap"]) + F.length(item["match"])
    return end.alias("at"), F.right(F.concat(done["before"], F.right(item["gap"], F.lit(CONTEXT_CHARS)), item["match"]), F.lit(CONTEXT_CHARS)).alias("before")


def _begins(steps: Column) -> Column:
    """Blocks of matches, each with the place and the context that it begins with."""
    blocks = F.transform(F.sequence(F.lit(1), F.size(steps), F.lit(BLOCK)), lambda first: F.slice(steps, first, F.lit(BLOCK)))
    zero = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"))
    none = F.expr("cast(array() as array<struct<at: int, before: string>>)")

    def add(done: Column, block: Column) -> Column:
        after = F.aggregate(block, done["now"], lambda now, item: F.struct(*_passed(now, item)))
        return F.struct(after.alias("now"), F.concat(done["begins"], F.array(done["now"])).alias("begins"))

    begins = F.aggregate(blocks, F.struct(zero.alias("now"), none.alias("begins")), add, lambda done: done["begins"])
    return F.when(steps.isNotNull(), F.arrays_zip(blocks.alias("steps"), begins.alias("begin")))


def _spans(kind: Kind, blocks: Column) -> Column:
    """Valid matches with their places. Lists of spans only grow within a block, so long texts take time in proportion."""

    def step(done: Column, item: Column) -> Column:
        at, before = _passed(done, item)
        near = F.lower(F.right(F.concat(done["before"], item["gap"]), F.lit(CONTEXT_CHARS))).rlike(kind.context)
        bonus = F.when(near | F.lower(item["after"]).rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
        span = F.struct(
            (done["at"] + F.length(item["gap"])).alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
            F.lit(kind.name).alias("kind"), at.alias("end"), (F.lit(kind.score) + bonus).alias("score"),
        )
        wanted = _valid(kind, item["match"]) & (F.lit(kind.name in ALWAYS) | (span["score"] >= ACCEPT))
        return F.struct(at, before, F.when(wanted, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    def scan(block: Column) -> Column:
        begin = F.struct(block["begin"]["at"].alias("at"), block["begin"]["before"].alias("before"), F.expr(f"cast(array() as {_SPANS})").alias("spans"))
        return F.aggregate(block["steps"], begin, step, lambda done: done["spans"])

    return F.coalesce(F.flatten(F.transform(blocks, scan)), F.expr(f"cast(array() as {_SPANS})"))


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in whole texts.

    Takes `doc_id` and `text`; returns one row per input row: `doc_id`, `text` and `spans`, an array of structs
    (`start`, `rank`, `kind`, `end`, `score`) by start, then by the order of :data:`KINDS`. Places count code points
    and ends are exclusive. Spans of different kinds may overlap. A null or empty text has no spans. Repeated rows are
    scanned as often as they occur; other columns are ignored.
    """
    out = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    text, names = F.col("text"), [k.name for k in KINDS]
    found = {k.name: F.when(text.rlike(k.hint), F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0))) for k in KINDS}
    # One selection after the other, so that each column is computed once for a text.
    out = out.select("doc_id", "text", *[c.alias(k) for k, c in found.items()])
    out = out.select("doc_id", "text", *[_steps(text, k, F.col(k.name)).alias(k.name) for k in KINDS])
    out = out.select("doc_id", "text", *[_begins(F.col(k)).alias(k) for k in names])
    return out.select("doc_id", "text", F.array_sort(F.concat(*[_spans(k, F.col(k.name)) for k in KINDS])).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
