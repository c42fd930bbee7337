"""Exact duplicates: every text gets a collision-free integer identity by naming its blocks.

Each text, without its blanks, is cut into blocks of fixed size. Sorting the distinct blocks gives every block an integer
name. Adjacent names then form pairs, the distinct pairs get names in turn, and so on, until each text has one name.
Two texts are equal exactly when they end with the same name in the same round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.stored import stored

BLOCK_CHARS = 8192


def without_blanks(text: Column) -> Column:
    """The text without spaces, tabs, line breaks, vertical tabs and form feeds; a null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _named(keys: DataFrame, name: str) -> DataFrame:
    """Distinct rows of `keys` in sorted order within each partition, numbered by an integer `name`."""
    distinct = keys.distinct().sortWithinPartitions(*keys.columns)
    return distinct.withColumn("name", F.monotonically_increasing_id())


def exact_copies(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Groups of documents whose texts are equal but for blanks.

    Takes `doc_id` and `text`; returns one row per input row: `doc_id`, `keep_id`, `group_size`, `kept` and
    `text_sha256` (of the text without blanks). The longest original text of a group stays; of equally long ones the
    smallest `doc_id`, and of rows that repeat an id any one. Null and blank texts are equal to each other. A null
    `doc_id` stays only if its group has no other.

    Only distinct blocks travel with their content; a text that a large share of the rows repeat is reduced to one
    block per task first, and the rows find their names by the blocks' digests. The digests are checked against the
    blocks themselves: should two different blocks share one, the job stops.
    """
    blocks = F.regexp_extract_all(without_blanks(F.col("text")), F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    blocks = F.when(F.size(blocks) > 0, blocks).otherwise(F.array(F.lit("")))
    rows = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.length(F.coalesce("text", F.lit(""))).cast("long").alias("chars"),
            F.sha2(without_blanks(F.col("text")), 256).alias("text_sha256"),
            F.transform(blocks, lambda b: F.unhex(F.sha2(b, 256))).alias("digests"),
        ),
        "copies-rows",
    )
    names = _named(docs.select(F.explode(blocks).alias("block")), "block")
    names = stored(names.select(F.unhex(F.sha2("block", 256)).alias("digest"), "name"), "copies-blocks")
    if not names.groupBy("digest").count().where("count > 1").isEmpty():
        raise ValueError("two different blocks have the same SHA-256 digest")

    parts = rows.select("row", F.size("digests").alias("parts"), F.posexplode("digests").alias("place", "digest"))
    parts = parts.join(names, "digest").select("row", "parts", "place", "name")
    longest = rows.agg(F.max(F.size("digests"))).first()[0] or 1
    identities, turn = [], 0
    while True:
        if longest > 1:
            parts = stored(parts, f"copies-names-{turn}")
        identities.append(parts.where("parts = 1").select("row", F.lit(turn).alias("turn"), "name"))
        if longest <= 1:
            break
        side = F.col("place") % 2
        pairs = parts.where("parts > 1").groupBy("row", "parts", F.floor(F.col("place") / 2).alias("place")).agg(
            F.max(F.when(side == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(-1)).alias("right"),
        )
        named = stored(_named(pairs.select("left", "right"), "pair"), f"copies-pairs-{turn}")
        parts = pairs.join(named, ["left", "right"]).select(
            "row", F.ceil(F.col("parts") / 2).cast("int").alias("parts"), "place", "name"
        )
        longest, turn = (longest + 1) // 2, turn + 1

    identity = identities[0]
    for more in identities[1:]:
        identity = identity.unionByName(more)
    marked = stored(rows.drop("digests").join(identity, "row"), "copies-identities")
    # The greatest of (length, -id) is the longest text with the smallest id; nulls rank below every value.
    best = F.max(F.struct("chars", (-F.col("doc_id")).alias("back"), "row"))
    groups = marked.groupBy("turn", "name").agg(F.count("*").alias("group_size"), best.alias("best"))
    return marked.join(groups, ["turn", "name"]).select(
        "doc_id",
        (-F.col("best.back")).alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )
