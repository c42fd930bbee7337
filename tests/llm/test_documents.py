"""Operators on documents against brute force, on texts made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cadence.llm.byte_pairs import SPLIT_PATTERN, decode_ids, encode_texts, encoding
from cadence.llm.copies import exact_copies
from cadence.llm.near_copies import near_copies
from cadence.llm.packing import WordEncoder, packed_pieces

WORDS = "the quick brown fox jumps over lazy dogs while seven wizards brew potent été çà 漢字 x1 !".split()
# Odd rows: null and blank texts, blanks only, a long word, a repeated row, a text without an id.
ODD = [(900, None), (901, ""), (902, " \t\n"), (903, "a" * 3000), (904, "one two"), (904, "one two"), (None, "one two")]


def _texts(seed: int = 1, n: int = 60):
    rng = random.Random(seed)
    base = [" ".join(rng.choices(WORDS, k=rng.randint(1, 120))) for _ in range(n // 3)]
    rows = []
    for i in range(n):
        words = base[i % len(base)].split(" ")
        if i >= len(base) and i % 2:
            words[rng.randrange(len(words))] = f"changed{i}"
        rows.append((i, (" " if i % 5 else "\n").join(words)))
    return rows


def _docs(spark, rows):
    # Extra columns with names that the operators use themselves.
    return spark.createDataFrame([(i, t, 0, "z") for i, t in rows], "doc_id long, text string, row int, name string")


def test_exact_copies_equal_comparison_of_texts(spark):
    rows = _texts() + ODD
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    for block_chars in (7, 8192):
        found = exact_copies(_docs(spark, rows), block_chars).collect()
        assert len(found) == len(rows)
        assert sum(r["kept"] for r in found) == len(groups)
        by_hash = {hashlib.sha256(k.encode()).hexdigest(): v for k, v in groups.items()}
        for r in found:
            group = by_hash[r["text_sha256"]]
            assert r["group_size"] == len(group)
            assert r["keep_id"] == min((c, d) for c, d in group if d is not None)[1]


def _components(rows, width=5, percent=75):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1)))}
        sets[doc_id] = shingles
    least = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and least[a] > least[b]:
                    least[a], changed = least[b], True
    return {d: (len(sets[d]), least[d]) for d in sets}


@pytest.mark.parametrize(("cells", "paired_docs"), [(1 << 8, 24), (1 << 22, 24), (1 << 22, 2)])
def test_near_copies_equal_all_pairs(spark, cells, paired_docs):
    """With few counters nearly every shingle counts as frequent, with many nearly none; then most meet at hubs."""
    rng = random.Random(3)
    crowd = [f"w{i}" for i in range(60)]
    rows = _texts(n=90) + [r for r in ODD if r[0] is not None]
    for i in range(200, 260):  # near copies of one text, most of them unlike each other
        words = list(crowd)
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(60)] = f"other{rng.random()}"
        rows.append((i, " ".join(words)))
    found = near_copies(_docs(spark, rows), cells=cells, paired_docs=paired_docs).collect()
    want = _components(rows)
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == want


def test_long_texts_reach_python_in_small_batches(spark):
    """However long the texts are, a task hands over a few MB at once; a limit that the session has is kept."""

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    for limit, most in ((None, 5_000_000), ("1m", 1_200_000)):
        session = spark.newSession()
        if limit:
            session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", limit)
        docs = session.range(0, 200, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("one two "), 10_000).alias("text"))
        assert {r["component_id"] for r in near_copies(docs).collect()} == {0}
        found = [r["size"] for r in docs.mapInArrow(sizes, "size long").collect()]
        assert sum(found) > 16_000_000 and max(found) < most


def test_empty_tables(spark):
    none = _docs(spark, [])
    tokenizers = os.environ["TOKENIZER_DIR"]
    assert exact_copies(none).count() == near_copies(none).count() == 0
    assert packed_pieces(none, f"{tokenizers}/word_bpe_49k.json").count() == 0
    assert encode_texts(none, f"{tokenizers}/byte_bpe_50k.tiktoken").count() == 0


def test_words_share_the_ids_of_equal_pieces():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    texts = ["Haus, HAUS-haus\nit's 42", "", "é\u0301 Größe größe! \t中文 haus", "  "]  # made up to mix all kinds of words
    encoder = WordEncoder(path)
    ids, counts = encoder.encode(pa.array(texts))
    want = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert ids.tolist() == sum(want, []) and counts.tolist() == [len(w) for w in want]
    assert "haus" in encoder.pieces and "Haus," not in encoder.known


def test_packing_holds_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    latin = "".join(map(chr, range(33, 256)))  # every visible character, and some others, next to each other
    rows = [r for r in _texts() + ODD if r[0] is not None][:-1]
    rows += [(960, f"{latin} We'LL {latin[::-1]} ÀÉß¼ e\u0301 J\u030c <|endoftext|>"), (961, " ".join(latin))]
    pieces = packed_pieces(_docs(spark, rows).repartition(3), path, sequence_tokens=64).collect()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    want = {d: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for d, t in rows}
    got, places = {}, {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert p["start"] == len(got.get(p["doc_id"], b"")) // 4 and p["doc_tokens"] == len(want[p["doc_id"]])
        got[p["doc_id"]] = got.get(p["doc_id"], b"") + bytes(p["ids"])
        places.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert {d: zlib.crc32(v) for d, v in got.items()} == {d: zlib.crc32(v.tobytes()) for d, v in want.items()}
    for number in range(len(places)):
        filled = 0
        for offset, length in sorted(places[number]):
            assert offset == filled
            filled += length
        assert filled == 64 or number == len(places) - 1


def test_chunks_encode_like_whole_texts(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = _texts() + ODD + [(950, "x" * 700 + "   \n\n  end's 12345"), (951, "!?" * 300 + " we're")]
    coded = decode_ids(encode_texts(_docs(spark, rows), ranks, chunk_chars=50, overlap_chars=12), ranks).collect()
    whole = encoding(ranks, SPLIT_PATTERN)
    got = sorted((r["doc_id"] or -1, bytes(r["ids"]), bytes(r["decoded"])) for r in coded)
    want = sorted((d or -1, np.array(whole.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for d, t in rows)
    assert got == want
