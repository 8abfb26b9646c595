"""Phrase mining against a plain count of every phrase, on texts made up here."""

from __future__ import annotations

import collections
import random
import re
import tracemalloc

import numpy as np
import pytest

from harvestpanel.llm import collocations
from harvestpanel.llm.text_blocks import Block

SCHEMA = "text string, lang string, phrase string, words string, uses string, range string"


def plain(rows: list[tuple], support: int, most: int) -> list[tuple]:
    uses, n_words = collections.defaultdict(collections.Counter), collections.Counter()
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(fold)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n_words[lang or "und"] += len(words)
            for n in range(1, 5):
                uses[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, own in uses.items():
        common = {p: a for p, a in own.items() if len(p) > 1 and a >= support}
        lines = []
        for phrase, a in common.items():
            inside = [f for p, f in common.items() if len(p) > len(phrase) and any(p[i : i + len(phrase)] == phrase for i in range(len(p)))]
            if any(100 * f >= 80 * a for f in inside):
                continue
            score, k = min((2_000_000 * a // (own[phrase[:k]] + own[phrase[k:]]), k) for k in range(1, len(phrase)))
            lines.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n_words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(lines)[:most])]
    return sorted(out)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = random.Random(3)
    words = ["New", "york", "city", "é", "of", "the", "x y", "İ", "a-b"]
    some = [(" ".join(rng.choices(words, k=40)) + rng.choice([". ", "\n", "\t", "  "]) + "in New  York\tCity hall, The end", rng.choice(["en", "fr", None, "und"])) for _ in range(300)]
    return [*some, *some[:5], (None, "en"), ("", None), (" .,\n ", "en"), ("only " * 3000, "de"), ("once", "it")]


def test_phrases_equal_a_plain_count(spark, texts):
    frame = spark.createDataFrame([(*row, "a", "b", "c", "d") for row in texts], SCHEMA).repartition(7)
    for support, most in ((30, 2000), (200, 5)):
        found = sorted(map(tuple, collocations.collocations(frame, support=support, most=most).collect()))
        assert found == plain(texts, support, most)
        assert found


def test_phrases_spread_thinly_over_many_shards_are_found(spark):
    """One use in each of 30 tables' parts, beside filler that never repeats."""
    rows = [("rare pair " + " ".join(f"w{i}x{k}" for k in range(200)), "en") for i in range(30)]
    frame = spark.createDataFrame([(*row, "", "", "", "") for row in rows], SCHEMA).repartition(30)
    assert [row.phrase for row in collocations.collocations(frame).collect()] == ["rare pair"]


def test_scores_beyond_64_bits(spark, monkeypatch):
    counts = [("en", "a b", 2, 8 * 10**15), ("en", "a", 1, 9 * 10**15), ("en", "b", 1, 8 * 10**15 + 1), ("en", "", 0, 10**17)]
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: spark.createDataFrame(counts, "lang string, phrase string, words int, uses long"))
    row = collocations.collocations(spark.range(0)).first()
    assert row.score == 2_000_000 * 8 * 10**15 // (17 * 10**15 + 1)


def test_no_texts_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_shard_is_mined_in_little_memory():
    """Four phrases begin at each word; words here are made up and hardly repeat."""
    data = np.frombuffer(" ".join(f"w{i * 7919 % 99991}" for i in range(200_000)).encode(), np.uint8)
    tracemalloc.start()
    report = collocations._report(Block(data, np.array([0, len(data)])), np.zeros(1, np.uint64), 4, 1, 6)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(len(x.as_buffer()) for x in report["uses"]) // 4 > 300_000
    assert peak < 30 * len(data)
