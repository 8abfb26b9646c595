"""Each operation against a plain version, on small rows made up here.  All secrets are invented."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from harvestpanel.llm import credentials, decontamination, language_model, licenses, near_copies, packing, page_text, quality, repeats, token_counts
from harvestpanel.llm import gru
from harvestpanel.llm.gru import RecurrentModel

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row long, words string, key string, places string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "and", "to"]) if rng.random() < 0.3 else "".join(rng.choices("abcdefghij", k=4)) for _ in range(n))


BASE = prose(1, 300)
EDITED = " ".join("changed" if i % 97 == 50 else w for i, w in enumerate(BASE.split()))
TEXTS = [
    BASE, BASE, EDITED, prose(2, 120) + " " + " ".join(BASE.split()[100:160]) + "\n" + prose(3, 60), None, "", " \n\t ", "one", "two words é",
    "same line here\n" * 12, prose(4, 6000), "x" * 50_000, prose(5, 80) + " password = 'hunter2hunter2' " + "AKIA" + "Q7" * 8, " ▁ ½ <|endoftext|> \n\n b",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, "s", None, "a", 1, "b", "c", "d") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], (None, BASE, "xx", *rows[0][3:]), (None, None, None, *rows[0][3:])], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def unique(docs):
    return docs.where("doc_id is not null").dropDuplicates(["doc_id"])


def by_id(frame) -> dict:
    return {row.doc_id: row for row in frame.collect()}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    items = spark.createDataFrame([], "item_id long, text string")
    for frame in (quality.quality_report(none), quality.keep_good(none), credentials.secret_spans(none), credentials.redacted(none), repeats.without_repeats(none), near_copies.near_copies(none),
                  decontamination.leaks(none, items), licenses.license_notices(none), token_counts.token_counts(none, model), language_model.document_scores(none)):
        assert frame.count() == 0
    assert page_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    pieces = packing.token_pieces(none, model.replace("piece_bpe_32k.model", "byte_bpe_50k.json"))
    assert packing.place(pieces).count() == 0


def test_quality_measures(docs):
    rows = quality.quality_report(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        if row.doc_id is None:
            continue
        text = TEXTS[row.doc_id] or ""
        words = WORD.findall(text)
        grams = collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        again = {k for i in range(len(words) - 4) if grams[tuple(words[i : i + 5])] > 1 for k in range(i, i + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
        assert row.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words))
    assert quality.keep_good(docs).columns == docs.columns


def test_repeats_are_removed(unique):
    seen, found = set(), by_id(repeats.without_repeats(unique))
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 19):
            gram = tuple(words[k : k + 20])
            gone |= set(range(k, k + 20)) if gram in seen else set()
            seen.add(gram)
        assert (found[i].n_words, found[i].n_removed, found[i].kept) == (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))


def test_repeats_with_odd_ids(docs):
    assert repeats.without_repeats(docs).count() == docs.count()


def test_near_copies(unique, docs):
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for i, t in enumerate(TEXTS) if (w := WORD.findall(t or ""))}
    found = by_id(near_copies.near_copies(unique))
    for i in range(len(TEXTS)):
        links = [k for k in sets if i in sets and k != i and len(sets[i] & sets[k]) >= 0.8 * len(sets[i] | sets[k])]
        assert (found[i].class_id, found[i].n_links) == (min([i, *links]), len(links))
    assert near_copies.near_copies(docs).count() == docs.count()
    assert {row.doc_id for row in near_copies.one_of_each(unique).collect()} == set(range(len(TEXTS))) - {1, 2}


def test_near_copies_in_split_buckets_and_blocks(spark):
    texts = [" ".join("new" if k == i else w for k, w in enumerate(BASE.split())) for i in range(60)] + [prose(50 + i, 100) for i in range(20)]
    rules = near_copies.JoinRules(bucket=8, block_documents=16)
    found = by_id(near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), rules))
    assert [(found[i].class_id, found[i].n_links) for i in range(80)] == [(0, 59)] * 60 + [(i, 0) for i in range(60, 80)]


def test_leaks(spark, docs):
    item = " ".join(BASE.split()[100:140])
    items = spark.createDataFrame([(1, item), (2, prose(99, 40)), (3, None), (4, ""), (1, item), (None, "two words")], "item_id long, text string")
    found = {(row.doc_id, row.item_id): row.score for row in decontamination.leaks(docs, items).collect()}
    assert set(found) == {(i, 1) for i in (0, 1, 2, 3, None)}
    assert found[3, 1] == 1.0 and 0.9 < found[2, 1] <= 1.0
    assert {0, 1, 2, 3}.isdisjoint(row.doc_id for row in decontamination.without_leaks(docs, items).select("doc_id").collect())


def test_leaks_of_an_edited_item_in_many_documents(spark):
    words = BASE.split()[100:140]
    edited = " ".join("changed" if i in (9, 19, 29) else w for i, w in enumerate(words))
    texts = [" ".join(words), *(f"{prose(200 + i, 30)} {edited} {prose(300 + i, 30)}" for i in range(60))]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    found = by_id(decontamination.leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items))
    assert {i: row.score for i, row in found.items()} == {0: 1.0} | dict.fromkeys(range(1, 61), 0.85)


def test_leaks_of_items_edited_every_few_words(spark):
    """Copies that reach the least score are found, though no four words in line are left of the item."""
    words = BASE.split()[100:140]
    copies = [
        [f"changed{i}" if i % 4 == 3 else w for i, w in enumerate(words)],
        [w for i, w in enumerate(words) if i % 4 != 3],
        [x for i, w in enumerate(words) for x in ((w, f"added{i}") if i % 3 == 2 else (w,))],
        [f"changed{i}" if i % 2 else w for i, w in enumerate(words)],  # too far from the item
    ]
    texts = [f"{prose(400 + i, 50)} {' '.join(copy)} {prose(500 + i, 50)}" for i, copy in enumerate(copies)]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    found = by_id(decontamination.leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items))
    assert {i: row.score for i, row in found.items()} == pytest.approx({0: 0.525, 1: 0.525, 2: 0.675})


def test_rows_without_ids_are_judged_one_by_one(spark):
    item = " ".join(BASE.split()[100:140])
    rows = [(i, text) for i in (None, 7) for text in (BASE, BASE, prose(60 + (i or 0), 100), "")]
    docs, items = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string")
    clean = [(i, text) for i, text in rows if text != BASE]
    assert sorted(map(str, map(tuple, decontamination.without_leaks(docs, items).collect()))) == sorted(map(str, clean))
    assert sorted(map(str, map(tuple, near_copies.one_of_each(docs).collect()))) == sorted(map(str, [*clean, (7, BASE)]))


def test_secrets(docs, spark):
    rows = by_id(credentials.secret_spans(docs))
    assert (rows[12].n_assign, rows[12].n_access, rows[12].n_hex) == (1, 1, 0)
    spans = [x.split(":") for x in rows[12].spans.split(",")]
    assert [TEXTS[12][int(a) : int(b)] for _, a, b in spans] == ["password = 'hunter2hunter2", "AKIA" + "Q7" * 8]
    assert rows[12].base_sha256 == hashlib.sha256(rows[12].spans.encode()).hexdigest()
    clean = by_id(credentials.redacted(docs))
    assert "hunter2" not in clean[12].text and clean[0].text == BASE and clean[4].text is None
    # Made-up parts: the key counts only beside a login.
    key = "Zk3Tq9LmXw82PvRs5NbYc7"
    weak = spark.createDataFrame([(1, f"login: bob7 key {key}"), (2, f"{key} " + "a " * 300 + "login: bob7")], "doc_id long, text string")
    assert {i: row.n_linked for i, row in by_id(credentials.secret_spans(weak)).items()} == {1: 2, 2: 0}
    long_key = (key * 16)[:344]  # the scope begins where it ends
    long = spark.createDataFrame([(1, f"{long_key} login: bob7"), (2, f"login: bob7 {'a ' * 90}{long_key}"), (3, f"{long_key} {'a ' * 110}login: bob7")], "doc_id long, text string")
    assert {i: row.n_linked for i, row in by_id(credentials.secret_spans(long)).items()} == {1: 2, 2: 2, 3: 0}
    assert by_id(credentials.redacted(long))[1].text == "[secret] [secret]"


def test_licenses(spark):
    text = prose(7, 200) + " Licensed under the APACHE License, version 2.0. " + prose(8, 90)
    docs = spark.createDataFrame([(1, text), (2, prose(9, 50) + " license"), (3, None), (4, ""), (1, text)], "doc_id long, text string")
    assert [tuple(row) for row in licenses.license_notices(docs).collect()] == [(1, "Apache-2.0", 1.0)]


def test_licenses_equal_plain_containment(spark):
    """Notices with words changed, in texts made up here, against the shares of shingles in every window."""
    rng = random.Random(8)
    texts = []
    for i in range(100):
        words = rng.choice([x for v in licenses.TEMPLATES.values() for x in v]).split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = "other"
        texts.append(f"{prose(i, rng.randrange(60))} {' '.join(words)} {prose(i + 100, rng.randrange(60))}")

    def shingles(text: str) -> list[tuple]:
        words = [x for x in re.split(r"[\W_]+", text.lower()) if x]
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    wanted = {}
    for i, text in enumerate(texts):
        own = shingles(text)
        for name, variants in licenses.TEMPLATES.items():
            for template in (set(shingles(x)) for x in variants):
                best = max((len(template & set(own[a : a + len(template)])) for a in range(len(own))), default=0) / len(template)
                if best >= 0.8:
                    wanted[i, name] = max(best, wanted.get((i, name), 0))
    found = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {(row.doc_id, row.license): row.containment for row in found.collect()} == pytest.approx(wanted)
    assert len(wanted) > 20


def test_license_variants(spark):
    header = "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation"
    notices = {
        "MIT": "Licensed under the MIT License", "GPL-2.0": "This work is licensed under the GNU General Public License, version 2", "LGPL-2.1": "GNU Lesser General Public License v2.1",
        "GPL text": header.format("General"), "LGPL text": header.format("Lesser General"), "AGPL text": header.format("Affero General"), "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0",
        "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
    }
    docs = spark.createDataFrame([(i, f"{prose(i, 40)} {x}. {prose(i + 50, 40)}") for i, x in enumerate(notices.values())], "doc_id long, text string")
    assert sorted((row.doc_id, row.license) for row in licenses.license_notices(docs).collect()) == list(enumerate(notices))


def test_tokens_and_packing(docs, unique):
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    for i, row in by_id(token_counts.token_counts(unique, f"{folder}/piece_bpe_32k.model")).items():
        assert (row.n_bytes, row.n_tokens) == (len((TEXTS[i] or "").encode()), len(model.encode(TEXTS[i] or "")))
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pieces = packing.token_pieces(unique, f"{folder}/byte_bpe_50k.json", capacity=64).persist()
    whole = collections.defaultdict(list)
    for row in pieces.orderBy("doc_id", "piece").collect():
        assert row.start == len(whole[row.doc_id]) and row.length == len(row.ids) // 4 <= 64
        whole[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert whole == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(TEXTS)}
    placed = packing.place(pieces.drop("ids"), capacity=64).orderBy("sequence_id", "offset").collect()
    ends = collections.Counter()
    for row in placed:
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 64 and len(placed) == pieces.count()


def test_page_text(spark):
    menu = "<div><a href='/a'>Alpha</a> <a href='/b'>Beta</a></div>"
    page = "<body><nav>x</nav><h1>Title {0}</h1><p>Text&nbsp;of {0} &lt;b&gt;<br>on<p>more" + menu
    rows = [(i, "https://a.example/x", page.format(i)) for i in range(6)] + [(7, None, page.format(7)), (8, "bad", None), (9, "https://b.example", "<main><p>in</main>out")]
    found = {row.page_id: row.text for row in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title 3\nText of 3 <b> on"  # the rest is on every page of the host
    assert found[7].endswith("more\nAlpha Beta") and found[8] == "" and found[9] == "in"


def test_page_text_repeated_on_a_host(spark):
    notice, quoted = "<div>Prices may change.</div>", "<p>A passage that six pages quote.</p>"
    inside = [(i, "https://a.example/x", f"<article><p>Story {i}</p>{notice}{quoted * (i < 6)}</article>") for i in range(40)]
    plain = [(i, "https://b.example/x", f"<h1>Story {i}</h1>{notice}{quoted * (i < 46)}") for i in range(40, 80)]
    found = {row.page_id: row.text for row in page_text.main_text(spark.createDataFrame(inside + plain, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story {i}" + "\nA passage that six pages quote." * (i % 40 < 6) for i in range(80)}


def test_language_model(spark):
    german, english = "der die und das ist nicht".split(), "the of and that is not".split()
    rng = random.Random(3)
    texts = [" ".join(rng.choices(german if i % 2 else english, k=60)) for i in range(700)] + [None, "", "unseen"]
    rows = by_id(language_model.document_scores(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    counts = collections.Counter(x for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 7 != 2 for x in [*(t or "").split(), None])
    total = sum(counts.values())
    for i, text in enumerate(texts):
        tokens = [*(text or "").split(), None]
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(tokens), sum(x in counts for x in tokens), total)
        assert rows[i].base_score == pytest.approx(sum(np.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in tokens))
    held = [row for row in rows.values() if row.held_out]
    assert sum(row.score for row in held) > sum(row.base_score for row in held)


def test_training_learns_from_every_word():
    ids, lengths = np.random.default_rng(1).integers(0, 10, 60), np.array([20, 25, 15])
    model = RecurrentModel(2, 4, 2, np.arange(10.0))
    before = model.run(ids, lengths)
    assert model.run(ids, lengths, train=True) == pytest.approx(before, rel=1e-5)  # one window, so updates come after it


def test_scores_equal_a_network_run_word_by_word():
    rng = np.random.default_rng(2)
    lengths = np.array([1, 40, 3, 170, 25])
    ids = rng.integers(0, 3 * 4 + 2, lengths.sum())
    model = RecurrentModel(3, 4, 2, rng.integers(1, 50, 14).astype(float), hidden=5)
    model.unpack(rng.normal(0, 0.5, len(model.packed())))
    w, n = model.weights, 5

    def log_share(logits, at):
        return logits[at] - np.log(np.exp(logits).sum())

    wanted = []
    for document in np.split(ids, np.cumsum(lengths)[:-1]):
        state, total, last = np.zeros(n), 0.0, model.start
        for word in document:
            given, inner = w["input"][last], state @ w["state"]
            reset, keep = (1 / (1 + np.exp(-(given + inner)[i * n : i * n + n])) for i in (0, 1))
            new = np.tanh(given[2 * n :] + reset * inner[2 * n :])
            state = keep * state + (1 - keep) * new
            ahead, group = np.append(state, 1), word // 4 if word < 12 else word - 12 + 3
            total += log_share(ahead @ w["class"], group) + (log_share(ahead @ w["word"][group], word % 4) if word < 12 else 0)
            last = word
        wanted.append(total)
    assert model.run(ids, lengths) == pytest.approx(wanted, rel=1e-4)


def test_training_follows_the_slope_of_the_loss():
    """Each weight's change in a first step has the sign of its measured slope, and unused rows stay."""
    rng = np.random.default_rng(4)
    ids, lengths = rng.integers(0, 6, 30), np.array([30])
    model = RecurrentModel(2, 4, 1, np.ones(9), hidden=3)
    start = rng.normal(0, 0.5, len(model.packed())).astype(np.float32)
    model.unpack(start)
    model.run(ids, lengths, train=True, rate=1e-3)
    moved, used = model.packed() - start, model.packed_use()
    assert (moved[~used] == 0).all() and used.any() and not used.all()
    for at in np.flatnonzero(np.abs(moved) > 5e-4)[::7]:
        ends = []
        for step in (0.02, -0.02):
            changed = start.copy()
            changed[at] += step
            model.unpack(changed)
            ends.append(model.run(ids, lengths)[0])
        if abs(ends[0] - ends[1]) > 1e-3:
            assert (ends[0] > ends[1]) == (moved[at] > 0)


def test_learned_words_grow_with_the_corpus(spark):
    text = " ".join(f"w{i}" for i in range(2000))
    learned = []
    for copies in (10, 40):
        docs = spark.createDataFrame([(text,)] * copies, "text string")
        words, uses = language_model._vocabulary(language_model.word_counts(docs), language_model.ModelSize())
        learned.append(int((words.ids >= 0).sum()))
        assert len(uses) == words.learned + language_model.FORMS
    assert 512 < learned[0] < learned[1]


def test_classes_of_words_are_scored_together(monkeypatch):
    """Thirty classes with a few words each don't take thirty products; the ids are made up."""
    calls, plain = [], gru._softmax
    monkeypatch.setattr(gru, "_softmax", lambda *parts: calls.append(1) or plain(*parts))
    model = RecurrentModel(30, 4, 2, np.arange(122.0), hidden=5)
    scores = model.run(np.arange(120), np.full(12, 10))
    assert np.isfinite(scores).all() and len(calls) < 10
    counts = np.array([700, 1, 3, 256, 0, 40])
    held = [(g, p) for groups, at, real in gru._batches(counts) for g, row, own in zip(groups, at, real) for p in row[own]]
    assert sorted(held, key=lambda x: x[1]) == list(zip(np.repeat(np.arange(6), counts), range(1000)))


def test_each_word_takes_one_pass_over_the_gates(monkeypatch):
    """Documents side by side move on together, and both gates of a word are opened at once; the ids are made up."""
    calls, plain = [], gru._sigmoid
    monkeypatch.setattr(gru, "_sigmoid", lambda x: calls.append(1) or plain(x))
    model = RecurrentModel(3, 4, 2, np.arange(14.0), hidden=5)
    assert np.isfinite(model.run(np.arange(60) % 14, np.full(3, 20), train=True)).all()
    assert len(calls) == 20
