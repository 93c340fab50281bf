"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from starmart.llm import (blocks, bpe, chats, eigen, eliasfano, leaks, lineruns, lstm, nearcopies, nearest, ngrams, pagetext, phrases,
                          phrasetrie, repeats, tokenfiles, toxicity, whitening, words)
from starmart.llm.lexicon import Lexicon, compile_lexicon
from starmart.llm.tokens import load_tokenizer

TEXTS = "doc_id long, text string, lang string, n_words long"  # columns that clash with results


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, 7) for i, t in enumerate(texts)], TEXTS)


def random_texts(seed, n, words="a b c d e f", length=40, gap=" "):
    draw = random.Random(seed)
    texts = [gap.join(draw.choice(words.split()) for _ in range(draw.randint(0, length))) for _ in range(n)]
    return [*texts, None, "", " \n\t ", texts[0], "word " * 3000]


def model(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("window", [4, 5])
def test_remove_repeats_equals_brute_force(spark, monkeypatch, window):
    monkeypatch.setattr(repeats, "GROUP_BYTES", 5000)
    texts = random_texts(1, 60)
    got = {r.doc_id: r for r in repeats.remove_repeats(documents(spark, texts), window=window).collect()}
    seen = set()
    for i, text in enumerate(texts):
        words, gone = (text or "").split(), set()
        for at in range(len(words) - window + 1):
            gram = tuple(words[at : at + window])
            if gram in seen:
                gone.update(range(at, at + window))
            seen.add(gram)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].text) == (len(words), len(gone), kept)


def test_remove_repeats_of_nothing(spark):
    assert repeats.remove_repeats(documents(spark, []).limit(0)).count() == 0
    with pytest.raises(ValueError):
        repeats.remove_repeats(documents(spark, ["a"]), window=1)


@pytest.mark.parametrize("min_chars", [3, 7])
def test_repeated_line_runs_equal_brute_force(spark, min_chars):
    texts = random_texts(2, 50, "a bb ccc dddd éé", 14, "\n")[:-1]
    got = {r.doc_id: r for r in lineruns.remove_repeated_lines(documents(spark, texts), min_chars).collect()}
    seen = set()
    for i, text in enumerate(texts):
        lines, gone = [x for x in (text or "").split("\n") if x], set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if tuple(lines[a:b]) in seen and sum(map(len, lines[a:b])) >= min_chars:
                    gone.update(range(a, b))
                seen.add(tuple(lines[a:b]))
        assert got[i].removed_lines == len(gone)
        if text is None:
            assert got[i].text is None
        else:
            assert [x for x in got[i].text.split("\n") if x] == [x for k, x in enumerate(lines) if k not in gone]


def test_runs_of_all_lengths_are_not_joined_in_one_plan(spark):
    removed = lineruns.remove_repeated_lines(documents(spark, ["a\nbb\nccc", "a\nbb\nccc"]), 4)
    assert removed._jdf.queryExecution().executedPlan().toString().count("Join") == 1


def test_near_copies_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearcopies, "BUCKET", 4)
    monkeypatch.setattr(nearcopies, "BLOCK", 4)
    draw, texts = random.Random(3), []
    for base in range(12):
        words = [f"w{base}x{draw.randint(0, 400)}" for _ in range(draw.choice([3, 60, 200]))]
        for _ in range(6):
            copy = list(words)
            for _ in range(draw.choice([0, 0, 1, 3])):
                copy[draw.randrange(len(copy))] = f"new{draw.random()}"
            texts.append(" ".join(copy))
    texts += [None, "", "  "]
    sets = []
    for text in texts:
        words = (text or "").split()
        sets.append({tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    label, links = list(range(len(texts))), defaultdict(int)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a | b and len(a & b) / len(a | b) >= 0.8:
                links[i] += 1
                links[j] += 1
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    got = {r.doc_id: (r.class_id, r.n_links) for r in nearcopies.near_copies(documents(spark, texts)).collect()}
    assert got == {i: (label[i], links[i]) for i in range(len(texts))}


def test_pairs_in_large_buckets_meet(spark, monkeypatch):
    monkeypatch.setattr(nearcopies, "BUCKET", 1)  # every bucket is split as far as it goes
    draw, n = np.random.default_rng(8), 4000
    one, other = draw.integers(0, 2**32, (2, n, nearcopies.ENTRIES), np.uint32)
    two = np.where(draw.random(one.shape) < nearcopies.SIMILARITY, one, other)
    rows = [(2 * i + k, bytearray(x.astype("<u4").tobytes())) for i, pair in enumerate(zip(one, two)) for k, x in enumerate(pair)]
    texts = spark.createDataFrame(rows, "rep long, sketch binary")
    met = nearcopies._buckets(texts).where("rep % 2 = 1 and hub = rep - 1").select("rep").distinct().count()
    assert met >= nearcopies.RECALL * n


def test_comparing_a_large_group_keeps_tasks_small(spark, monkeypatch):
    monkeypatch.setattr(nearcopies, "BLOCK", 10)
    ids = spark.range(2000)
    pairs = nearcopies._block_pairs(ids.withColumn("text", F.lit("a")), ids.select(F.col("id").alias("rep"), F.lit(1).alias("copies")),
                                    ids.select(F.col("id").alias("rep"), F.lit(0).cast("long").alias("hub")))
    tasks = pairs.groupBy("task").count().agg(F.sum("count"), F.max("count")).first()
    assert tasks[0] == 2000 * 200 and tasks[1] < 30 * 10


def test_leaks_survive_edits_and_spare_other_texts(spark):
    draw = random.Random(4)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pe") for b in ("ra", "so", "ti", "vu", "xe")]
    item = [draw.choice(words) for _ in range(40)]
    edited = list(item)
    for at in (5, 13, 21, 30):
        edited[at] = "changed"
    del edited[25]
    other = lambda n: [draw.choice(words) for _ in range(n)]
    texts = [" ".join([*other(80), *item, *other(50)]), " ".join([*other(30), *edited]).upper() + ".", " ".join(other(300)),
             None, ""]
    items = spark.createDataFrame([(7, " ".join(item)), (7, " ".join(item)), (8, None), (9, "two words")], "item_id long, text string")
    got = {r.doc_id: r.leaks for r in leaks.find_leaks(documents(spark, texts), items).collect()}
    assert [(x.item_id, x.score) for x in got[0]] == [(7, 1.0)]
    assert [x.item_id for x in got[1]] == [7] and 0.6 < got[1][0].score < 1
    assert not got[2] and not got[3] and not got[4]
    assert all(not r.leaks for r in leaks.find_leaks(documents(spark, texts), items.limit(0)).collect())


@pytest.mark.parametrize("every, score", [(5, 57 / 80), (4, 51 / 80)])
def test_leaks_with_most_seeds_broken(spark, every, score):
    item = [f"w{i}" for i in range(40)]
    copy = ["changed" if i % every == every - 1 else w for i, w in enumerate(item)]
    texts = [" ".join(["before", *copy, "after"]), "w0 w1 w2 and nothing else of it"]
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    got = {r.doc_id: r.leaks for r in leaks.find_leaks(documents(spark, texts), items).collect()}
    assert [(x.item_id, x.score) for x in got[0]] == [(7, score)] and not got[1]


def test_alignment_scores():
    row = lambda *x: np.array([x], np.uint64)
    assert leaks.align(row(9, 1, 2, 3, 4), row(1, 2, 3, 4)).tolist() == [8]
    assert leaks.align(row(1, 2, 9, 3, 4), row(1, 2, 3, 4)).tolist() == [7]  # one word more
    assert leaks.align(row(1, 9, 3, 4), row(1, 2, 3, 4)).tolist() == [5]  # one word changed


def test_toxicity_on_held_out_texts(spark):
    # Made-up texts: harsh ones hold a made-up insult.
    draw, texts, toxic = random.Random(5), [], []
    for i in range(400):
        words = [f"w{draw.randint(0, 300)}" for _ in range(draw.randint(5, 80))]
        toxic.append(int(i % 4 == 0))
        if toxic[-1]:
            for _ in range(draw.randint(1, 4)):
                words.insert(draw.randrange(len(words)), draw.choice(["Blarghead", "snurkling", "snurkly"]))
        texts.append(" ".join(words))
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([*((i, t) for i, t in enumerate(toxic) if i < 200), (None, 1), (5, None)], "doc_id long, toxic int")
    grader = toxicity.fit_grader(docs, labels)
    assert (np.diff(grader.thresholds) >= 0).all()
    got = {r.doc_id: r for r in toxicity.grade_texts(docs, grader).collect()}
    right = sum(got[i].toxic == bool(toxic[i]) for i in range(200, 400))
    assert right >= 195 and not got[400].toxic and not got[401].toxic
    assert all(0 <= r.severity <= 2 for r in got.values())
    assert not any(r.toxic for r in toxicity.grade_texts(docs, toxicity.fit_grader(docs, labels.limit(0))).collect())


ODD = ["  a   b\n\n c ", "", "x<|endoftext|>y  <|endoftext|>  z", "\t\ta", "It's  'LL\x1c\x85 é　 ½² \U0001F600 '' a\n \n b   ", None,
       " ", "a՘b 1234 don't!!  \r\n x", "<|ENDOFTEXT|> ΣΑΣ É é.", "word, " * 500]


def test_bpe_round_trip_equals_the_library(spark):
    path, docs = model("byte_bpe_50k.json"), documents(spark, ODD)
    own = load_tokenizer(path)
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, path, lexicon_words=5), path).collect()}
    assert got == {r.doc_id: r for r in bpe.encode(docs, path, lexicon_words=5, decoded_col="decoded").collect()}
    for i, text in enumerate(ODD):
        ids = own.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == struct.pack(f"<{len(ids)}I", *ids) and got[i].n_tokens == len(ids)
        assert got[i].decoded == own.decode(ids, skip_special_tokens=False) == (text or "")


def test_only_tasks_load_the_tokenizer_to_encode(spark, monkeypatch):
    def load(path):
        assert TaskContext.get() is not None
        return load_tokenizer(path)

    monkeypatch.setattr(bpe, "load_tokenizer", load)
    got = bpe.encode(documents(spark, ["two words", None]), model("byte_bpe_50k.json")).collect()
    assert {r.doc_id: r.n_tokens > 0 for r in got} == {0: True, 1: False}


def test_lexicon_finds_its_words_only(tmp_path):
    words = {b"walking": [1], b"talking": [2, 3], b"talk": [4], b"king": [5, 6, 7]}
    compile_lexicon(words, str(tmp_path / "words"))
    found = Lexicon(str(tmp_path / "words")).find([*words, b"walk", b"", b"talkings"])
    assert found == [*(struct.pack(f"<{len(x)}I", *x) for x in words.values()), None, None, None]
    compile_lexicon({}, str(tmp_path / "none"))
    assert Lexicon(str(tmp_path / "none")).find([b"a"]) == [None]


def test_token_files_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(tokenfiles, "SEGMENT_BYTES", 2000)
    monkeypatch.setattr(tokenfiles, "BLOCK_IDS", 500)
    path, own = model("word_bpe_49k.json"), load_tokenizer(model("word_bpe_49k.json"))
    tokenfiles.write_ids(documents(spark, ODD), path, f"{scratch}/ids", end_id=1)
    got, start = {r.doc_id: r for r in tokenfiles.read_ids(spark, f"{scratch}/ids").collect()}, 0
    for i, text in enumerate(ODD):
        ids = [*own.encode(text or "", add_special_tokens=False).ids, 1]
        assert (got[i].start, got[i].n_tokens) == (start, len(ids))
        assert zlib.crc32(got[i].ids) == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)


def test_columns_of_odd_texts_encode_like_the_library():
    path, draw = model("word_bpe_49k.json"), random.Random(7)
    parts = [*"aabez.,ÉéßÿÿÀ×÷ \n\t'!1ñœİ\xa0\u0301", "<|endoftext|>", "the ", "ment", "é. ", "…", "x" * 40]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 30))) for _ in range(4000)] + [None, "", "a" * 3_000_000]
    got = [x.tolist() for x in tokenfiles._encoder(path)(pa.array(texts))]
    assert got == [x.ids for x in load_tokenizer(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_words_with_equal_hashes_stay_apart():
    (_, found), = words.slices(pa.array(["a bb a cc bb", "a dd"]))
    first, place = words.distinct(found._replace(hashes=np.zeros(7, np.uint64)))
    names = [bytes(found.data[a:b]) for a, b in zip(found.begin[first], found.stop[first])]
    assert [names[i] for i in place] == b"a bb a cc bb a dd".split()


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "GROUP_ROWS", 16)
    draw = np.random.default_rng(6)
    rows = [(i, draw.normal(0, 1, 20).round(1).tolist()) for i in range(60)] + [(60 + i, [0.5] * 20) for i in range(4)]
    odd = [(100, None), (101, [float("nan")] * 20), (102, [None] * 20), (103, [1.0, 2.0]), (None, [0.1] * 20)]
    table = spark.createDataFrame([*rows, *rows[:30], *odd], "vec_id long, embedding array<double>")  # repeated rows count once
    got = sorted(map(tuple, nearest.nearest_vectors(table, F.col("vec_id") % 10 == 0, k=3).collect()))
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows}
    wanted = [(q, rank + 1, i, int(whole[q] @ whole[i])) for q in range(0, 70, 10) if q in whole for rank, i in
              enumerate(sorted((i for i in whole if i != q), key=lambda i: (-(whole[q] @ whole[i]), i))[:3])]
    assert got == wanted


def test_only_maximal_conversations_are_rendered(spark):
    # Made-up chat turns.
    rows = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello <|im_end|>"), (3, 0, "user", "hi"),
            (3, 1, "assistant", "hello <|im_end|>"), (4, 0, "assistant", "hi"), (5, 0, None, None), (5, 0, None, None),
            (None, 0, "user", "lost"), (7, 0, "user", "let y = x <| f"), (6, 0, "user", "hello <|im_end|>"), (6, 1, "assistant", "hi")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chats.maximal_conversations(table).collect()}
    assert {i: (r.n_turns, r.copies) for i, r in got.items()} == {2: (2, 2), 4: (1, 1), 5: (1, 1), 6: (2, 1), 7: (1, 1)}
    assert got[7].rendered == "<|im_start|>user\nlet y = x <| f<|im_end|>\n"
    assert got[2].rendered == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello < |im_end|><|im_end|>\n"


def test_lstm_gradients():
    labeller, draw = lstm.Labeller(5), np.random.default_rng(7)
    x, mask = lstm.padded([draw.normal(size=(n, 5)) for n in (4, 2)])
    labels = np.where(mask, draw.random(mask.shape) > 0.5, 0)

    def loss():
        score = labeller.scores(x, mask)
        return -np.where(mask, labels * np.log(score) + (1 - labels) * np.log(1 - score), 0).sum() / mask.sum()

    for name, gradient in labeller._gradients(x, mask, labels).items():
        weights, before = labeller.weights[name], loss()
        step = draw.normal(size=weights.shape) * 1e-5
        labeller.weights[name] = weights + step
        assert abs(loss() - before - (gradient * step).sum()) < 1e-8
        labeller.weights[name] = weights


def test_formulas_stay_in_their_sentence():
    page = ("<p>So <math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup></mrow>"
            "<annotation encoding='application/x-tex'>E=mc^2</annotation></semantics></math> holds.</p><p>Next.</p>")
    assert [b.text for b in blocks.read_blocks(page)] == ["So E=mc2 holds.", "Next."]


def test_names_that_contradict_each_other_give_no_label():
    label = pagetext.known_label
    assert label(("div", "content", "p")) == 1 and label(("article", "div", "share")) == 0 and label(("nav", "li")) == 0
    assert label(("div", "sidebar", "article", "p")) is None and label(("div", "p")) is None
    assert pagetext._ends(list(range(9)), 4) == [0, 1, 7, 8] and pagetext._ends([1, 2], 4) == [1, 2]


def test_main_text_of_other_layouts(spark):
    # Made-up pages: the sample says article and nav, the page to read has other names.
    shell = ("<html><head><title>x</title></head><body><nav><a href=/>Home</a></nav><article><h1>Title {0}</h1><p>First part of story"
             " {0} is here.</p><p>And the second one.</p></article><footer>Imprint {0}</footer></body></html>")
    pages = spark.createDataFrame([(i, shell.format(i)) for i in range(60)], "page_id long, html string")
    other = ("<body><div class=menu>Home</div><div class='post'><h1>A &amp; B</h1><p>Some   <b>text</b><br>goes on.</p></div>"
             "<script>var p='<p>';</script><div id=comments><p>Nice post</p></div>")
    labeller = pagetext.fit_labeller(pages)
    table = spark.createDataFrame([(1, other, "old"), (2, None, None), (3, "", None), (4, shell.format(4), None)],
                                  "page_id long, html string, text string")
    got = {r.page_id: r.text for r in pagetext.main_text(table, labeller).collect()}
    assert got == {1: "A & B\n\nSome text goes on.", 2: "", 3: "",
                   4: "Title 4\n\nFirst part of story 4 is here.\n\nAnd the second one."}


@pytest.mark.parametrize("values", [np.linspace(1, 40, 40), np.repeat([5, 5 + 1e-9, 5 + 3e-8, 1], 10),
                                    np.repeat([3.0, 0.0], 20), np.geomspace(1e-9, 1, 40), np.zeros(40)])
def test_eigenvectors_of_close_and_equal_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(40, 40)))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigen.eigenvectors(matrix)
    exact = vectors.astype(np.longdouble)
    assert np.allclose(found, np.sort(values)[::-1], rtol=0, atol=1e-13 * max(1, values.max()))
    assert np.abs(matrix @ exact - exact * found).max() <= 1e-14 * max(1, values.max())
    assert np.abs(exact.T @ exact - np.eye(40)).max() < 3e-15


def test_whitening_of_odd_vectors(spark):
    draw = np.random.default_rng(2)
    good = np.round(draw.normal(size=(60, 5)) @ draw.normal(size=(5, 5)) * 50).astype(int) + 10**9
    good[:, 4] = 7  # a dimension that doesn't vary
    rows = [(i, [float(x) for x in v], None) for i, v in enumerate([*good, good[0]])]
    rows += [(90, None, None), (91, [1.0, None, 0.0, 0.0, 0.0], None), (92, [float("nan")] * 5, None), (93, [], None),
             (94, [1.0, 2.0], None), (95, [float("-inf")] * 5, None), (None, [float(x) for x in good[1]], None)]
    table = spark.createDataFrame(rows, "id long, v array<double>, whitened string")
    for kind in ("double", "long"):
        usable = whitening.usable_vectors(table, "v").withColumn("v", F.col("v").cast(f"array<{kind}>"))
        fitted = whitening.fit_whitening(usable, "v")
        got = whitening.whiten(usable, fitted, "v").toPandas()
        assert sorted(got.id.fillna(-1)) == [-1, *range(61)] and fitted.moments.count == 62
        parts = np.array(got.whitened.tolist())
        assert parts.shape == (62, 4)
        assert np.abs(parts.T @ parts / 62 - np.eye(4)).max() < 1e-10 and np.abs(parts.mean(axis=0)).max() < 1e-10
        centred = np.array(got.v.tolist(), float) - np.mean(got.v.tolist(), axis=0)
        values = np.linalg.eigvalsh(centred.T @ centred / 62)[::-1]
        assert np.allclose(fitted.explained, values[:4] / values.sum(), rtol=1e-9)
    assert whitening.fit_whitening(table.limit(0), "v") is None
    assert whitening.usable_vectors(table.limit(0), "v").count() == 0


def brute_collocations(rows, least, top):
    counts, result = defaultdict(lambda: defaultdict(int)), set()
    for text, lang in rows:
        own = counts["und" if lang is None else lang]
        for piece in re.split("[.,;:!?\n-\r]", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")):
            words = re.findall("[^ \t]+", piece)
            own[()] += len(words)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    own[tuple(words[i : i + n])] += 1
    for lang, own in counts.items():
        likely, ranked = {p: a for p, a in own.items() if len(p) > 1 and a >= least}, []
        for p, a in likely.items():
            score, _, left, right = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            inside = [b for q, b in likely.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= 80 * a for b in inside):
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            result.add((lang, rank, phrase.decode(), -a, left, right, own[()], -score))
    return result


@pytest.mark.parametrize("small", [False, True])
def test_collocations_equal_brute_force(spark, monkeypatch, small):
    if small:  # many merging tasks, hot words and a filter that rules out little
        monkeypatch.setattr(phrases, "TASK_KEYS", 40)
        monkeypatch.setattr(phrases, "FILTER_BITS", 1 << 15)
    draw, rows = random.Random(5), []
    stock = ["New York", "a", "the", "of the", "The  quick\tbrown fox", "Élan vital.", "in spite of", "x,", "é;", "b\n", "c\r\n", "l m"]
    for _ in range(150):
        text = " ".join(draw.choice(stock[: draw.choice([4, 12])]) for _ in range(draw.randint(0, 60)))
        rows.append((text, draw.choice(["en", "en", "fr", None, "und", ""]), 1))
    rows += [(None, "en", 1), ("", "xx", 1), (" ,\n", None, 1), rows[0], ("go on " * 5000, "de", 1), ("w" * 3_000_000 + " end", "de", 1)]
    docs = spark.createDataFrame(rows, "text string, lang string, phrase long").repartition(5)
    for top in (5, 1000):
        got = phrases.collocations(phrases.phrase_counts(docs, least=6), top)
        assert {tuple(r) for r in got.collect()} == brute_collocations([r[:2] for r in rows], 6, top)
    assert phrases.collocations(phrases.phrase_counts(docs.limit(0))).count() == 0


def test_phrase_trie_bursts_and_spills(monkeypatch):
    monkeypatch.setattr(phrasetrie, "BURST_KEYS", 50)
    monkeypatch.setattr(phrasetrie, "MOST_KEYS", 900)
    draw, trie, runs, counts = np.random.default_rng(4), phrasetrie.PhraseTrie(), [], Counter()
    for i in range(30):
        keys = draw.integers(0, 2**64, 200, dtype=np.uint64) if i % 2 else draw.integers(0, 300, 200).astype(np.uint64)
        counts.update(keys.tolist())
        runs += trie.add(keys)
    spilled = len(runs)
    runs += trie.rest()
    assert spilled and all((np.diff(keys) > 0).all() for keys, _ in runs if len(keys) > 1)
    assert dict(zip(*(x.tolist() for x in phrasetrie.merge(runs)))) == counts and not list(trie.rest())


@pytest.mark.parametrize("count, top", [(0, 5), (1, 1), (1, 10**9), (5, 6), (900, 3000), (900, 10**12)])
def test_rising_integers_are_found(count, top):
    draw = np.random.default_rng(6)
    values = np.unique(draw.integers(0, top, count))
    asked = np.concatenate([values, values + 1, draw.integers(0, 2 * top, 500)])
    place = {v: i for i, v in enumerate(values.tolist())}
    assert eliasfano.RisingIntegers(values).find(asked).tolist() == [place.get(v, -1) for v in asked.tolist()]


def test_text_scores_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "GROUP_BYTES", 3000)
    monkeypatch.setattr(ngrams, "TASK_KEYS", 100)
    draw = random.Random(8)
    texts = [" ".join(draw.choice("The of and cat dog Élan x".split() + [f"w{draw.randint(0, 99)}"]) for _ in range(draw.randint(0, 60)))
             for _ in range(150)]
    texts += [None, "", " \n", texts[0], "go\ton " * 4000, "once"]
    rows = [(i if i != 7 else None, t, None if i == 9 else i % 3 > 0, 1.5) for i, t in enumerate(texts)]
    tokens = [[*re.findall("[^ \t-\r]+", (t or "").replace("T", "t")), "</s>"] for t in texts]
    counts = Counter(tuple(x[i : i + n]) for x, r in zip(tokens, rows) if r[2] for n in (1, 2, 3) for i in range(len(x) - n + 1))
    total = sum(c for g, c in counts.items() if len(g) == 1)
    types = sum(len(g) == 1 for g in counts)

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 1) / (total + types + 1)
        weight = (30.0, 3.0)[len(gram) - 2]
        return (counts[gram] + weight * chance(gram[1:])) / (counts[gram[:-1]] + weight)

    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, score double")
    scored, corpus = ngrams.score_texts(docs, F.col("learn"), prior=(30.0, 3.0))
    assert corpus == (total, types)
    got = {r.doc_id: r for r in scored.collect()}
    assert len(got) == len(rows)
    for x, (i, _, learn, _) in zip(tokens, rows):
        r, n = got[i], len(x)
        assert (r.train, r.n_tokens, r.n_known) == (bool(learn), n, sum(counts[w,] > 0 for w in x))
        assert r.base_score == pytest.approx(sum(np.log10(chance((w,))) for w in x), rel=1e-12)
        assert r.score == pytest.approx(sum(np.log10(chance(tuple(x[max(0, k - 2) : k + 1]))) for k in range(n)), abs=n / 4000 + 1e-9)
    nothing, corpus = ngrams.score_texts(docs.limit(0), F.col("learn"))
    assert nothing.count() == 0 and corpus == (0, 0)
    alone, corpus = ngrams.score_texts(docs, F.lit(False))
    assert corpus == (0, 0) and {r.score for r in alone.collect()} == {0.0}


@pytest.mark.parametrize("html, texts", [
    ("<title>Tab</title><h1>Headline</h1><p>One", ["Headline", "One"]),  # neither </head> nor <body>
    ("<head><meta charset=utf-8><noscript><p>no</noscript><article>One", ["One"]),
    ("<body><button>Menu<p>One</p><p>Two", ["One", "Two"]), ("<svg><path><p>One</p>", ["One"]),
    ("<button><div>Menu</div></button><p>One", ["One"]), ("<div><noscript>no</div><p>One", ["One"])])
def test_texts_survive_missing_tags(html, texts):
    assert [b.text for b in blocks.read_blocks(html)] == texts


def test_names_beside_an_article_say_nothing_about_it():
    page = """<header>Site</header><div class="content has-sidebar"><p>One</p></div>
        <article><header><h1>Headline</h1></header><p>Two</p></article>"""
    assert [(b.text, pagetext.known_label(b.path)) for b in blocks.read_blocks(page)] == [("Site", 0), ("One", 1), ("Headline", 1), ("Two", 1)]


def test_nested_elements_share_their_names():
    deep = blocks.read_blocks("<div class='a b'>x" * 5000)
    assert len(deep) == 5000 and len({id(b.path) for b in deep}) == 1
