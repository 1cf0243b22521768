"""Operators on texts against plain Python; all texts, pages and labels are made up."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabpredict.llm.boilerplate import remove_boilerplate
from tabpredict.llm.decontamination import find_passages, remove_passages
from tabpredict.llm.neighbours import nearest
from tabpredict.llm.packing import best_fit_decreasing, packed_tokens
from tabpredict.llm.quality import fit_quality, held_out, quality_scores
from tabpredict.llm.toxicity import toxicity_scores
from tabpredict.llm.web_archive import read_archives, write_archives
from tabpredict.session import scratch_path


def words(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))


def test_benchmark_passages_equal_plain_search(spark):
    draw = random.Random(1)
    vocabulary = ["the", "Of", "é", "x1", "y", "long", "Zebra"]
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.choice([1, 4, 10, 13, 25])))) for i in range(12)]
    items += [(90, None), (91, "..."), (3, items[3][1]), (None, "no item number")]
    rows = []
    for i in range(300):
        parts = [" ".join(draw.choices(vocabulary + ["other"], k=draw.randrange(20)))]
        parts += [draw.choice(items)[1] or "", draw.choice(["; ", " "])] * draw.randrange(3)
        rows.append((i, "-".join(parts), "x"))
    rows += [(400, None, "x"), (401, "", "x"), (401, "", "x"), (402, "the of " * 20000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hits string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        own = words(text)
        for k in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[k: k + 10]), set()).add(item)
    found = sorted((r.row.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in find_passages(docs, benchmark).collect())
    expected = []
    for i, text, _ in rows:
        own, hit, names = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if tuple(own[k: k + size]) in windows:
                    hit.update(range(k, k + size))
                    names |= windows[tuple(own[k: k + size])]
        expected.append((i, len(own), len(hit), tuple(sorted(str(n) for n in names if n is not None))))
    assert found == sorted(expected)
    cut = remove_passages(docs, benchmark)
    assert cut.dtypes == docs.dtypes
    rest = {r.row.doc_id: r.n_words - r.n_hit for r in find_passages(docs, benchmark).collect()}
    assert all(len(words(r.text)) == rest[r.doc_id] for r in cut.collect())


def test_lines_on_many_sites_are_removed(spark):
    rows = [(i, f"s{i % 12}", f"own {i}\n  shared by all \n\nshared by {i % 12 // 2}", "x") for i in range(60)]
    rows += [(i, "s0", "repeated on one site\nx", "x") for i in range(60, 90)] + [(99, None, None, "x"), (98, None, "shared by all", "x")]
    found = remove_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string, n_removed string"))
    for r in found.collect():
        text = r.row.text
        gone = [x for x in (text or "").split("\n") if x.strip() == "shared by all"]
        assert r.n_removed == len(gone)
        assert r.text == (None if text is None else "\n".join(x for x in text.split("\n") if x.strip() != "shared by all"))


def test_long_lines_of_different_documents_are_removed(spark):
    def line(name, n=60):
        return " ".join(f"{name}{k}" for k in range(n))

    rows = [(i, f"s{i % 2}", f"{line(f'own{i}x')}\n {line('shared')}\n{line('short', 49)}") for i in range(4)]
    rows += [(i, "s0", f"{line(f'own{i}x')}\n{line('one site')}") for i in range(4, 8)]
    rows += [(i, f"s{i}", f"{line('copy')}\n{line('copied', 300)}\nread {i} times") for i in range(8, 12)]
    found = remove_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert len(found) == len(rows)
    for r in found:
        kept = [x for x in r.row.text.split("\n") if x.strip() != line("shared")]
        assert (r.text, r.n_removed) == ("\n".join(kept), int(r.row.doc_id < 4))


def test_archives_round_trip(spark):
    long = "<p>ä " * 400
    rows = [(i, f"http://a.example/{i} b", f"<p>page {i}</p>" * draw, "x") for i, draw in enumerate([1, 5, 200, 300] * 20)]
    rows += [(200, None, long, "x"), (201, "u", long, "x"), (205, "u", long, "x"), (206, "u", None, "x"), (207, "u", "", "x"),
             (None, "u", long, "x"), (208, "u", "short", "x"), (209, "u", "short", "x"), (210, "u", "big " * 500000, "x")]
    path = scratch_path(spark, "test-archives")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, payload string"), path)
    found = {r.page_id: r for r in read_archives(spark, path).collect()}
    assert len(found) == len(rows)
    for page, _, html, _ in rows:
        payload, r = (html or "").encode(), found[page]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = html == long and page != 205
        assert (r.record_type, r.refers_to) == (("revisit", 205) if revisit else ("response", None))
        assert r.payload is None if revisit else bytes(r.payload) == payload


def test_packed_rows_decode_to_the_texts(spark):
    import tiktoken

    from tabpredict.llm import packing

    rows = [(i, ("Grüße %d\n" % i) * (i % 40), "x") for i in range(200)] + [(500, None, "x"), (501, "long text " * 9000, "x"), (7, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, input_ids string")
    pieces = []
    for r in packed_tokens(docs, capacity=256).collect():
        ids, position = np.frombuffer(r.input_ids, np.uint16), np.frombuffer(r.position_ids, np.uint16)
        assert len(ids) == len(position) == 256 and r.cu_seqlens[-1] == r.n_tokens <= 256
        for doc, offset, a, b in zip(r.doc_ids, r.doc_offsets, r.cu_seqlens, r.cu_seqlens[1:]):
            assert position[a:b].tolist() == list(range(b - a))
            pieces.append((doc, offset, ids[a:b].tolist()))
    import os

    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE), "rb") as file:
        encoding = packing._encoding(file.read())
    assert isinstance(encoding, tiktoken.Encoding)
    tokens = {}
    for doc, offset, ids in sorted(p for p in pieces if p[0] != 7):
        assert offset == len(tokens.setdefault(doc, []))
        tokens[doc] += ids
    for doc, text, _ in rows:
        if doc != 7:
            assert tokens[doc][-1] == encoding.n_vocab and encoding.decode(tokens[doc][:-1]) == (text or "")
    assert sum(p[0] == 7 and p[2][-1] == encoding.n_vocab for p in pieces) == 2


def test_packing_takes_the_tightest_row():
    draw = np.random.default_rng(4)
    lengths = draw.integers(1, 101, 500)
    free, expected = [], []
    for piece in np.argsort(-lengths, kind="stable"):
        fitting = [s for s in free if s >= lengths[piece]]
        if fitting:
            free.remove(min(fitting))
        free.append((min(fitting) if fitting else 100) - lengths[piece])
    found = best_fit_decreasing(lengths, 100)
    assert sorted(p for row in found for p in row) == list(range(500))
    assert sorted(100 - lengths[row].sum() for row in found) == sorted(free)


def test_neighbours_of_few_vectors_are_exact(spark):
    draw = np.random.default_rng(0)
    vectors = [draw.normal(size=8).tolist() for _ in range(300)]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(1000 + i, vectors[0]) for i in range(200)]
    rows += [(2000, None), (2001, [0.0] * 8), (2002, [None] + [1.0] * 7), (2003, [float("nan")] * 8), (2004, [1.0]), (3, vectors[3])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r["rank"], r.score))
    sound = {i: np.array(v) for i, v in rows if v and len(v) == 8 and None not in v and np.isfinite(v).all() and any(v)}
    assert set(found) == {i for i in sound if i % 50 == 0}
    for query, near in found.items():
        cosine = {i: round(float(v @ sound[query] / np.sqrt((v @ v) * (sound[query] @ sound[query]))), 12) for i, v in sound.items() if i != query}
        best = sorted(cosine, key=lambda i: (-cosine[i], i))[:5]
        assert [(i, k) for i, k, _ in near] == list(zip(best, range(1, 6)))
        assert np.allclose([s for *_, s in near], [cosine[i] for i in best], atol=1e-12)


@pytest.mark.parametrize("labelled", [True, False])
def test_classifiers_on_held_out_rows(spark, labelled):
    draw = random.Random(8)
    vocabulary = ["".join(draw.choices("abcdefghijkl", k=6)) for _ in range(800)]
    rows, labels = [], []
    for i in range(1200):
        text = draw.choices(vocabulary, k=draw.randrange(5, 120))
        bad, toxic = i % 4 == 0, i % 5 < 2
        if toxic:
            text.insert(draw.randrange(len(text)), draw.choice(["vile", "nasty", "awful"]))
        rows.append((i, " ".join(w + "!!$" * bad for w in text), "x"))
        labels.append((i, int(not bad), int(toxic)))
    docs = spark.createDataFrame(rows + [(5000, None, "x"), (5001, "", "x"), (None, "word", "x")], "doc_id long, text string, score string")
    table = spark.createDataFrame(labels if labelled else [], "doc_id long, quality int, toxic int")
    quality = quality_scores(docs, fit_quality(docs, table)).select("row.doc_id", "score", held_out(F.col("row.doc_id")).alias("held_out"))
    toxicity = toxicity_scores(docs, table).select("row.doc_id", "score", held_out(F.col("row.doc_id")).alias("held_out"))
    for scored, column in ((quality, 1), (toxicity, 2)):
        scored = scored.collect()
        assert len(scored) == 1203 and all(0 <= r.score <= 1 for r in scored)
        if labelled:
            right = [(r.score >= 0.5) == labels[r.doc_id][column] for r in scored if r.held_out and r.doc_id < 1200]
            assert sum(right) > 0.95 * len(right)


@pytest.mark.parametrize("operator", ["passages", "lines", "tokens", "neighbours", "quality", "toxicity"])
def test_empty_tables(spark, operator):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = {"passages": lambda: find_passages(docs, docs, item_col="doc_id"), "lines": lambda: remove_boilerplate(docs),
             "tokens": lambda: packed_tokens(docs), "quality": lambda: quality_scores(docs, fit_quality(docs, labels)),
             "neighbours": lambda: nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0),
             "toxicity": lambda: toxicity_scores(docs, labels)}[operator]()
    assert found.count() == 0
