import random
import re

import pytest

from tabpredict.llm import near_duplicates as near_duplicates_module
from tabpredict.llm.components import components
from tabpredict.llm.near_duplicates import drop_near_duplicates, linked_rows, near_duplicate_groups, near_duplicates
from tabpredict.llm.words import NON_BLANK, find_words, shingles

SCHEMA = "doc_id long, text string, component string"


def shingle_set(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, percent):
    """Smallest id reachable over links of ``percent`` similarity, by comparing all pairs."""
    sets = [shingle_set(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j, two in enumerate(sets[:i]):
            if one and 100 * len(one & two) >= percent * len(one | two) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {}
    for g, r in zip(group, rows):
        if r[0] is not None:
            ids[g] = min(ids.get(g, r[0]), r[0])
    return [ids.get(g, r[0]) for g, r in zip(group, rows)]


def made_up_rows():
    """Invented texts: chains of edits around a few bases, short and blank texts, repeats."""
    draw = random.Random(5)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)]
    rows = []
    for _ in range(6):
        base = draw.choices(vocabulary, k=draw.choice([60, 150, 400]))
        for _ in range(25):
            own = list(base)
            for _ in range(draw.choice([0, 1, 1, 2, 3, 5])):
                own[draw.randrange(len(own))] = draw.choice(vocabulary)
            base = own if draw.random() < 0.3 else base
            rows.append(" ".join(own))
    rows += [None, "", " \t\n", "one two", "One  TWO\n", "one two three", "a b c d e", "a b c d e f", "long " * 30000]
    draw.shuffle(rows)
    return [(3 * i + 1, text, "x") for i, text in enumerate(rows)] + [(2, "one two", "x"), (2, "one two", "x"), (None, "one two", "x")]


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_equal_comparison_of_all_pairs(spark, percent):
    rows = made_up_rows()
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), percent=percent).collect()
    expected = sorted((str(r[0]), len(shingle_set(r[1])), str(c), r[0] == c) for r, c in zip(rows, brute_force(rows, percent)))
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id), r.kept) for r in found) == expected


def test_one_row_of_each_group_stays_with_its_columns(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    ids = [r.doc_id for r in left.collect()]
    assert sorted(ids) == sorted({c for r, c in zip(rows, brute_force(rows, 80)) if r[0] == c})


def test_copies_between_80_and_85_percent_are_dropped(spark, tmp_path):
    base = [f"w{i}" for i in range(104)]
    edited = [*base[:50], "other", *base[51:80], "other", *base[81:]]
    rows = [(1, " ".join(base), "x"), (2, " ".join(edited), "x")]
    one, two = (shingle_set(r[1]) for r in rows)
    assert 0.8 < len(one & two) / len(one | two) < 0.85
    docs = spark.createDataFrame(rows, SCHEMA)
    assert [r.doc_id for r in drop_near_duplicates(docs).collect()] == [1]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert all(r.kept for r in near_duplicate_groups(spark, str(tmp_path)).collect())


@pytest.mark.parametrize("ids", [(None, None, None), (4, 4, 9), (None, 4, 4)])
def test_one_text_stays_where_ids_are_missing_or_shared(spark, ids):
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*base, f"end{k}"]), "x") for k, i in enumerate(ids)]
    left = drop_near_duplicates(spark.createDataFrame(rows + rows, SCHEMA)).collect()
    assert [r.doc_id for r in left] == [min((i for i in ids if i is not None), default=None)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_blocks_link_what_sets_link():
    texts = [r[1] for r in made_up_rows() if shingle_set(r[1])][:80]
    import pyarrow as pa

    hashes, start = shingles(find_words(pa.array(texts), NON_BLANK), 5)
    import numpy as np

    label = linked_rows([np.unique(hashes[a:b]) for a, b in zip(start, start[1:])], 85)
    expected = brute_force([(i, t) for i, t in enumerate(texts)], 85)
    assert label.tolist() == expected


@pytest.mark.parametrize("text", ["", None, "ein  Wort", "Ünï cöde x\x0bY"])
def test_words_match_the_pattern(text):
    import pyarrow as pa

    found = find_words(pa.array(["x y", text, "z"]), NON_BLANK)
    own = [found.data[a:b].tobytes() for a, b in zip(found.start, found.end)][found.row_start[1]: found.row_start[2]]
    assert own == re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


def test_links_grow_no_faster_than_the_texts_of_one_group(spark, monkeypatch):
    rng = random.Random(9)
    words = [f"w{rng.randrange(9999)}" for _ in range(400)]

    def near_copy():
        copy = list(words)
        for _ in range(3):
            copy[rng.randrange(400)] = f"x{rng.randrange(99999)}"
        return " ".join(copy)

    texts = [near_copy() for _ in range(2000)]
    seen = []

    def counted(links):
        seen.append(links.count())
        return components(links)

    monkeypatch.setattr(near_duplicates_module, "components", counted)
    totals = []
    for many in (1000, 2000):
        seen.clear()
        docs = spark.createDataFrame(list(enumerate(texts[:many])), "doc_id long, text string")
        assert near_duplicates(docs).where("kept").count() == 1
        totals.append(sum(seen))
    assert totals[1] <= 2.3 * totals[0]


def test_columns_named_like_inner_ones_stay(spark):
    rows = [(1, "a b c d e f g", 5, 6, 7, 8), (1, "a b c d e f g", 5, 6, 7, 8), (2, "a b c d e f g", 5, 6, 7, 8), (3, None, 5, 6, 7, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key int, _id int, _rows int, row int")
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(left.collect()) == [rows[0], rows[3]]
