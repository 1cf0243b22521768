import random

from tabpredict.llm.mixing import alternating_weights, mixed_documents, mixing_plan

SCHEMA = "doc_id long, source string, text string, size string"


def made_up_rows(n=3000):
    """Invented documents: one source holds a third, one is tiny, one is NULL; some texts are empty."""
    draw = random.Random(2)
    rows = []
    for i in range(n):
        source = "a" if i % 3 == 0 else draw.choice(["b", "c", "d", None] + ["tiny"] * (i < 40))
        rows.append((i, source, draw.choice([None, "", "word " * draw.randrange(1, 60)]), "x"))
    return rows + [rows[5], rows[5]]


def targets(sizes):
    """Share by weight; what exceeds twice a source's size is shared among the others again."""
    names = sorted(s for s in sizes if s is not None) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, open_, result = 1.5 * sum(sizes.values()), set(sizes), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > 2 * sizes[s]]
        if not full:
            return result | {s: unit * weight[s] for s in open_}
        for s in full:
            result[s] = 2 * sizes[s]
            left -= result[s]
            open_.remove(s)
    return result


def test_targets_are_met_and_reruns_agree(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = mixing_plan(docs, alternating_weights(docs), shards=8).collect()
    assert len(plan) == len(rows)
    sizes, taken = {}, {}
    for r in plan:
        sizes[r.row.source] = sizes.get(r.row.source, 0) + r["size"]
        taken[r.row.source] = taken.get(r.row.source, 0) + r.taken
        assert r.taken <= 2 * r["size"] and all(0 <= s < 8 for s in r.shards)
    expected = targets(sizes)
    for r in plan:
        assert r.source_size == sizes[r.row.source] and abs(r.target - expected[r.row.source]) < 1e-6
    assert all(abs(taken[s] - expected[s]) <= 60 for s in sizes)
    again = mixing_plan(docs.repartition(5), alternating_weights(docs), shards=8).collect()
    assert sorted((r.row.doc_id, r.taken, r.shards) for r in again) == sorted((r.row.doc_id, r.taken, r.shards) for r in plan)


def test_the_mix_holds_each_document_as_often_as_planned(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    weights = alternating_weights(docs)
    mixed = mixed_documents(docs, weights, shards=8)
    assert mixed.columns == docs.columns
    planned = sorted(r.row.doc_id for r in mixing_plan(docs, weights, shards=8).collect() for _ in r.shards)
    assert sorted(r.doc_id for r in mixed.collect()) == planned


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mixing_plan(docs, alternating_weights(docs)).count() == 0
