"""Languages made up for the test: each has its own syllables, and two of each family share most of them."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabpredict.llm.language import families, fit_contest, fit_machine, identify_languages, learn_languages
from tabpredict.llm.quality import held_out

SHARED = {"north": "berg sten vik holm ska tun".split(), "south": "ola mira casa lento ura viso".split()}
OWN = {"n1": ("north", "och".split() + ["jag", "det"]), "n2": ("north", ["und", "ich", "das"]),
       "s1": ("south", ["que", "los", "muy"]), "s2": ("south", ["che", "gli", "più"]), "x": ("south", ["жук", "дом", "лес"])}


def made_up_text(rng, language, words):
    family, own = OWN[language]
    return " ".join(rng.choice(own) if rng.random() < 0.4 else rng.choice(SHARED[family]) + rng.choice(SHARED[family])
                    for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    rows = [(i, made_up_text(rng, language, rng.randint(5, 60)), language) for i, language in enumerate(sorted(OWN) * 80)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("own column"))


def test_unseen_texts_are_recognised(docs):
    model = learn_languages(docs)
    assert {frozenset(c.names) for c in model.within} >= {frozenset({"n1", "n2"})}
    found = identify_languages(docs, model).where(held_out(F.col("row.doc_id")))
    right = found.select(F.avg((F.col("lang_pred") == F.col("row.lang")).cast("int")), F.min("score"), F.max("score")).first()
    assert right[0] >= 0.97 and 0.5 <= right[1] <= right[2] <= 1


def test_held_out_labels_are_never_read(docs):
    swapped = docs.withColumn("lang", F.when(held_out(F.col("doc_id")), "wrong").otherwise(F.col("lang")))
    scores = lambda d: identify_languages(docs, learn_languages(d)).select("row.doc_id", "lang_pred", "score").orderBy("doc_id").collect()
    assert scores(docs) == scores(swapped)


def test_texts_without_letters_are_undetermined(spark, docs):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %% 3\n"), (None, "det jag och bergsten")], "doc_id long, text string")
    found = {x[0]: x[1:] for x in identify_languages(odd, learn_languages(docs)).select("row.doc_id", "lang_pred", "score").collect()}
    assert found[1] == found[2] == found[3] == ("und", 0.0) and found[None][0] == "n1"


def test_tables_without_labels_or_with_one_language(spark, docs):
    unknown = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {x.lang_pred for x in identify_languages(docs, learn_languages(unknown)).collect()} == {"und"}
    one = docs.where("lang = 's1'")
    assert {(x.lang_pred, x.score) for x in identify_languages(one, learn_languages(one)).collect()} == {("s1", 1.0)}
    assert identify_languages(docs.limit(0), learn_languages(docs.limit(0))).count() == 0


def test_a_row_repeated_very_often_leaves_room_for_others(docs):
    copies = docs.where("doc_id = 1").crossJoin(docs.sparkSession.range(3000)).drop("id")
    found = identify_languages(docs, learn_languages(docs.union(copies), documents=300))
    assert found.where("lang_pred = row.lang").count() >= 0.95 * docs.count()


def test_machine_reaches_the_smallest_cost():
    """The cost of the found weights is close to the bound that its dual problem gives."""
    rng = np.random.default_rng(2)
    rows = np.hstack([rng.normal(size=(120, 4)), np.ones((120, 1))])
    positive = rows[:, 0] + 0.7 * rng.normal(size=120) > 0
    sign, most = np.where(positive, 1, -1), 10 / (2 * np.where(positive, positive.mean(), 1 - positive.mean()))
    cost = lambda w: 0.5 * w @ w + (most * np.maximum(0, 1 - sign * (rows @ w))).sum()
    found = fit_machine(rows, positive, passes=3000)
    nearby = min(cost(found + 1e-2 * rng.normal(size=5)) for _ in range(500))
    assert cost(found) <= nearby * (1 + 1e-4)


def test_contest_prefers_the_class_with_most_wins():
    rows = np.array([[0.0, 5, 1], [5, 0, 1], [-5, -5, 1]] * 10)
    contest = fit_contest(["up", "right", "low"], rows, np.arange(30) % 3)
    chosen, margin = contest.decide(rows.astype(np.float32))
    assert chosen.tolist() == [0, 1, 2] * 10 and (margin > 0).all()


def test_families_join_the_most_alike():
    assert families(np.array([[1.0, 0], [0, 1], [0.99, 0.1], [0.1, 0.99]])) == [[0, 2], [1, 3]]
    assert families(np.array([[1.0, 0]])) == [[0]]
