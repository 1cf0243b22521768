"""Periodic runs against a comparison of all lags, and the collapsed text against word lists."""

import random

import pyarrow as pa
import pytest

from tabpredict.llm.periodic_runs import find_runs, periodic_runs, run_report
from tabpredict.llm.words import NON_BLANK, find_words


def runs_by_all_lags(words, least=12):
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        at = lag
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - lag]:
                end += 1
            if end - at + lag >= max(least, 2 * lag):
                found.setdefault((at - lag, end - at + lag), lag)
            at = end + 1
    return sorted((start, length, lag) for (start, length), lag in found.items())


def made_up_words(rng):
    """Words from a small alphabet, some with a passage repeated up to the end; made up for the test."""
    words = [rng.choice("abcdefg"[: rng.choice([1, 2, 3, 6])]) for _ in range(rng.randint(0, 90))]
    if rng.random() < 0.5 and len(words) > 5:
        period, start = rng.randint(1, len(words) // 3 + 1), rng.randrange(len(words))
        words = [word if i < start else words[start + (i - start) % period] for i, word in enumerate(words)]
    return words


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_equal_a_comparison_of_all_lags(least):
    rng = random.Random(least)
    for _ in range(150):
        texts = [made_up_words(rng) for _ in range(3)]
        words = find_words(pa.array([" ".join(x) for x in texts]), NON_BLANK, fold=False)
        wanted = [(start + int(first), length, period) for text, first in zip(texts, words.row_start)
                  for start, length, period in runs_by_all_lags(text, least)]
        assert [tuple(x) for x in find_runs(words, least).tolist()] == wanted


def test_runs_within_runs_of_a_fibonacci_word():
    one, two = "a", "ab"
    while len(two) < 300:
        one, two = two, two + one
    words = find_words(pa.array([" ".join(two)]), NON_BLANK, fold=False)
    assert [tuple(x) for x in find_runs(words).tolist()] == runs_by_all_lags(two)


def test_one_word_repeated_very_often_is_one_run():
    words = find_words(pa.array(["ha " * 300_000]), NON_BLANK, fold=False)
    assert find_runs(words).tolist() == [[0, 300_000, 1]]


def test_each_run_collapses_to_its_first_period(spark):
    chorus = "row row row your boat".split() * 4
    rows = [(1, "We  sing\n" + " ".join(chorus) + "\tand stop"), (2, None), (3, " \n"), (4, "No repeats here."), (4, "No repeats here."),
            (None, "la " * 12), (5, "La la " * 6), (6, "la La LA " * 3)]
    found = periodic_runs(spark.createDataFrame(rows, "runs int, text string")).select("row.runs", "row.text", "n_words", "runs", "collapsed")
    seen = {(x[0], x["n_words"]): ([tuple(r) for r in x[3]], x["collapsed"]) for x in found.collect()}
    assert found.count() == len(rows)
    assert seen[1, 24] == ([(2, 20, 5)], "We sing row row row your boat and stop")
    assert seen[2, 0] == seen[3, 0] == ([], "")
    assert seen[4, 3] == ([], "No repeats here.")
    assert seen[None, 12] == ([(0, 12, 1)], "la")
    assert seen[5, 12] == ([(0, 12, 2)], "La la")
    assert seen[6, 9] == ([], " ".join(["la La LA"] * 3))


def test_report_names_the_longest_run(spark):
    text = "x " * 12 + "and " + "y z " * 10 + "or " + "u v " * 10
    row = run_report(spark.createDataFrame([(7, text), (8, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert row[0][:6] == (7, 3, 13, 20, 2, 10_000)
    assert row[1][:6] == (8, 0, None, None, None, None)
    assert row[1]["runs_sha256"] == row[1]["collapsed_sha256"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_empty_table(spark):
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
