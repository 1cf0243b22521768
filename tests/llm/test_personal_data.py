"""All addresses, card and phone numbers below are made up for the tests."""

import random
import re

from tabpredict.llm.personal_data import personal_data


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain_search(text):
    """The four certain kinds by plain regular expressions."""
    text = text or ""
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) < 256 for x in m[0].split("."))]
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found += [("card", m) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]
    return [(k, m.start(), m.end()) for k, m in found]


def spans_of(spark, texts):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, certain string")
    return {r.row.doc_id: r for r in personal_data(rows).collect()}


def test_certain_kinds_equal_plain_search(spark):
    draw = random.Random(3)
    pieces = ["a.b@c-d.example.com", "@", "x@y", "é😀", "10.0.0.255", "1.2.3.4.5.6.7.8", "256.1.1.1", "0001.2.3.04", ".", " ", "-", "+",
              "4111 1111 1111 1111", "4111-1111-1111-1112", "4111111111111111", "12", "7", "+1 (555) 010-9999", "+49 30 1", "+1..", "(", ")",
              "\n", "_", "word", "00000000000000000000", "378282246310005"]
    texts = ["".join(draw.choices(pieces, k=draw.randrange(1, 14))) for _ in range(1500)]
    texts += [None, "", "9" * 60000, "a" * 20000 + "@", "1 " * 40000, "+" * 50000, "+1" + " " * 50000, "1." * 30000, "a@b.c " * 3000]
    found = spans_of(spark, texts)
    for i, text in enumerate(texts):
        assert [(x.kind, x.start, x["end"]) for x in found[i].certain] == plain_search(text), (text or "")[:200]


def test_checksums_and_context_words_decide_further_kinds(spark):
    found = spans_of(spark, ["pay to DE89 3704 0044 0532 0130 00 now", "pay to DE88370400440532013000 now", "my account is 123456789.",
                             "number 123456789 of a list " + "x" * 60 + " account", "account +1 555 123456789"])
    assert [[(x.kind, x.start, x["end"]) for x in found[i].more] for i in range(5)] == [
        [("iban", 7, 34)], [], [("account", 14, 23)], [], []]
    with_word, without = spans_of(spark, ["call +1 555 010 9999", "+1 555 010 9999"]).values()
    assert with_word.certain[0].score > without.certain[0].score


def test_empty_table(spark):
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
