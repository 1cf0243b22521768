r"""Personal data in text: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything is built from Spark's own functions. To learn where matches lie and
not only what they are, each pattern is written as a stretch to skip and a span to
take, anchored where the last match ended (``\G``). The skipped stretch moves over
whole runs of characters that no match can begin in, without going back, so
the time stays in proportion to the text even for runs of a hundred thousand digits.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters on either side of a span in which context words are looked for.
CONTEXT_CHARACTERS = 40
#: Scores: what context words add, and the least score of spans whose pattern alone proves little.
CONTEXT_BONUS = 0.25
LEAST_SCORE = 0.5

_LOCAL, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
_DOMAIN = rf"@{_HOST}++(?:\.{_HOST}++)++"
_CARD = r"[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_IBAN = r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
_ACCOUNT = r"[0-9]{8,12}(?![A-Za-z0-9])"
_PART = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"


class Kind(NamedTuple):
    """One kind of personal data.

    ``hint`` must occur in a text for the kind to be searched at all; ``skip`` and
    ``take`` are explained above; ``score`` is that of a confirmed span without context words.
    """

    name: str
    hint: str
    skip: str
    take: str
    score: float
    context: str


#: The order of these kinds is the order of spans in a result.
KINDS = (
    Kind("email", "@", rf"[^A-Za-z0-9._%+-]++|{_LOCAL}++(?!{_DOMAIN})", _LOCAL + "++" + _DOMAIN, 0.75, "mail|contact|kontakt"),
    Kind("ip", r"[0-9]\.[0-9]", r"[^0-9]++|[0-9]++(?!\.[0-9]++\.[0-9]++\.[0-9])",
         r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, r"\bip\b|address|host|server"),
    Kind("card", "[0-9]", rf"[^0-9]++|(?!{_CARD})[0-9](?:[\x20-]?[0-9])*+", _CARD, 0.7, "card|karte|carte|tarjeta|visa|credit"),
    Kind("phone", r"\+[0-9]", rf"[^+]++|\+(?!{_PHONE[2:]})", _PHONE, 0.7, "phone|tel|call|mobile|fax"),
    Kind("iban", "[A-Z]{2}[0-9]{2}", rf"[^A-Za-z0-9]++|(?!{_IBAN})[A-Za-z0-9]++", _IBAN, 0.75, "iban|bank|konto|compte|cuenta"),
    Kind("account", "(?i)account|konto|compte|cuenta", rf"[^A-Za-z0-9]++|(?!{_ACCOUNT})[A-Za-z0-9]++", _ACCOUNT, 0.3,
         "account|konto|compte|cuenta"),
)
#: These kinds are reported whatever their score is.
CERTAIN_KINDS = ("email", "ip", "card", "phone")


def _mod_97(found: Column) -> Column:
    """The remainder that an account number in IBAN form leaves; 1 for a valid one."""
    bare = F.replace(found, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(bare, 5, 40), F.substring(bare, 1, 4))
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(
        c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97).when(c != "", (rest * 100 + F.ascii(c) - 55) % 97).otherwise(rest))


def _confirmed(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    return {"ip": found.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"), "card": F.call_function("luhn_check", digits),
            "phone": F.length(digits).between(8, 15), "iban": _mod_97(found) == 1}.get(kind, F.lit(True))


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind in text order, with their scores."""
    pattern = F.lit(rf"\G((?:{kind.skip})*+)({kind.take})")
    pairs = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(1)).alias("skipped"),
                         F.regexp_extract_all(text, pattern, F.lit(2)).alias("found"))
    nothing = F.array().cast("array<struct<start:int,end:int,found:string>>")

    def step(s: Column, x: Column) -> Column:
        start = s["at"] + F.length(x["skipped"])
        end = start + F.length(x["found"])
        return F.struct(end.alias("at"), F.array_append(s["spans"], F.struct(
            start.alias("start"), end.alias("end"), x["found"].alias("found"))).alias("spans"))

    placed = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), step, lambda s: s["spans"])

    def scored(x: Column) -> Column:
        begin = F.greatest(x["start"] - CONTEXT_CHARACTERS, F.lit(0))
        before = F.substring(text, begin + 1, x["start"] - begin)
        near = F.concat(before, F.lit(" "), F.substring(text, x["end"] + 1, F.lit(CONTEXT_CHARACTERS)))
        bonus = F.when(near.rlike(f"(?i){kind.context}"), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), x["start"].alias("start"), x["end"].alias("end"),
                        (F.lit(kind.score) + bonus).alias("score"))

    spans = F.transform(F.filter(placed, lambda x: _confirmed(kind.name, x["found"])), scored)
    return F.when(text.rlike(kind.hint), spans).otherwise(
        F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>"))


def personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs`` but the text), ``certain`` and ``more``: spans of personal data.

    A span has ``kind``, ``start`` and ``end`` in characters (end exclusive) and a
    ``score``. ``certain`` holds e-mail and IP addresses, payment cards (Luhn) and
    international phone numbers; ``more`` holds IBANs (mod 97) and account numbers
    with fitting words nearby, where they overlap no certain span. Within a kind
    spans never overlap. NULL and empty texts have none.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    kept = [F.col(c) for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*kept).alias("row"), text.alias("text"))
    found = rows.select("row", *[_spans(F.col("text"), kind).alias(kind.name) for kind in KINDS])
    certain = F.concat(*CERTAIN_KINDS)
    others = F.concat(*[k.name for k in KINDS if k.name not in CERTAIN_KINDS])
    free = lambda x: ~F.exists("certain", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))
    return found.select("row", certain.alias("certain"), others.alias("others")).select(
        "row", "certain", F.filter("others", lambda x: (x["score"] >= LEAST_SCORE) & free(x)).alias("more"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def personal_data_report(spark, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of the certain ones."""
    found = personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("certain", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("row.doc_id", *map(count, CERTAIN_KINDS), F.sha2(_listed(F.col("certain")), 256).alias("base_sha256"),
                        _listed(F.concat("certain", "more")).alias("spans"))
