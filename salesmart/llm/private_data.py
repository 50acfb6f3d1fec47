"""Find personal data in texts by weak supervision.

Four kinds are looked for: email addresses, IP addresses, payment cards and phone numbers.  Strict
patterns give the base spans, which always count.  Looser patterns give further candidates.  Three
labelers vote on every candidate: its format, gazetteers, and the words before it.
Expectation-maximisation estimates how reliable each labeler is from their agreement alone, and the
resulting probabilities train a naive Bayes classifier over span features, which decides on the
looser candidates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.workspace import Workspace

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers keep long runs of digits or letters linear and off the Java stack.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+(.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9.-])",
}
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}

BYTE_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
TOP_DOMAINS = ("com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "it", "eu", "us", "ca", "ch")
DIAL_CODES = ("1", "7", "20", "27", "30", "31", "32", "33", "34", "39", "41", "43", "44", "46", "47", "48", "49",
              "52", "55", "61", "81", "82", "86", "91")
PERSONAL_WORDS = r"(?i)\b(?:e-?mail|contact|write|phone|tel|call|mobile|fax|card|visa|ip|address|host|llamar|appeler|anrufen)\b[^\n]{0,12}$"
OTHER_WORDS = r"(?i)\b(?:isbn|issn|order|invoice|version|release|serial|part|section|chapter|article)\b[^\n]{0,12}$"


@dataclass(frozen=True)
class SpanSettings:
    context_chars: int = 32
    em_rounds: int = 25
    accept: float = 0.9


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""
    def add(total: Column, i: Column) -> Column:
        d = F.ascii(F.substring(digits, F.length(digits) - i, F.lit(1))) - 48
        doubled = F.when(d > 4, d * 2 - 9).otherwise(d * 2)
        return total + F.when(i % 2 == 1, doubled).otherwise(d)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{BYTE_PART}(?:\.{BYTE_PART}){{3}}$")
    if kind == "card":
        return _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _matches(text: Column, kind: str, pattern: str, strict: bool, context: int) -> Column:
    """Matches of a pattern as structs with their place; ends are exclusive, in code points.

    The pieces between matches give the places: a match starts after all pieces and matches before it.
    """
    spans = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    shape = "array<struct<kind:string,strict:boolean,start:int,end:int,hit:string,before:string>>"

    def place(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["hit"])
        span = F.struct(F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), start.alias("start"),
                        end.alias("end"), x["hit"].alias("hit"), F.right(x["gap"], F.lit(context)).alias("before"))
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.when(x["hit"].isNull(), done["out"]).otherwise(F.concat(done["out"], F.array(span))).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(shape).alias("out"))
    return F.aggregate(spans, start, place, lambda done: done["out"])


def candidates(docs: DataFrame, settings: SpanSettings = SpanSettings()) -> DataFrame:
    """doc_id and the candidate spans of every whole text, the strict ones with their validity."""
    text, none = F.coalesce("text", F.lit("")), "array<struct<kind:string,strict:boolean,start:int,end:int,hit:string,before:string>>"
    found = []
    for patterns, strict in ((STRICT, True), (LOOSE, False)):
        for kind, pattern in patterns.items():
            worth = text.contains(HINTS[kind]) if strict and HINTS[kind] else F.lit(True)
            found.append(F.when(worth & text.rlike(pattern.replace(r"\G|", "")),
                                _matches(text, kind, pattern, strict, settings.context_chars))
                         .otherwise(F.array().cast(none)))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.concat(*found).alias("spans"))


def _votes(span: Column) -> dict[str, Column]:
    """1 for personal, -1 for not, 0 for no opinion, from each labeler."""
    kind, hit = span["kind"], span["hit"]
    digits = F.regexp_replace(hit, "[^0-9]", "")
    valid = F.lit(False)
    for k in KINDS:
        valid = F.when(kind == k, _valid(k, hit)).otherwise(valid)
    form = F.when(~span["strict"], 0).when(valid, 1).otherwise(-1)
    listed = (F.when(kind == "email", F.when(F.lower(F.regexp_extract(hit, "([A-Za-z0-9-]+)$", 1)).isin(*TOP_DOMAINS), 1).otherwise(-1))
              .when(kind == "phone", F.when(digits.rlike(f"^(?:{'|'.join(DIAL_CODES)})") & span["strict"], 1).otherwise(0))
              .when(kind == "card", F.when(digits.rlike("^[3-6]"), 1).otherwise(-1))
              .otherwise(F.when(hit.rlike(r"^(?:0|127|255)\."), -1).otherwise(0)))
    words = (F.when(span["before"].rlike(PERSONAL_WORDS), 1).when(span["before"].rlike(OTHER_WORDS), -1).otherwise(0))
    return {"form": form, "listed": listed, "words": words}


def _features(span: Column) -> dict[str, Column]:
    size = F.least(F.floor(F.length(span["hit"]) / 4), F.lit(12)).cast("string")
    return {"shape": F.concat_ws(":", span["kind"], span["form"].cast("string")),
            "listed": F.concat_ws(":", span["kind"], span["listed"].cast("string")),
            "words": span["words"].cast("string"),
            "size": F.concat_ws(":", span["kind"], size)}


def labeler_model(votes: list[tuple[int, int, int, int]], rounds: int) -> tuple[float, list[float]]:
    """Prior and labeler accuracies by expectation-maximisation over counted vote patterns.

    ``votes`` holds rows of one vote per labeler followed by a count; at most 27 patterns exist.
    """
    prior, accuracy = 0.5, [0.8, 0.8, 0.8]
    for _ in range(rounds if votes else 0):
        chances = [chance(row[:3], prior, accuracy) for row in votes]
        total = sum(row[3] for row in votes)
        prior = (1 + sum(p * row[3] for p, row in zip(chances, votes))) / (2 + total)
        for i in range(3):
            cast = [(p if row[i] > 0 else 1 - p, row[3]) for p, row in zip(chances, votes) if row[i]]
            accuracy[i] = (4 + sum(p * n for p, n in cast)) / (5 + sum(n for _, n in cast))
    return prior, accuracy


def chance(votes: tuple[int, ...], prior: float, accuracy: list[float]) -> float:
    """Probability that a span with these votes is personal."""
    odds = math.log(prior / (1 - prior))
    odds += sum(v * math.log(a / (1 - a)) for v, a in zip(votes, accuracy))
    return 1 / (1 + math.exp(-odds))


def find_private_data(docs: DataFrame, settings: SpanSettings = SpanSettings()) -> DataFrame:
    """Spans of personal data in ``docs`` (doc_id, text), one row per input row.

    Returns doc_id, base and spans: arrays of kind, start, end (code points, end exclusive) and
    probability, ordered by start, then kind.  ``base`` holds what the strict patterns find, ``spans``
    those and the looser candidates that the classifier accepts outside them.  A null or empty text
    has none; repeated rows are judged alike; an empty table gives no rows.  Other columns are not
    read.
    """
    work = Workspace(docs.sparkSession, "private_data")
    voted = F.transform("spans", lambda s: F.struct(
        *[s[c].alias(c) for c in ("kind", "strict", "start", "end", "hit")],
        *[v.cast("int").alias(k) for k, v in _votes(s).items()]))
    found = work.save(candidates(docs, settings).withColumn("spans", voted), "candidates")

    single = found.select(F.explode("spans").alias("s")).select("s.*")
    patterns = [tuple(r) for r in single.groupBy("form", "listed", "words").count().collect()]
    prior, accuracy = labeler_model(patterns, settings.em_rounds)
    known = {p[:3]: chance(p[:3], prior, accuracy) for p in patterns}
    model = _train(single, known, prior)

    def judged(s: Column) -> Column:
        odds = F.lit(math.log(prior / (1 - prior)))
        for name, value in _features(s).items():
            odds = odds + F.coalesce(F.try_element_at(_literal_map(model[name]), value), F.lit(0.0))
        return F.struct(s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"),
                        s["kind"].alias("kind"), s["end"].alias("end"), (1 / (1 + F.exp(-odds))).alias("probability"), s["strict"].alias("strict"),
                        (s["strict"] & (s["form"] == 1)).alias("base"))

    spans = found.select("doc_id", F.transform("spans", judged).alias("all"))
    spans = spans.withColumn("base", F.array_sort(F.filter("all", lambda s: s["base"])))
    more = F.filter("all", lambda s: ~s["strict"] & (s["probability"] >= settings.accept) & ~F.exists(
        "base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return spans.select("doc_id", "base", F.array_sort(F.concat("base", more)).alias("spans"))


def _literal_map(weights: dict[str, float]) -> Column:
    if not weights:
        return F.create_map(F.lit(""), F.lit(0.0))
    return F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])


def _train(single: DataFrame, known: dict[tuple, float], prior: float) -> dict[str, dict[str, float]]:
    """Naive Bayes weights per feature value, from counts weighted by the labelers' probability.

    The features have a few dozen values in all, whatever the corpus.
    """
    chances = {"|".join(map(str, votes)): p for votes, p in known.items()}
    personal = F.try_element_at(_literal_map(chances), F.concat_ws("|", "form", "listed", "words"))
    row = F.struct("*")
    values = F.array(*[F.struct(F.lit(k).alias("feature"), v.alias("value")) for k, v in _features(F.col("row")).items()])
    counts = (single.select(row.alias("row"), personal.alias("p"))
              .select(F.explode(values).alias("f"), "p").groupBy("f.feature", "f.value")
              .agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect())
    model: dict[str, dict[str, float]] = {k: {} for k in ("shape", "listed", "words", "size")}
    for feature, value, yes, no in counts:
        model[feature][value] = math.log((yes + prior) / (no + 1 - prior)) - math.log(prior / (1 - prior))
    return model


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
