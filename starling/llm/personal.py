"""Personal data in text: patterns find candidate spans, labelers vote on them, and a classifier learns from the votes.

Everything that touches text is a DataFrame expression. What the driver sees is
a table of vote patterns with counts, whose size does not depend on the input.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starling.session import scratch_root

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "number", "secret"]

# Possessive quantifiers and look-behinds keep long runs of one kind of character linear; they change no match.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "number": r"(?<![0-9A-Za-z+(.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9A-Za-z])",
    "secret": r"(?<![A-Za-z0-9_=-])(?=[A-Za-z_=-]*+[0-9])(?=[0-9_=-]*+[A-Za-z])[A-Za-z0-9_=-]{16,}+",
}
# A text without this string or pattern has no candidate of the kind.
NEEDED = {"email": "@", "phone": "+", "ip": ".", "card": None, "number": None, "secret": None}

KEY_SHAPES = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{20,}|sk-[A-Za-z0-9]{16,}|[A-Za-z_]+=[0-9a-f]{12,}|[0-9a-f]{32,})$"
KNOWN_PARTS = r"(?i)(\.com|\.org|\.net|\.edu|\.gov|^AKIA|^gh[pousr]_|^sk-|passw|secret|token|api_?key|^192\.168\.|^10\.|^\+1|^\+44|^\+49|^\+33|^\+34|^4|^5[1-5]|^3[47])"
CUES_FOR = r"(?i)(password|passwd|secret|token|key|e-?mail|mailto|call|tel|phone|fax|mobile|address|card|visa|contact|reach|write)[^A-Za-z0-9]*$"
CUES_AGAINST = r"(?i)(version|isbn|issn|doi|order|page|section|figure|table|build|revision)[^A-Za-z0-9]*$"
LABELERS = ["shape", "known", "context"]
TRAITS = ["long", "letters", "many_digits"]


def _found(text: Column, kind: str) -> Column:
    """Matches of a pattern, left to right: start and end in characters, the value and what stands before it."""
    pattern = PATTERNS[kind]
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")

    def add(seen: Column, piece: Column) -> Column:
        start = seen["at"] + F.length(piece["before"])
        end = start + F.coalesce(F.length(piece["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"), F.substring(piece["before"], -24, 24).alias("before"))
        return F.struct(end.alias("at"), F.when(piece["value"].isNull(), seen["spans"]).otherwise(F.array_append(seen["spans"], span)).alias("spans"))

    spans = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda seen: seen["spans"])
    present = F.contains(text, F.lit(NEEDED[kind])) if NEEDED[kind] else text.rlike(pattern)
    return F.when(present, spans).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))

    def worth(place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int")
        twice = digit * 2
        return F.when(place % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda sum_, place: sum_ + worth(place))
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    count = F.length(_digits(value))
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        return F.when(count.between(13, 19), _luhn(value)).otherwise(False)
    if kind == "phone":
        return count.between(9, 15)
    return F.lit(True)


def _judged(kind: str) -> Column:
    """Valid candidates of a kind with the votes of all labelers (1 for, -1 against, 0 no opinion) and their traits."""

    def judge(span: Column) -> Column:
        value, before = span["value"], span["before"]
        if kind == "secret":
            shape = F.when(value.rlike(KEY_SHAPES), 1).otherwise(-1)
        elif kind == "number":
            shape = F.when(value.startswith("("), 1).otherwise(0)
        else:
            shape = F.lit(1)
        return F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), shape.alias("shape"),
            F.when(value.rlike(KNOWN_PARTS), 1).otherwise(0).alias("known"),
            F.when(before.rlike(CUES_FOR), 1).when(before.rlike(CUES_AGAINST), -1).otherwise(0).alias("context"),
            (F.length(value) >= 20).cast("int").alias("long"), value.rlike("[A-Za-z]").cast("int").alias("letters"),
            (F.length(_digits(value)) >= 8).cast("int").alias("many_digits"))

    return F.transform(F.filter(kind, lambda span: _valid(kind, span["value"])), judge)


def reliabilities(patterns: list[Row], rounds: int = 50) -> tuple[float, dict[str, float], list[float]]:
    """Expectation-maximisation over vote patterns with counts.

    Returns the share of true spans, how often each labeler is right when it
    has an opinion, and the chance that each pattern is true. A labeler is held
    to be better than chance, which fixes what counts as true.
    """
    share, right = 0.5, dict.fromkeys(LABELERS, 0.8)
    chance: list[float] = []
    total = sum(row["count"] for row in patterns)
    for _ in range(rounds):
        chance = []
        for row in patterns:
            yes, no = share, 1 - share
            for name in LABELERS:
                if row[name]:
                    agree, differ = right[name], 1 - right[name]
                    yes, no = (yes * agree, no * differ) if row[name] > 0 else (yes * differ, no * agree)
            chance.append(yes / (yes + no))
        # Imagined spans keep all estimates off zero and one.
        share = (sum(row["count"] * p for row, p in zip(patterns, chance)) + 1) / (total + 2)
        for name in LABELERS:
            voted = [(row["count"], p if row[name] > 0 else 1 - p) for row, p in zip(patterns, chance) if row[name]]
            found = (sum(n * p for n, p in voted) + 8) / (sum(n for n, _ in voted) + 10)
            right[name] = min(0.99, max(0.6, found))
    return share, right, chance


def fit_classifier(patterns: list[Row], chance: list[float], steps: int = 300) -> dict[str, float]:
    """Logistic regression from votes and traits to the estimated truth of each pattern."""
    names = ["bias", *LABELERS, *TRAITS]
    weights = dict.fromkeys(names, 0.0)
    total = sum(row["count"] for row in patterns) or 1
    for _ in range(steps):
        slope = dict.fromkeys(names, 0.0)
        for row, target in zip(patterns, chance):
            odds = weights["bias"] + sum(weights[n] * row[n] for n in names[1:])
            error = row["count"] / total * (target - 1 / (1 + exp(-max(-30.0, min(30.0, odds)))))
            slope["bias"] += error
            for n in names[1:]:
                slope[n] += error * row[n]
        for n in names:
            weights[n] += 2.0 * (slope[n] - 1e-4 * weights[n])
    return weights


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", sure: float = 0.5) -> DataFrame:
    """One row per input row: ``key`` and ``spans``, structs (``kind``, ``start``, ``end``, ``base``) by kind and start.

    Positions count characters, ends are exclusive. E-mail addresses, IP
    addresses, card numbers and international phone numbers that pass their
    checks are always kept, with ``base`` true. National phone numbers and
    credentials that overlap none of those are kept if the classifier gives
    them a chance of ``sure`` or more. Null and empty texts have no spans; keys
    may be null or repeat.
    """
    scratch_root(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(F.col(key).alias("__key"), *(_found(body, kind).alias(kind) for kind in KINDS)).checkpoint()
    base = F.concat(*(_judged(kind) for kind in BASE_KINDS))
    more = F.concat(*(_judged(kind) for kind in KINDS[len(BASE_KINDS) :]))
    judged = found.select("__key", base.alias("base"), more.alias("more")).withColumn("more", F.filter(
        "more", lambda x: ~F.exists("base", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"]))))
    patterns = (judged.select(F.explode(F.concat("base", "more")).alias("span")).select("span.*")
                .groupBy(*LABELERS, *TRAITS).count().orderBy(*LABELERS, *TRAITS).collect())
    _, _, chance = reliabilities(patterns)
    weights = fit_classifier(patterns, chance)
    least = log(sure / (1 - sure))

    def kept(span: Column) -> Column:
        return sum((F.lit(weights[n]) * span[n] for n in [*LABELERS, *TRAITS]), F.lit(weights["bias"])) >= least

    def plain(spans: Column, base: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(s["kind"].alias("order"), s["start"].alias("start"), s["end"].alias("end"), F.lit(base).alias("base")))

    ordered = F.array_sort(F.concat(plain(F.col("base"), True), plain(F.filter("more", kept), False)))
    names = F.array(*map(F.lit, KINDS))
    return judged.select(F.col("__key").alias(key), F.transform(ordered, lambda s: F.struct(
        F.get(names, s["order"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["base"].alias("base"))).alias("spans"))
