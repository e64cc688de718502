"""Personal data in texts: fixed forms, and what stands where those usually stand.

E-mail addresses, IP addresses, card numbers and phone numbers in their usual
forms are seeds.  The words around them become patterns such as "reach me at _".
Patterns and the values they hold form a graph, which is scored in turns: a
pattern is trusted by the share of its values that are known, and a value
becomes known through the patterns that hold it.  Values in trusted patterns
are findings too, so a phone number written in an unusual form is found once the
corpus has shown what phone numbers stand next to.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.texts import saved, text_column

KINDS = ("email", "ip", "card", "phone")
# An address's first part is taken whole, with or without a domain behind it, and numbers
# from their first digit, so that long texts are passed only once.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A word with a digit or @ in it, with words of digits that follow.
IDENTIFIER = re.compile(r"[0-9@]\S*+(?: \(?[0-9]\S*+)*+")
AROUND = "\"'`.,;:!?()[]{}<>*#$%&|="
MIN_DIGITS, MAX_CHARS, CONTEXT_CHARS = 5, 64, 60

ROUNDS = 3
# A pattern needs this many known values, and this share of known ones among its values.
MIN_KNOWN, MIN_TRUST = 3, 0.7


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(filter(str.isdecimal, text))


def usual_forms(text: str) -> Iterator[tuple[int, int, int]]:
    """(kind's number, start, end) of every match, by kind and then by place."""
    if "@" in text:
        for match in EMAIL.finditer(text):
            if match[1]:
                yield 0, *match.span()
    for match in IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) < 4 and int(part or 0) < 256 for part in parts):
            yield 1, *match.span()
    for match in CARD.finditer(text):
        digits = digits_of(match[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            yield 2, *match.span()
    for match in PHONE.finditer(text):
        if 9 <= len(digits_of(match[0])) <= 15:
            yield 3, *match.span()


def other_identifiers(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Places of further values that look like identifiers and touch none of the known ones."""
    taken = sorted((start, end) for _, start, end in known)
    passed = 0
    for match in IDENTIFIER.finditer(text):
        start, end = match.span()
        before = text[max(0, start - MAX_CHARS):start]
        if before and not before[-1].isspace():
            start -= len(before.split()[-1])
        while start < end and text[start] in AROUND:
            start += 1
        while start < end and text[end - 1] in AROUND:
            end -= 1
        while passed < len(taken) and taken[passed][1] <= start:
            passed += 1
        if passed < len(taken) and taken[passed][0] < end:
            continue
        value = text[start:end]
        if len(value) <= MAX_CHARS and ("@" in value.strip("@") or len(digits_of(value)) >= MIN_DIGITS):
            yield start, end


def patterns_around(text: str, start: int, end: int) -> list[str]:
    """The words next to a value: one before, two before, and one on each side."""
    before = [word.strip(AROUND) for word in text[max(0, start - CONTEXT_CHARS):start].lower().split()]
    after = [word.strip(AROUND) for word in text[end:end + CONTEXT_CHARS].lower().split()]
    one, two, following = " ".join(before[-1:]), " ".join(before[-2:]), " ".join(after[:1])
    slot = "@" if "@" in text[start:end] else "_"
    return [f"{one} {slot}", f"{two} {slot}", f"{one} {slot} {following}"]


def scan() -> Callable[[list], list[tuple]]:
    def identifiers(text: str | None) -> tuple:
        text = text or ""
        known = list(usual_forms(text))
        found = known + [(None, *span) for span in other_identifiers(text, known)]
        kinds, starts, ends = zip(*found) if found else ((), (), ())
        values = [xxhash.xxh3_64_intdigest("".join(filter(str.isalnum, text[start:end])).lower())
                  - (1 << 63) for start, end in zip(starts, ends)]
        patterns = [each for start, end in zip(starts, ends)
                    for each in patterns_around(text, start, end)]
        return kinds, starts, ends, values, patterns

    return lambda texts: [identifiers(text) for text in texts]


identifiers = text_column(scan, {
    "kinds": "array<int>", "starts": "array<int>", "ends": "array<int>", "values": "array<bigint>",
    "patterns": "array<string>"})


def trusted_patterns(spark: SparkSession, sightings: DataFrame) -> DataFrame:
    """``pattern``, ``kind`` and ``trust`` from sightings (pattern, value, kind or null).

    Each pair of pattern and value counts once, however often it stands in the
    corpus.  A pattern's kind is the one most of its known values have.
    """
    graph = saved(spark, sightings.distinct(), "personal-data-graph")
    unknown = graph.where(F.col("kind").isNull())
    counts = [F.count_if(F.col("kind") == kind).alias(f"n{kind}") for kind in range(len(KINDS))]
    of_kind = F.array(*(f"n{kind}" for kind in range(len(KINDS))))
    learned = spark.createDataFrame([], "value bigint, belief double")
    for _ in range(ROUNDS):
        belief = F.when(F.col("kind").isNotNull(), 1.0).otherwise(F.coalesce("belief", F.lit(0.0)))
        trust = F.sum(belief) / (F.count("*") + 1)
        patterns = saved(spark, graph.join(learned, "value", "left").groupBy("pattern").agg(
            trust.alias("trust"), *counts).where(
            (F.col("trust") >= MIN_TRUST) & (F.aggregate(of_kind, F.lit(0).cast("bigint"),
                                                         lambda a, b: a + b) >= MIN_KNOWN)
        ).select("pattern", "trust", (F.array_position(of_kind, F.array_max(of_kind)) - 1)
                 .cast("int").alias("kind")), "personal-data-patterns")
        # A value is doubtful only if every pattern that holds it is wrong.
        learned = unknown.join(patterns.select("pattern", "trust"), "pattern").groupBy("value").agg(
            (1 - F.exp(F.sum(F.log(1 - F.col("trust"))))).alias("belief"))
    return patterns


def find_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, learned) of every row's personal data.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Places are code
    points, ends exclusive.  Spans stand in the order of KINDS, then by start;
    ``learned`` marks those found by their surroundings.  Null and empty texts
    have none, and repeated rows give equal results.
    """
    found = saved(spark, docs.select(
        F.col("doc_id").cast("bigint"), identifiers(F.col("text").cast("string")).alias("found")
    ).select("doc_id", "found.*").withColumn("row", F.monotonically_increasing_id()), "personal-data")
    own = F.slice("patterns", F.col("place") * 3 + 1, F.lit(3))
    places = found.where(F.size("kinds") > 0).select(
        "row", "patterns", F.posexplode(F.arrays_zip("kinds", "starts", "ends", "values")).alias(
            "place", "each")).select("row", "each.*", F.explode(own).alias("pattern"))
    trusted = trusted_patterns(spark, places.select(
        "pattern", F.col("values").alias("value"), F.col("kinds").alias("kind")))
    learned = places.where(F.col("kinds").isNull()).join(trusted, "pattern").groupBy(
        "row", "starts", "ends").agg(F.max_by("kind", F.struct("trust", "pattern")).alias("kind")).groupBy(
        "row").agg(F.collect_list(F.struct(
            "kind", F.col("starts").alias("start"), F.col("ends").alias("end"),
            F.lit(True).alias("learned"))).alias("learned"))
    usual = F.transform(
        F.filter(F.arrays_zip("kinds", "starts", "ends"), lambda each: each["kinds"].isNotNull()),
        lambda each: F.struct(each["kinds"].alias("kind"), each["starts"].alias("start"),
                              each["ends"].alias("end"), F.lit(False).alias("learned")))
    spans = F.array_sort(F.concat(usual, F.coalesce("learned", F.array())))
    names = F.array(*map(F.lit, KINDS))
    return found.join(learned, "row", "left").select("doc_id", F.transform(
        spans, lambda span: F.struct(names[span["kind"]].alias("kind"), span["start"].alias("start"),
                                     span["end"].alias("end"), span["learned"].alias("learned"))
    ).alias("spans"))
