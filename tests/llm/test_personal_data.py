"""Personal data: usual forms against plain expressions, and learned surroundings.

All names, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import random
import re

from marquee.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def accepted(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": all(int(part) < 256 for part in value.split("."))
            if kind == "ip" else None, "card": 13 <= len(digits) <= 19 and luhn(digits),
            "phone": 9 <= len(digits) <= 15}[kind]


def test_usual_forms_equal_plain_expressions():
    draw = random.Random(4)
    parts = ["@", ".", "a", "b-c", "_", "+", "1", "22", "255", "300", "4111111111111111", " ", "-",
             "(", ")", "a.b@c.d", "+1 555 010 0199", "1.2.3.4", "٣", "é", "\n", "0004"]
    for _ in range(4000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 14)))
        wanted = [(kind, *match.span()) for kind, form in PLAIN.items()
                  for match in re.finditer(form, text) if accepted(kind, match[0])]
        found = [(personal_data.KINDS[kind], start, end)
                 for kind, start, end in personal_data.usual_forms(text)]
        assert found == wanted, text


def test_long_runs_are_passed_once():
    for text in ("a" * 400_000 + " @", "1" * 400_000, "1.2." * 100_000, "+1" + " " * 400_000):
        assert len(list(personal_data.usual_forms(text))) < 3 or "." in text
        list(personal_data.other_identifiers(text, []))


def test_trusted_surroundings_find_unusual_forms(spark, documents):
    draw = random.Random(1)

    def number():
        return f"555 01{draw.randint(10, 99)} {draw.randint(100, 999)}"

    texts = [f"Please call me on +1 {number()}, thanks." for _ in range(12)]
    texts += [f"The parts are listed under {draw.randint(10**6, 10**7)} there." for _ in range(12)]
    texts += ["Please call me on 555 0142 777, thanks.", "listed under 7654321 there", None, "",
              "mail ann@host.example or ann@host"]
    rows = {row["doc_id"]: row["spans"] for row in
            personal_data.find_personal_data(spark, documents(texts)).collect()}
    assert len(rows) == len(texts)
    assert [(s["kind"], s["learned"]) for s in rows[0]] == [("phone", False)]
    learned, = rows[24]
    assert (learned["kind"], learned["learned"]) == ("phone", True)
    assert texts[24][learned["start"]:learned["end"]] == "555 0142 777"
    assert not any(rows[i] for i in (*range(12, 24), 25, 26, 27))
    assert [s["kind"] for s in rows[28]] == ["email"]


def test_empty_table_and_repeated_rows(spark, documents):
    assert personal_data.find_personal_data(spark, documents([])).collect() == []
    twice = documents(["a@b.example"]).union(documents(["a@b.example"]))
    assert [len(row["spans"]) for row in
            personal_data.find_personal_data(spark, twice).collect()] == [1, 1]
