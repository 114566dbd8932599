"""Fixed forms against plain regular expressions, and the weak forms that are added. All data are made up."""

import random
import re

from defectscope.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def brute(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


def test_fixed_forms_equal_regular_expressions(spark):
    draw = random.Random(8)
    parts = ["a.b@c.de", "@", "x@y", ".com", "_q@r.st-u.v", "10.0.0.1", ".5", "256.1.1.1", "0007.8.9.10", "4111 1111 1111 1111", "4111-1111-1111-1111",
             "4111111111111111", "  ", "-", "1", "+1 (555) 010-9999", "+34 600.00.00.00", "+", "é", "😀", "\ue000", "\n", "\u00a0", "word"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(1, 9))) for _ in range(400)]
    texts += [None, "", "1 " * 40_000, "a" * 100_000, "a@b.c " * 500, "+1" + " " * 5000]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, kind string, start int")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        assert found[i].fixed == brute(text), text
        assert found[i].spans.startswith(found[i].fixed)
        assert found[i].n_email == brute(text).count("email:")


def test_weak_forms_are_added_in_context(spark):
    draw = random.Random(9)
    rows = [(i, f"w{draw.randrange(99)} call me, phone: ({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)} thanks") for i in range(60)]
    rows += [(i, f"size {draw.randrange(10, 99)}.{draw.randrange(10, 99)}.{draw.randrange(100, 999)} of part {i}") for i in range(60, 160)]
    rows += [(None, None), (3, rows[3][1])]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert all(("number:" in r.spans) == (r.doc_id < 60) for r in found if r.doc_id is not None)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.find_personal_data(empty).collect() == []


def test_names_by_context_and_not_by_capitals(spark):
    """Made-up names, some of them on no list, among far more pairs of capitalised words that name nobody."""
    draw = random.Random(10)
    people = ["John Brown", "Jennifer Brown", "Priya Sharma", "Siobhan O'Brien", "Jean-Pierre Dubois", "Zoltan Nagy"]
    cues = ["contact: ", "name: ", "Dear ", "Contact ", "please write to ", "signed, "]
    things = ["New York", "Apache License", "The The", "General Public", "Monday Morning", "North Sea", "By To"]
    rows = [(i, f"w{i} {draw.choice(cues)}{people[i % 6]} and so on") for i in range(90)]
    rows += [(i, f"w{draw.randrange(60)} in{draw.randrange(60)} {draw.choice(things)} and so on") for i in range(90, 1500)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for r in found:
        text = rows[r.doc_id][1]
        at = text.find(people[r.doc_id % 6])
        assert r.spans == (f"name:{at}:{at + len(people[r.doc_id % 6])}" if r.doc_id < 90 else ""), text
