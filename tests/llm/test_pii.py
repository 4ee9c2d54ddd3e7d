import hashlib
import random
import re

from granary.llm import pii
from granary.llm.pii import count_and_digest, find_personal_data

SCHEMA = "doc_id long, text string, row string, valid int, spans string"

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    checks = {
        "email": lambda m: True,
        "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
        "card": lambda m: 13 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d),
        "phone": lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15,
    }
    return [
        f"{kind}:{m.start()}:{m.end()}"
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text or "")
        if checks[kind](m[0])
    ]


def made_texts():
    """All addresses and numbers here are invented for the test."""
    rng = random.Random(11)
    bits = ["a.b", "@", "mail.example", ".com", "x-1", "_", " ", "-", "1.2.3.4", ".5", "300.1.1.1", "4111111111111111",
            "4111 1111 1111 1111", "5", "+1 (555) 010-9999", "+", "(", "é", "🙂", "\n", "000000000000001.2.3.4", "%"]
    texts = [None, "", "7" * 50_000, "a" * 100_000, "a@b.c@d.e", "a@b.c_d@e.f", "x@y@z.com", "1.2.3.4.5.6.7.8"]
    return texts + ["".join(rng.choices(bits, k=rng.randrange(25))) for _ in range(400)]


def test_valid_spans_equal_a_plain_search(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in count_and_digest(find_personal_data(docs)).collect()}
    for i, text in enumerate(texts):
        expected = plain_spans(text)
        assert got[i].base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest(), text
        assert got[i].spans.startswith(",".join(expected))
        assert [got[i].n_email, got[i].n_ip, got[i].n_card, got[i].n_phone] == [
            sum(s.startswith(k) for s in expected) for k in PATTERNS
        ]


def test_trees_find_numbers_written_without_a_plus_and_spare_others(spark):
    # Invented numbers: phones with and without a plus, and part numbers.
    rng = random.Random(12)
    phone = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(10**4):04}"
    texts = {i: f"please call +1 {phone()} today" for i in range(400)}
    texts |= {i: f"part {rng.randrange(10**9, 10**10)} in stock" for i in range(400, 800)}
    texts |= {i: f"please call {phone()} today" for i in range(800, 808)}
    docs = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in texts.items()], SCHEMA)
    found = find_personal_data(docs).selectExpr("*", "size(spans) - size(valid) AS added").collect()
    assert all(r.added == (r.doc_id >= 800) for r in found)
    redacted = (
        find_personal_data(docs).join(docs.select("doc_id", "text"), "doc_id")
        .where("doc_id in (0, 400, 800)").selectExpr("doc_id", pii.redact("text", "spans") + " AS text")
    )
    assert {r.doc_id: r.text for r in redacted.collect()} == {
        0: "please call [phone] today", 400: texts[400], 800: "please call [likely_phone] today",
    }


def test_numbers_without_a_plus_are_found_however_many_they_are(spark):
    # Invented phone numbers, half of them without a plus, and part numbers.
    rng = random.Random(13)
    phone = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(10**4):04}"
    texts = [f"please call {'+1 ' * (i % 2)}{phone()} today" for i in range(800)]
    texts += [f"part {rng.randrange(10**9, 10**10)} in stock" for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(texts)], SCHEMA)
    found = find_personal_data(docs).selectExpr("doc_id", "size(spans) AS n").collect()
    assert all((r.n > 0) == (r.doc_id < 800) for r in found)


def test_missing_repeated_and_no_ids(spark):
    docs = spark.createDataFrame([(None, "a", "x", 1, "y")] * 2 + [(1, None, None, None, None)] * 2, SCHEMA)
    assert find_personal_data(docs).count() == 4
    assert find_personal_data(docs.limit(0)).collect() == []
