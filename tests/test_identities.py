"""Organisations found by number and name against comparing every pair of texts."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from granary.jobs.identities import link_partners
from granary.operators.near_strings import near_strings
from granary.sources.tables import read_table


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_near_strings_equal_comparing_all_pairs(spark):
    rng = random.Random(5)
    texts = ["", "a", "ab", "ЁЖ", "😀b"] + ["".join(rng.choices("ab", k=n)) for n in range(3, 16) for _ in range(4)]
    for _ in range(60):
        text = "common beginning " * rng.randint(0, 2) + "".join(rng.choices("abcdef ", k=rng.randint(5, 20)))
        texts.append(text)
        for _ in range(3):
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice(["", "x", text[at] + "y"]) + text[at + 1:]
            texts.append(text)
    rng.shuffle(texts)
    left, right = texts[::2], texts[1::2]
    table = lambda values: spark.createDataFrame([(v,) for v in [*values, None, values[0]]], "text string")
    found = sorted(map(tuple, near_strings(table(left), table(right)).collect()))
    assert found == sorted({(a, b, d) for a in left for b in right if (d := distance(a, b)) <= 2})
    assert len(found) > 100


def test_near_strings_gather_no_pieces_of_texts_on_the_driver(spark):
    texts = spark.createDataFrame([("short",), ("a text of some length",)], "text string")
    plan = near_strings(texts, texts)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def plain(text):
    upper = (text or "").upper().replace("Ё", "Е")
    return re.sub(r"[\W_]+", " ", upper).strip()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identities_equal_comparing_every_record(spark, data_root, scratch, folder):
    applications, partners, registry = (
        read_table(spark, f"{data_root}/{folder}", t) for t in ("grant_applications", "partner_lists", "registry_entries")
    )
    found = link_partners(applications, partners, registry, scratch).collect()
    records, numbers = set(), set()
    for r in registry.select("data.inn", "data.name.*", "data.address.value").collect():
        numbers.add(r.inn)
        records |= {(r.inn, plain(n), plain(r.value)) for n in (r.short_with_opf, r.full_with_opf) if plain(n) and r.inn}
    typed = {("APPLICANT", *r) for r in applications.select("org", "inn", "address").collect()}
    typed |= {("PARTNER", *r) for r in partners.select("partner_name", "partner_inn", "partner_address").collect()}
    expected = set()
    for role, name, inn, address in typed:
        edits = defaultdict(lambda: 9)
        for number, known_as, at in records:
            if not plain(name) or abs(len(known_as) - len(plain(name))) > 2:
                continue
            if plain(address) and at and distance(at, plain(address)) > 2:
                continue
            if (d := distance(known_as, plain(name))) <= 2:
                edits[number] = min(edits[number], d)
        nearest = [n for n, d in edits.items() if d == min(edits.values())]
        by_number = inn.strip() if inn and inn.strip() in numbers else None
        by_name = nearest[0] if len(nearest) == 1 else None
        expected.add((role, name, inn, address, by_number, len(edits), by_name, by_number or by_name))
    assert len(found) == len(expected)
    assert set(map(tuple, found)) == expected

    resolved = {tuple(r)[1:4]: r.resolved_inn for r in found if r.role_code == "PARTNER"}
    known = {r.req_num.strip() for r in applications.select("req_num").collect() if r.req_num}
    links, unlinked = set(), 0
    for r in partners.collect():
        number, inn = (r.req_num or "").strip(), resolved[r.partner_name, r.partner_inn, r.partner_address]
        if number and number in known and inn:
            links.add((number, inn))
        else:
            unlinked += 1
    stored = spark.read.parquet(f"{scratch}/link_grant_request_organization")
    assert stored.count() == len(links) > 0
    assert spark.read.parquet(f"{scratch}/unlinked_partners").count() == unlinked
    precision = spark.read.parquet(f"{scratch}/name_precision").agg(F.min("precision")).first()[0]
    assert precision > 0.9
    link_partners(applications, partners, registry, scratch)
    assert spark.read.parquet(f"{scratch}/link_grant_request_organization").count() == len(links)
