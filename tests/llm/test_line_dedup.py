import itertools
import random
from collections import defaultdict

import pytest

from granary.llm.line_dedup import remove_boilerplate
from granary.llm.simhash import fingerprint

SCHEMA = "doc_id long, text string, source string, line string, n_removed string, row int"


def plain_clean(rows, min_sites, may_empty):
    """The stated rule with exact counts: lines on many sites and in many different documents."""
    lines = {r[0]: {x.strip(" \t\r") for x in (r[1] or "").split("\n") if x.strip()} for r in rows}
    site = {r[0]: r[2] or "" for r in rows}

    prints = {r[0]: fingerprint(r[1], 4) % 2**64 for r in rows}
    group = {i: i for i in lines}
    for a, b in itertools.combinations(lines, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
            gone, stays = group[a], group[b]
            group = {i: stays if g == gone else g for i, g in group.items()}

    def widespread(voter):
        voters = defaultdict(set)
        for i, own in lines.items():
            for x in own:
                voters[x].add(voter[i])
        return {x for x, v in voters.items() if len(v) >= min_sites}

    found = widespread(site) & widespread(group)
    cleaned = {}
    for i, text, *_ in rows:
        kept = [x for x in (text or "").split("\n") if x.strip(" \t\r") not in found]
        cleaned[i] = "\n".join(kept) if text and (may_empty or any(x.strip() for x in kept)) else text
    return cleaned


def made_rows():
    """Invented pages: own sentences, shared footers, and one page copied to many sites."""
    rng = random.Random(8)
    sentence = lambda: " ".join(str(rng.randrange(10**6)) for _ in range(rng.randrange(3, 12)))
    footers = [sentence()[:20] for _ in range(12)]
    copied = [sentence() for _ in range(6)]
    rows = []
    for i in range(400):
        site = f"s{rng.randrange(15)}"
        if i % 5 == 0:
            own = [*copied]
            own[rng.randrange(6)] = sentence()
        else:
            own = [sentence() for _ in range(rng.randrange(2, 9))]
        k = rng.randrange(12)
        if rng.random() < 0.1 * k:
            own.insert(rng.randrange(len(own)), footers[k] + rng.choice(["", " ", "\r"]))
        rows.append((i, "\n".join(own), site, "x", "y", 1))
    return rows + [(400, footers[11], "s1", "x", "y", 1), (401, None, None, None, None, None),
                   (402, "", "s2", "x", "y", 1), (403, "\n\n " + footers[11] + "\n\nown line of this page", None, "x", "y", 1)]


@pytest.mark.parametrize("may_empty", [True, False])
def test_equals_exact_counting(spark, may_empty):
    rows = made_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = remove_boilerplate(docs, may_empty=may_empty)
    assert got.columns == [*(c for c in docs.columns if c != "n_removed"), "n_removed"]
    found = got.collect()
    expected = plain_clean(rows, 5, may_empty)
    assert {r.doc_id: r.text for r in found} == expected
    assert sum(r.n_removed > 0 for r in found) > 30
    texts = {r[0]: r[1] for r in rows}
    assert all((r.n_removed > 0) == (r.text != texts[r.doc_id]) for r in found)


def test_rows_without_id_repeated_rows_and_no_rows(spark):
    rows = [(None, f"footer\nown {i} words here to stay", f"s{i}", "x", "y", 1) for i in range(8)]
    rows += [(7, "footer\nseven and more words", "s1", "x", "y", 1)] * 2
    got = remove_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 10 and all("footer" not in r.text for r in got)
    assert remove_boilerplate(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_missing_site_counts_as_one(spark):
    sites = ["a", "b", "c", "d", None]
    rows = [(i, f"footer\nown {i} words of page {i * 7}", s, "x", "y", 1) for i, s in enumerate(sites)]
    got = remove_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all("footer" not in r.text for r in got)


def test_a_long_notice_goes_from_short_pages_but_copies_stay_whole(spark):
    # Invented pages: a notice of 60 words above 30 own ones, and one article on many sites.
    rng = random.Random(9)
    some = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    notice, article = some(60), f"{some(400)}\n{some(500)}"
    own = {i: some(30) for i in range(40)}
    rows = [(i, f"{notice}\n{text}", f"s{i}", "x", "y", 1) for i, text in own.items()]
    copies = {i: f"{article}\ncopy {i // 2}" for i in range(40, 60)}
    rows += [(i, text, f"s{i}", "x", "y", 1) for i, text in copies.items()]
    got = {r.doc_id: r.text for r in remove_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == own | copies
