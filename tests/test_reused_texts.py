import random
import re

from granary.plans.reused_texts import TEXT_COLUMNS, group_reused_texts, rarest_phrases


def plain_groups(rows):
    """All pairs compared, column by column."""
    found = set()
    for place, column in enumerate(TEXT_COLUMNS, 1):
        phrases = {}
        for row in rows:
            words = [w.lower() for w in re.findall(r"[^\W_]+", row[place] or "")]
            if words:
                phrases[row[0]] = {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))}
        group = {key: {key} for key in phrases}
        for a in phrases:
            for b in phrases:
                if len(phrases[a] & phrases[b]) * 5 >= 4 * len(phrases[a] | phrases[b]) and group[a] is not group[b]:
                    group[a] |= group[b]
                    for key in group[b]:
                        group[key] = group[a]
        found |= {(column, k, min(g), len(g)) for k, g in group.items() if len(g) > 1}
    return found


def changed(rng, words, times):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"new{rng.randrange(99)}"
    return " ".join(words)


def test_equals_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    bases = [[f"w{rng.randrange(40)}" for _ in range(n)] for n in (1, 2, 3, 4, 9, 30, 30, 60, 120)]
    rows = [
        (f"{i:04x}", *(rng.choice([None, "", "?!", changed(rng, b, rng.randrange(1 + len(b) // 10))]) if i % 9 == 0
                       else changed(rng, b, rng.randrange(1 + len(b) // 8)) for b in rng.choices(bases, k=4)))
        for i in range(160)
    ]
    rows += [("fff0", "Ёлка, ЁЛКА — ёлка", None, None, None), ("fff1", "ёлка ёлка ёлка", None, None, None)]
    table = spark.createDataFrame(rows, ["hub_grant_request_hk", *TEXT_COLUMNS])
    got = [tuple(r) for r in group_reused_texts(table).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_groups(rows)


def test_near_copies_of_a_template_meet_their_leader_only(spark):
    """Pairs grow with the number of copies, not with its square."""
    from granary.plans import reused_texts

    rng = random.Random(2)
    template = [f"t{i}" for i in range(100)]
    rows = [(f"{i:04x}", changed(rng, template, 1), None, None, None) for i in range(300)]
    table = spark.createDataFrame(rows, "hub_grant_request_hk string, description string, goal string, tasks string, soc_signif string")
    compared = []
    alike = reused_texts.alike

    def counted(pairs, texts):
        compared.append(pairs.count())
        return alike(pairs, texts)

    reused_texts.alike = counted
    try:
        got = group_reused_texts(table).collect()
    finally:
        reused_texts.alike = alike
    assert len(got) == 300 and {r.group_size for r in got} == {300}
    assert sum(compared) < 300 * 40


def test_no_texts(spark):
    table = spark.createDataFrame([("a", None, None, None, None)], "hub_grant_request_hk string, description string, goal string, tasks string, soc_signif string")
    assert group_reused_texts(table).collect() == []
    assert rarest_phrases(spark.createDataFrame([], "node string, size int, text_column string, phrases array<long>")).collect() == []
