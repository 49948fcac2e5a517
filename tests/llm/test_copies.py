"""Exact and near duplicates against brute-force versions over small made-up documents."""

import hashlib
import random
import re
from collections import Counter

import pytest

from palletwise.llm import components, copies, near_copies

SCHEMA = "doc_id long, text string, keep_id string, component_id int"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)


def made_up_documents():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6)))
    rows, base = [], [[word() for _ in range(120)] for _ in range(6)]
    for i in range(90):
        text = list(base[i % 6])
        for _ in range(rng.choice([0, 0, 1, 2, 4, 8])):
            text[rng.randrange(len(text))] = word()
        rows.append((i, rng.choice([" ", "\n"]).join(text)))
    odd = [None, "", " \n", "one two", "ONE  two", "a b c d e", "É x", "é x", "w " * 60000, rows[3][1], rows[3][1].upper()]
    return rows + [(100 + i, t) for i, t in enumerate(odd)] + [(None, rows[3][1]), (5, rows[5][1])]


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def brute_components(rows, percent):
    sets = {}
    for i, t in rows:
        sets.setdefault(i, []).append(shingles(t))
    root = {i: i for i in sets if i is not None}
    find = lambda i: i if root[i] == i else find(root[i])
    for a in root:
        for b in root:
            if a < b and any(100 * len(x & y) >= percent * len(x | y) and x and y for x in sets[a] for y in sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in root}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_copies_match_all_pairs(spark, percent):
    rows = made_up_documents()
    got = near_copies.near_copies(frame(spark, rows), percent=percent).collect()
    assert len(got) == len(rows)
    want = brute_components(rows, percent)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    sizes = Counter((i, len(shingles(t))) for i, t in rows)
    assert Counter((r.doc_id, r.n_shingles) for r in got) == sizes


def test_chains_of_edits_around_a_hub_lose_no_link(spark):
    """Made-up families: copies of copies drift away from the first text until only neighbours are alike."""
    rng = random.Random(11)
    rows, word = [], lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    for family in range(4):
        text = [word() for _ in range(100)]
        versions = [text]
        for i in range(40):
            text = list(rng.choice(versions[-12:]))
            for _ in range(rng.choice([1, 1, 2, 3])):
                at = rng.randrange(100 - 3)
                text[at:at + rng.choice([0, 1, 2])] = [word()]
            versions.append(text)
        rows += [(family * 100 + i, " ".join(v)) for i, v in enumerate(versions)]
    got = near_copies.near_copies(frame(spark, rows), percent=85).collect()
    want = brute_components(rows, 85)
    assert {r.doc_id: r.component_id for r in got} == want
    assert 4 < len(set(want.values())) < len(rows)


def test_pipeline_drops_copies_from_four_fifths_on(spark):
    import corpus_pipeline

    text = [f"w{k}" for k in range(104)]  # 100 shingles; a changed word in the middle replaces 5 of them
    near, far = (" ".join("changed" if k in at else w for k, w in enumerate(text)) for at in ([30, 60], [20, 40, 60]))
    left = corpus_pipeline.drop_near_copies(spark, frame(spark, [(1, " ".join(text)), (2, near), (3, far)]), "").collect()
    assert sorted(r.doc_id for r in left) == [1, 3]  # similarities 90 / 110 and 85 / 115
    assert all((1 - (p / 100) ** near_copies.ROWS) ** near_copies._bands(p) <= near_copies.MISSED for p in (80, 85, 95))


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_exact_copies(spark, keep):
    rows = made_up_documents()
    got = copies.exact_copies(frame(spark, rows), keep=keep).collect()
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    pick = {"largest": max, "smallest": min}[keep]
    want = Counter()
    for t, ids in groups.items():
        best = pick([i for i in ids if i is not None], default=None)
        want.update((i, best, len(ids), i == best, hashlib.sha256(t.encode()).hexdigest()) for i in ids)
    assert Counter(map(tuple, got)) == want


def test_dropping_copies_leaves_one_row_of_each_text(spark):
    rows = made_up_documents()
    rows += rows[:4]
    left = copies.drop_copies(frame(spark, rows)).collect()
    assert Counter(r.text or "" for r in left) == Counter({t or "": 1 for _, t in rows})
    assert left[0].keep_id == "x"


def test_empty_tables(spark):
    none = frame(spark, [])
    assert near_copies.near_copies(none).collect() == []
    assert copies.exact_copies(none).collect() == []
    assert copies.drop_copies(none).collect() == []


def test_components_of_a_long_chain_and_a_cycle(spark):
    links = [(i, i + 1) for i in range(40)] + [(101, 102), (102, 103), (103, 101), (7, 7)]
    got = components.connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {**{i: 0 for i in range(1, 41)}, 102: 101, 103: 101}
