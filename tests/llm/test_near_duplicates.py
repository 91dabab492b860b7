"""Near-duplicate texts and connected components against comparing every pair."""

import random
import re
from itertools import combinations

from claimsight.llm import jobs, near_duplicates
from claimsight.llm.components import connected_components


def shingle_set(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(n, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()


def smallest(nodes, links):
    """Each node's smallest reachable node."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def plain(texts, n):
    sets = {d: shingle_set(t, n) for d, t in texts.items()}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 0.8 <= len(sets[b]) / len(sets[a]) <= 1.25
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    return smallest(texts, links), {d: len(s) for d, s in sets.items()}


def test_groups_of_edited_copies(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = {0: None, 1: "", 2: " \n", 3: "one", 4: "ONE ", 5: "one two", 6: "ein Wort é"}
    for base in range(25):
        words = rng.choices(vocabulary, k=rng.randint(5, 300))
        for _ in range(rng.randint(1, 12)):
            copy = [rng.choice(vocabulary) if rng.random() < 0.03 else w for w in words]
            texts[len(texts)] = " ".join(copy)
            if rng.random() < 0.3:
                texts[len(texts)] = " ".join(copy).upper()
    docs = spark.createDataFrame([(d, t, "x") for d, t in texts.items()], "doc_id long, text string, node string")
    for n in (2, 5):
        least, sizes = plain(texts, n)
        rows = near_duplicates.summary(docs, shingle=n).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
            d: (sizes[d], least[d], least[d] == d) for d in texts}
    rows = near_duplicates.group(docs).collect()
    assert {r.doc_id: tuple(r.copies) for r in rows} == {d: (least[d], least[d] == d) for d in texts}


def test_repeated_and_missing_keys_and_empty_table(spark):
    rows = [(None, "a b c"), (7, "a b c"), (7, "a b c"), (9, "A B C"), (None, "alone"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates.group(docs).collect()
    assert sorted((str(r.doc_id), str(r.copies.component_id), r.copies.kept) for r in got) == [
        ("7", "7", True), ("7", "7", True), ("9", "7", False), ("None", "7", False), ("None", "None", True), ("None", "None", True)]
    assert near_duplicates.group(docs.limit(0)).count() == 0


def test_tables(spark, small_dir):
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    least, sizes = plain(texts, 2)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jobs.text_copies(spark, small_dir).collect()}
    assert got == {d: (sizes[d], least[d]) for d in texts} and len(set(least.values())) < len(texts)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 180)] + [(200, 201), (201, 200), (5, 5), (300, 300)]
    nodes = {n for link in links for n in link} - {300}
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    least = smallest(nodes, [x for x in links if 300 not in x])
    assert set(found) == nodes
    assert len({(found[n], least[n]) for n in nodes}) == len(set(found.values())) == 3


def test_edges_join_known_components(spark):
    table = lambda rows: spark.createDataFrame(rows, "a long, b long")
    known = connected_components(table([(1, 2), (3, 4), (5, 6)]))
    found = {r.node: r.component for r in connected_components(table([(2, 3), (6, 7), (8, 9)]), known).collect()}
    assert len({found[n] for n in (1, 2, 3, 4)}) == len({found[n] for n in (5, 6, 7)}) == 1
    assert set(found) == set(range(1, 10)) and len(set(found.values())) == 3


def test_pairs_grow_with_a_group_of_near_copies(spark, monkeypatch):
    """Copies of one text with other edits each: most pairs are links, but not all, and none has all."""
    rng = random.Random(9)
    base = [f"w{i}" for i in range(200)]
    counts, confirm = [], near_duplicates._confirmed
    monkeypatch.setattr(near_duplicates, "_confirmed", lambda pairs, *more: counts.append(pairs.count()) or confirm(pairs, *more))
    for copies in (100, 500):
        counts.clear()
        texts = {d: " ".join(f"x{rng.random()}" if rng.random() < 0.02 else w for w in base) for d in range(copies)}
        docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(8)
        least, _ = plain(texts, 2)
        assert {r.doc_id: r.component_id for r in near_duplicates.summary(docs, shingle=2).collect()} == least
        assert sum(counts) < 25 * copies


def test_texts_apart_from_a_large_group_are_compared_with_few(spark, monkeypatch):
    """Many texts were edited too much to be linked with the text they come from, and still resemble all of the group."""
    rng = random.Random(4)
    base = [f"w{i}" for i in range(150)]
    counts, confirm = [], near_duplicates._confirmed
    monkeypatch.setattr(near_duplicates, "_confirmed", lambda pairs, *more: counts.append(pairs.count()) or confirm(pairs, *more))
    texts = {0: " ".join(base)}
    for d in range(1, 600):
        rate = rng.uniform(0, 0.12)
        texts[d] = " ".join(f"x{rng.random()}" if rng.random() < rate else w for w in base)
    for d in range(600, 620):  # linked with one text that is itself apart
        texts[d] = texts[d - 300] + " end"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(8)
    least, _ = plain(texts, 2)
    assert sum(d == first for d, first in least.items()) > 100
    assert {r.doc_id: r.component_id for r in near_duplicates.summary(docs, shingle=2).collect()} == least
    assert sum(counts) < 20 * len(texts)
