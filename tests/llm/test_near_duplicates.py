"""Near-duplicate groups against a comparison of all pairs."""

import random

import numpy as np
import pytest

from postbook.llm import near_vectors as near_vectors_module
from postbook.llm.near_dedup import drop_near_duplicates, near_duplicates
from postbook.llm.near_vectors import near_vectors


def components(items, linked):
    root = {i: i for i in items}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in items:
        for b in items:
            if a < b and linked(a, b):
                one, other = sorted((find(a), find(b)))
                root[other] = one
    return {i: find(i) for i in items}


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1)))}


def test_documents_match_all_pairs(spark, prose):
    """A group whose members drift apart step by step, exact copies, short and unrelated texts."""
    pick = random.Random(5)
    texts, chain = {}, prose(1, 120).split()
    for i in range(40):
        texts[i] = " ".join(chain)
        chain[pick.randrange(120)] = f"new{i}"
    base = prose(2, 100).split()
    for i in range(40, 100):
        copy = list(base)
        for _ in range(pick.randrange(9)):
            copy[pick.randrange(100)] = f"edit{pick.randrange(10**6)}"
        texts[i] = " ".join(copy)
    texts |= {100 + i: prose(100 + i, 30) for i in range(20)} | {130: "one two", 131: "ONE  two", 132: "", 133: None}
    sets = {i: shingle_set(text, 4) for i, text in texts.items()}
    expected = components(texts, lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    rows = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 4).collect()
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_odd_rows_and_empty_table(odd_docs):
    assert near_duplicates(odd_docs).count() == odd_docs.count()
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 6]  # 0: the row without an id
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_vectors_match_all_pairs(spark):
    """A fan of vectors far wider than the threshold, equal and scaled vectors, and unusable ones."""
    random_rows = np.random.RandomState(0).normal(size=(40, 3)).tolist()
    rows = {i: v for i, v in enumerate(random_rows)} | {100 + i: [1.0, 0.02 * i, 0.0] for i in range(60)}
    rows |= {200: [1.0, 0.0, 0.0], 201: [2.0, 0.0, 0.0]}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows.items()}
    linked = lambda a, b: unit[a] @ unit[b] >= 0.9
    bad = {300: None, 301: [0.0, 0.0, 0.0], 302: [float("nan"), 1.0, 1.0], 303: [1.0, None, 1.0], 304: [1.0, 2.0], 305: []}
    expected = {i: (sum(linked(i, j) for j in rows if j != i), c) for i, c in components(rows, linked).items()}
    expected |= {i: (0, i) for i in bad}
    found = near_vectors(spark.createDataFrame(list((rows | bad).items()), "vec_id long, embedding array<double>"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == expected


def around(centre, cosine, count, seed):
    """Distinct unit vectors at a given cosine from a centre."""
    sides = np.random.RandomState(seed).normal(size=(count, len(centre)))
    sides -= np.outer(sides @ centre, centre)
    return cosine * centre + np.sqrt(1 - cosine**2) * sides / np.linalg.norm(sides, axis=1, keepdims=True)


@pytest.mark.parametrize("compared", [near_vectors_module.AUDITED, 40])
def test_tight_groups_near_each_other_are_one_component(spark, monkeypatch, compared):
    """Each group alone fills the neighbour lists of its members; links across are weaker."""
    monkeypatch.setattr(near_vectors_module, "AUDITED", compared)
    one, other = np.eye(32)[0], 0.93 * np.eye(32)[0] + np.sqrt(1 - 0.93**2) * np.eye(32)[1]
    vectors = np.concatenate([around(one, 0.998, 60, 1), around(other, 0.998, 60, 2)])
    links = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    assert links.min() > 60
    found = near_vectors(spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == {i: (n, 0) for i, n in enumerate(links)}


def test_a_large_group_does_not_hide_missed_pairs(spark, monkeypatch):
    """Half of the vectors are near copies of one; the others are pairs just above the threshold."""
    monkeypatch.setattr(near_vectors_module, "AUDITED", 1000)
    centres = np.random.RandomState(3).normal(size=(1000, 32))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    partners = np.concatenate([around(centre, 0.902, 1, i) for i, centre in enumerate(centres)])
    vectors = np.concatenate([centres, partners, around(np.eye(32)[0], 0.998, 2000, 4)])
    found = near_vectors(spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"))
    component = {r.vec_id: r.component_id for r in found.collect()}
    assert sum(component[i] == component[1000 + i] for i in range(1000)) >= 995
    assert len({component[i] for i in range(2000, 4000)}) == 1


def test_vectors_of_every_length_are_compared(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [1.0, 0.1, 0.0]), (3, [1.0, 0.0, 0.1]), (4, [1.0, 0.0]), (5, [1.0, 0.0]), (6, [1.0, 0.1]), (7, [0.0, 1.0])]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (2, 4), 5: (2, 4), 6: (2, 4), 7: (0, 7)}


def test_descent_runs_on_small_tables_and_links_with_nothing_in_empty_ones(spark, monkeypatch):
    rounds = []
    better = near_vectors_module._better_neighbours
    monkeypatch.setattr(near_vectors_module, "_better_neighbours", lambda *given: rounds.append(1) or better(*given))
    rows = [(i // 2, [1.0 * i, 1.0, 0.0]) for i in range(20)]  # every vec_id twice
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = near_vectors(frame)
    assert rounds and found.count() == 20
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, near_vectors(frame, exact=True).collect()))
    assert near_vectors(frame.limit(0)).count() == 0
