"""Whitening, centroid clusters and licence scans, against plain computations."""

import hashlib
import random
import re

import numpy as np
import pytest

from postbook.llm.centroids import CentroidSearch, centroid_clusters
from postbook.llm.license_scan import LicenseScanner, SuffixAutomaton, licenses
from postbook.llm.license_texts import NOTICES
from postbook.llm.whitening import whitened_vectors


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, index string, x int")


def test_centroid_search_equals_full_comparison():
    random_numbers = np.random.default_rng(3)
    for spread in (2, 300):
        centroids = random_numbers.integers(-spread, spread, (17, 8))
        x = random_numbers.integers(-spread, spread, (3000, 8))
        distances = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        chosen, best = CentroidSearch(centroids).nearest(x)
        assert (chosen == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def test_clusters_equal_plain_rounds(spark):
    pick = np.random.default_rng(5)
    good = {i: (pick.normal(i % 3, 0.3, 4)).tolist() for i in range(200)}
    good[200] = good[0]
    rows = [(i, v, "a", 1) for i, v in good.items()]
    odd = [(300, None, "a", 1), (301, [1.0, None, 1.0, 1.0], "a", 1), (302, [float("nan")] * 4, "a", 1), (303, [1.0], "a", 1)]
    found = centroid_clusters(_vectors(spark, rows + odd).repartition(5), size=4, clusters=7, rounds=5).collect()

    x = {i: np.floor(256 * np.array(v)).astype(int) for i, v in good.items()}
    centroids = [x[i] for i in sorted(x, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:7]]

    def nearest(v):
        return min((int(((v - c) ** 2).sum()), n) for n, c in enumerate(centroids))

    for _ in range(5):
        chosen = {i: nearest(v)[1] for i, v in x.items()}
        for n in range(7):
            members = [x[i] for i in x if chosen[i] == n]
            if members:
                centroids[n] = np.sum(members, axis=0) // len(members)
    assert {(r.vec_id, r.cluster, r.distance) for r in found} == {(i, nearest(v)[1], nearest(v)[0]) for i, v in x.items()}
    assert all(r.centroid == centroids[r.cluster].tolist() for r in found)
    assert {r.inertia for r in found} == {sum(nearest(v)[0] for v in x.values())}
    assert centroid_clusters(_vectors(spark, []), size=4).count() == 0
    few = centroid_clusters(_vectors(spark, rows[:2] + rows[:1]), size=4).collect()
    assert sorted((r.vec_id, r.distance) for r in few) == [(0, 0), (0, 0), (1, 0)]


def test_whitening_equals_eigendecomposition(spark):
    pick = np.random.default_rng(7)
    good = (pick.normal(0, 1, (300, 6)) * [5, 4, 3, 2, 1, 0.5] @ pick.normal(0, 1, (6, 6))).tolist()
    rows = [(i, v, "a", 1) for i, v in enumerate(good)] + [(900 + i, good[0], "copy", 1) for i in range(40)]
    odd = [(1000, None, None, 1), (1001, [float("inf")] * 6, None, 1), (1002, [None] * 6, None, 1), (1003, [], None, 1), (1004, [2.0, 3.0], None, 1)]
    found = {r.vec_id: r for r in whitened_vectors(_vectors(spark, rows + odd).repartition(4), 4).collect()}
    x = np.floor(256 * np.array(good)).astype(int)
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    whitened = np.array([found[i].whitening.whitened for i in range(n)])
    assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-6)
    assert np.allclose(whitened.T @ whitened / n, np.eye(4), atol=1e-8)
    assert [found[i].whitening.deviation for i in range(n)] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert found[0].whitening.explained == pytest.approx((values[:-5:-1] / values.sum()).tolist())
    assert found[900].whitening.whitened == pytest.approx(found[0].whitening.whitened) and found[0].whitening.n == n
    assert found[0].whitening.identity_error < 1e-8 and found[900]["index"] == "copy"
    assert set(found) == {*range(n), *range(900, 940), 1003, 1004}
    assert found[1003].whitening is None and found[1004].whitening.whitened == [None, None]
    assert whitened_vectors(_vectors(spark, [])).count() == 0
    huge = whitened_vectors(_vectors(spark, [(1, [1e300, 0.0], "", 1), (2, [-1e300, 0.0], "", 1)])).first().whitening
    assert huge.n == 2 and huge.deviation is None and huge.whitened[1] is None


def test_automaton_gives_matching_statistics():
    pick = random.Random(1)
    wordings = [[pick.randrange(3) for _ in range(pick.randrange(1, 14))] for _ in range(6)]
    automaton = SuffixAutomaton(wordings)
    text = [pick.randrange(4) for _ in range(400)]
    for end, (state, length) in enumerate(automaton.matches(text), 1):
        def places(size):
            run = text[end - size : end]
            return {(n, i + size) for n, w in enumerate(wordings) for i in range(len(w) - size + 1) if w[i : i + size] == run}

        assert length == max(size for size in range(min(end, 14) + 1) if not size or places(size))
        if length:
            assert len(automaton.ends[state]) == len(places(length)) and set(automaton.ends[state]) == places(length)


def test_licenses_match_plain_search(spark):
    pick = random.Random(2)
    words = ["mit", "MIT", "license", "License", "apache", "general", "public", "é", "x1", "the", "under"]
    texts = [pick.choice(["", " ", "-"]).join(pick.choice(words) + pick.choice([" ", "\n", ", "]) for _ in range(pick.randrange(40))) for _ in range(300)]
    texts += [None, "", "mit", "license mit", "mit\0license", "MIT License " * 20_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").select("id", licenses("text").alias("found")).collect()
    phrases = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
    for row in rows:
        parts = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), texts[row.id] or ""))
        places = sorted((i, label) for label, p in phrases.items() for i in range(len(parts)) if parts[i : i + len(p)] == p)
        assert row.found.n_words == len(parts)
        assert [(p.start, p.label) for p in row.found.places] == places
        assert row.found.score == 1 if places else 0 <= row.found.score <= 1


def test_changed_notices_are_found(prose):
    scanner = LicenseScanner()
    for label, texts in NOTICES.items():
        for text in texts:
            (count, _, spans, score), = scanner.scan([f"{prose(1, 50)} {text} {prose(2, 50)}"])
            assert (label, 50, count - 50, 1.0) in spans and score == 1
    notice = NOTICES["isc"][0].split()
    notice[9] = "made-up words here"
    (_, places, spans, score), = scanner.scan([" ".join(notice)])
    assert not places and [s[0] for s in spans] == ["isc"] and 0.7 < score < 1
    (_, _, spans, score), = scanner.scan([prose(4, 2000)])
    assert not spans and score < 0.5
