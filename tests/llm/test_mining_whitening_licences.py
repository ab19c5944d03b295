"""Hard negatives and whitening against brute force, and licence scans on small odd texts."""

import re

import numpy as np
import pytest

from postlake.llm import hard_negatives, licences, whitening

SCHEMA = "vec_id long, label int, embedding array<double>, x string, rank int"
ODD = [
    (900, 1, None), (901, 1, []), (902, 1, [float("nan")] * 6), (903, 1, [None] * 6), (904, 1, [float("inf")] * 6),
    (905, 1, [1e300] * 6), (906, None, [0.1] * 6), (907, 1, [0.5] * 3), (None, 1, [0.2] * 6),
]


@pytest.fixture(scope="module")
def vectors():
    """Rows with ties, copies and a zero vector."""
    rng = np.random.default_rng(3)
    base = np.round(rng.standard_normal((150, 6)), 1)
    return np.concatenate([base, base[:30], np.zeros((1, 6)), 0.3 * base[:40]])


@pytest.fixture(scope="module")
def labels(vectors):
    return np.where(np.arange(len(vectors)) % 3 == 0, 7, np.arange(len(vectors)) % 5)


@pytest.fixture(scope="module")
def embeddings(spark, vectors, labels):
    rows = [(i, int(labels[i]), v.tolist()) for i, v in enumerate(vectors)] + ODD
    return spark.createDataFrame([(*r, "old", 1) for r in rows], SCHEMA)


def mined(embeddings, **settings):
    found = hard_negatives.mine_hard_negatives(embeddings.where("vec_id % 10 = 0"), embeddings, **settings)
    return sorted(tuple(r) for r in found.collect())


@pytest.mark.parametrize("block", [hard_negatives.BLOCK, 250])
def test_hard_negatives_equal_brute_force(embeddings, vectors, labels, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "FIRST_DEPTH", 4)
    x = np.floor(256 * vectors).astype(int)
    want = []
    for i in range(0, len(x), 10):
        scores = x @ x[i]
        order = [j for j in np.lexsort((np.arange(len(x)), -scores)) if j != i]
        for p in [j for j in order if labels[j] == labels[i]][:4]:
            hard = [j for j in order if labels[j] != labels[i] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]]
            want += [(i, p, rank, j, scores[p], scores[j]) for rank, j in enumerate(hard[:6], 1)]
    assert len(want) > 300 and mined(embeddings, positives=4, negatives=6) == sorted(want)


def test_sorted_access_stops_early():
    rng = np.random.default_rng(1)
    vectors = np.floor(256 * rng.standard_normal((20_000, 3))).astype(np.int64)
    lists = hard_negatives.SortedLists(np.arange(20_000), np.zeros(20_000, int), vectors)
    anchor, scored = vectors[5], []

    class Counted(np.ndarray):
        def __getitem__(self, rows):
            scored.append(len(rows))
            return np.asarray(self)[rows]

    lists.vectors = vectors.view(Counted)
    low, high = np.array([hard_negatives.ANY.min]), np.array([hard_negatives.ANY.max])
    [(ids, scores)] = lists.best(anchor, np.ones(20_000, bool), low, high, 5)
    assert scores.tolist() == sorted(vectors @ anchor)[:-6:-1] and len(ids) == 5 and sum(scored) < 2_000


def test_hard_negatives_of_nothing(embeddings):
    assert mined(embeddings.limit(0)) == []
    assert mined(embeddings.where("label = 7")) == []


def whitened_by_brute_force(vectors, k=4):
    x = np.floor(256 * vectors)
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    return (x - fit.mean(axis=0)) @ directions[:, ::-1][:, :k] / np.sqrt(values[::-1][:k]), values[::-1][:k] / values.sum()


def test_whitening_equals_brute_force(embeddings, vectors):
    fitted = whitening.fit_whitening(embeddings)
    rows = {r["vec_id"]: r for r in whitening.whiten(embeddings, fitted).collect()}
    everything = np.concatenate([vectors, [[0.1] * 6, [0.2] * 6]])
    want, explained = whitened_by_brute_force(everything)
    got = np.array([rows[i]["whitened"] for i in [*range(len(vectors)), 906, None]])
    assert np.abs(got) == pytest.approx(np.abs(want), abs=1e-9) and set(rows) == {*range(len(vectors)), 906, None}
    assert fitted.explained == pytest.approx(explained) and fitted.identity_error < 1e-9
    distinct = np.unique(np.floor(256 * everything), axis=0).astype(int)
    away = len(distinct) * np.floor(256 * vectors).astype(int) - distinct.sum(axis=0)
    assert [rows[i]["deviation"] for i in range(len(vectors))] == (away**2).sum(axis=1).tolist()


@pytest.mark.parametrize("shape", ["equal deviations", "flat", "steep"])
def test_bidiagonalisation_of_hard_matrices(shape):
    rng = np.random.default_rng(2)
    left, right = (np.linalg.qr(rng.standard_normal((n, 12)))[0] for n in (300, 12))
    values = {"equal deviations": [5.0] * 4 + [1.0] * 8, "flat": [3.0, 2.0] + [0.0] * 10, "steep": 10.0 ** -np.arange(12)}[shape]
    matrix = left * values @ right.T

    def product(h, made):
        w = matrix @ h
        return (matrix @ made).T @ w, w @ w, matrix.T @ w

    found, directions = whitening.leading_directions(product, 12, 4)
    assert found == pytest.approx(np.array(values[:4]), abs=1e-9)
    assert directions.T @ directions == pytest.approx(np.eye(4), abs=1e-9)
    assert np.linalg.norm(matrix @ directions, axis=0) == pytest.approx(np.array(values[:4]), abs=1e-9)


def test_whitening_without_deviation(spark, embeddings):
    assert whitening.fit_whitening(embeddings.limit(0)) is None
    same = spark.createDataFrame([(1, [2.0, 1.0]), (1, [2.0, 1.0])], "vec_id long, embedding array<double>")
    fitted = whitening.fit_whitening(same)
    assert (fitted.n, fitted.identity_error) == (1, None)
    assert [(r["deviation"], r["whitened"]) for r in whitening.whiten(same, fitted).collect()] == [(0, [None, None])] * 2
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 1.0]) for i in range(9)], "vec_id long, embedding array<float>")
    fitted = whitening.fit_whitening(line)
    assert fitted.explained == pytest.approx([1, 0, 0]) and fitted.identity_error < 1e-9


@pytest.mark.parametrize(
    "text, names, restriction",
    [
        ("mit", ["mit"], 0.2),
        ("(mit or apache-2.0) and gpl-2.0-only with classpath-exception-2.0 */", ["mit", "apache", "gpl"], 0.35),
        ("mit or gpl-3.0 and cc-by-nc-4.0", ["mit", "gpl", "cc-by-nc"], 0.2),
        ("(mit or gpl-3.0) and cc-by-nc-4.0", ["mit", "gpl", "cc-by-nc"], 0.9),
        ("mit and (bsd-3-clause or (", ["mit", "bsd"], 0.2),
        ("((gpl-2.0+) or licenseref-own) and", ["gpl", "licenseref-own"], 0.7),
        ("mit\nor gpl", ["mit"], 0.2),
        ("mit) and gpl", ["mit"], 0.2),
        ("and mit", [], 0.0),
        ("", [], 0.0),
    ],
)
def test_licence_expressions(text, names, restriction):
    found, value = licences.evaluate(text)
    assert (found, value) == (names, pytest.approx(restriction))


def test_licence_scan_equals_search_for_words(spark):
    texts = [
        None, "", " .,! ", "MIT License", "mit-license MIT\nLicense, Apache  License; cc by-nc 4.0 Éapache license é",
        "the GNU General Public License", "a " * 50_000 + "Apache license", "mit licenses", "cc by cc by cc by",
        "x\n# SPDX-License-Identifier: MIT OR GPL-2.0-only\ny", "SPDX-License-Identifier:", "漢字 ΜIT License K",
    ]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, Notices string")
    rows = licences.scan_licences(docs).orderBy("doc_id").collect()
    assert [c.lower() for c in rows[0].asDict()] == ["doc_id", "text", "n_words", "notices", "restriction"]
    for text, row in zip(texts, rows, strict=True):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        want = sorted(
            (i, phrase)
            for phrase in [*licences.COMMON_NOTICES, *licences.MORE_NOTICES]
            for i in range(len(words))
            if words[i:i + len(phrase.split())] == phrase.split()
        )
        assert row["n_words"] == len(words)
        assert sorted((n["word"], n["phrase"]) for n in row["notices"] if n["phrase"] != licences.TAG) == want
    assert [(n["word"], n["label"]) for n in rows[9]["notices"]] == [(1, "mit"), (1, "gpl")]
    assert rows[9]["restriction"] == 0.2 and rows[10]["notices"] == [] and rows[5]["restriction"] == 0.7
    assert licences.scan_licences(docs.limit(0)).count() == 0
