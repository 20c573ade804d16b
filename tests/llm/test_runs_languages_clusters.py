"""Periodic runs and clusters against brute force, languages against held-out texts.

All texts and vectors here are made up for the tests.
"""

import hashlib
import math
import random

import numpy as np
import pytest

from linkrank.llm import centroids, languages, periods


def runs_by_definition(words, shortest, times):
    """Every stretch that keeps a period as long as possible, with its smallest period only."""
    found = []
    for period in range(1, len(words) // times + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(shortest, times * period):
                found.append((at, length, period))
            at = end + 1
    inside = lambda a, b: b[0] <= a[0] and a[0] + a[1] <= b[0] + b[1] and b[2] < a[2]
    return sorted((r for r in found if not any(inside(r, o) for o in found)), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def periodic_text(seed):
    draw = random.Random(seed)
    words = []
    for _ in range(draw.randrange(1, 7)):
        block = [draw.choice("abc") + "x" * draw.randrange(2) for _ in range(draw.randrange(1, 40))]
        words += (block * draw.randrange(1, 9))[: draw.randrange(1, 300)]
    return draw.choice([" ", "\n", " \t "]).join(words)


RUN_TEXTS = [
    None, "", " \t\n", "one", "a " * 23, "a " * 24, " a" * 5000, "a b " * 12 + "a", "é ü x\u0085y " * 30,
    *map(periodic_text, range(300)),
]


@pytest.mark.parametrize("shortest, times", [(24, 3), (2, 3), (7, 4), (100, 3)])
def test_runs_equal_their_definition(spark, shortest, times):
    rows = [(i, text, "kept") for i, text in enumerate(RUN_TEXTS)] + [(8, RUN_TEXTS[8], "again"), (None, "a " * 30, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = periods.find_periodic_runs(docs, shortest=shortest, times=times).collect()
    assert len(found) == len(rows)
    for row in found:
        words = ((RUN_TEXTS[row.doc_id] or "") if row.doc_id is not None else "a " * 30).encode().split()
        words = [w.decode() for w in words]
        if len(words) > 1000:
            assert [tuple(r) for r in row.runs] == [(0, len(words), 1)]
            continue
        expected = runs_by_definition(words, shortest, times)
        assert row.n_words == len(words)
        assert [tuple(r) for r in row.runs] == expected
        assert row.collapsed == collapsed(words, expected)


def test_no_documents_give_no_runs(spark):
    assert periods.find_periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def clusters_by_definition(vectors, count, rounds, seed):
    order = sorted(vectors, key=lambda k: hashlib.sha256(f"{seed}:{k}".encode()).hexdigest())
    places = [vectors[k] for k in order[:count]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, p)), k) for k, p in enumerate(places))
    for _ in range(rounds):
        cluster = {k: nearest(v)[1] for k, v in vectors.items()}
        for number in range(len(places)):
            if members := [vectors[k] for k in vectors if cluster[k] == number]:
                places[number] = [sum(part) // len(members) for part in zip(*members)]
    return {k: nearest(v) for k, v in vectors.items()}, places


@pytest.mark.parametrize("clusters, spread", [(1, 1.0), (7, 0.02), (12, 3.0), (500, 1.0)])
def test_clusters_equal_plain_search(spark, clusters, spread):
    draw = random.Random(clusters)
    given = {k: [draw.gauss(0, spread) for _ in range(5)] for k in range(150)}
    given |= {200: given[3], 201: [0.0] * 5, 202: [1e4] * 5}
    odd = {300: None, 301: [1.0] * 4, 302: [1.0] * 4 + [None], 303: [math.nan] * 5, 304: [math.inf] * 5, 305: []}
    table = spark.createDataFrame(
        [(k, v, k) for k, v in (given | odd).items()], "vec_id long, embedding array<double>, cluster long"
    ).repartition(4)
    found, places = centroids.cluster_vectors(table, size=5, clusters=clusters, rounds=3, seed=2)
    whole = {k: [math.floor(256 * x) for x in v] for k, v in given.items()}
    expected, expected_places = clusters_by_definition(whole, clusters, 3, 2)
    assert places.tolist() == expected_places
    assert {r.id: (r.distance, r.cluster) for r in found.collect()} == expected


def test_far_and_equal_vectors_find_the_first_nearest_centroid():
    edge = centroids.LARGEST
    places = np.array([[edge] * 64, [-edge] * 64, [0] * 64, [0] * 64, [1] + [0] * 63])
    row, distance = centroids.nearest_centroids(np.array([[edge] * 64, [0] * 64, [-edge] * 64, [1] + [0] * 63]), places)
    assert row.tolist() == [0, 2, 1, 4]
    assert distance.tolist() == [0] * 4


def test_no_vectors_give_no_clusters(spark):
    found, places = centroids.cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert found.count() == 0 and len(places) == 0


SYLLABLES = {
    "aa": "ka lo mi ru ta ne so vi".split(),
    "bb": "schen gru bel tzo pfa reng dich ulm".split(),
    "cc": "дом река лес зим вод гор снег поле".split(),
}


def prose(lang, seed, n):
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randrange(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, prose(lang, i, 40), lang) for i in range(40) for lang in SYLLABLES]
    rows += [(900, None, "aa"), (901, "", "aa"), (902, "kalomi", None), (None, "kalomi", "aa")]
    return languages.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_unseen_texts_get_their_language(spark, model):
    texts = {k: (lang, prose(lang, 1000 + k, 1 + k % 30)) for k, lang in enumerate([*SYLLABLES] * 60)}
    docs = spark.createDataFrame([(k, t, "x") for k, (_, t) in texts.items()], "doc_id long, text string, language string")
    found = languages.label_languages(docs, model).collect()
    assert sum(r.language == texts[r.doc_id][0] for r in found) >= 0.97 * len(texts)


def test_mixed_text_falls_into_spans(spark, model):
    parts = [prose("aa", 1, 30), prose("bb", 2, 50), prose("cc", 3, 20)]
    text = "12 " + " - ".join(parts) + "!"
    row = languages.label_languages(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).first()
    assert [s.language for s in row.spans] == ["aa", "bb", "cc"]
    assert [text[s.start : s.end] for s in row.spans] == parts
    assert row.language == "bb"
    letters = [sum(map(str.isalpha, p)) for p in parts]
    assert row.score == pytest.approx(letters[1] / sum(letters))


def test_texts_without_letters_and_unknown_scripts(spark, model):
    texts = {1: None, 2: "", 3: "12 !? \n", 4: "ελληνικά", 5: "ка", 6: "Ka 𝒳 " * 3, 7: prose("aa", 5, 20_000)}
    docs = spark.createDataFrame([*texts.items(), (7, "12")], "doc_id long, text string")
    found = {(r.doc_id, r.language) for r in languages.label_languages(docs, model).collect()}
    assert {(1, "und"), (2, "und"), (3, "und"), (5, "cc"), (7, "aa"), (7, "und")} <= found
    assert len(found) == 8


def test_nothing_learned_means_unknown(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = languages.fit_languages(none)
    assert languages.label_languages(none, model).count() == 0
    row = languages.label_languages(spark.createDataFrame([(1, "some words")], "doc_id long, text string"), model).first()
    assert (row.language, row.score, row.spans) == ("und", 0.0, [])


def test_best_path_equals_trying_all_paths(model):
    import itertools

    import pyarrow as pa

    text = "kalo gru miru дом tzo ka bel"
    words = languages.read_words(pa.array([text, None, "ta gru"]))
    scores, path = model.score(words), model.label(words)
    for part in (words.text == 0, words.text == 2):
        some = scores[part]
        worth = lambda way: sum(some[range(len(way)), way]) - languages.SWITCH * sum(a != b for a, b in zip(way, way[1:]))
        best = max(itertools.product(range(3), repeat=len(some)), key=lambda way: worth(list(way)))
        assert worth(list(path[part])) == pytest.approx(worth(list(best)))
