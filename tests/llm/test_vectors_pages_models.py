"""Vector search, web archives and classifiers against brute force or held-out rows."""

from __future__ import annotations

import hashlib
import io
import math
import struct
import tracemalloc
import zipfile

import numpy as np
import pyarrow as pa
import pytest

from kestrel.llm import files, knn, neardup_vectors, quality, toxicity, warc, zips
from kestrel.llm.words import WordVectors
from kestrel.operators.components import connected_components


class Opened(io.BytesIO):
    def size(self):
        return len(self.getvalue())


def test_top_k_equals_brute_force(spark, monkeypatch):
    random = np.random.default_rng(1)
    vectors = random.integers(-3, 4, (300, 6)).astype(float)
    vectors[100:200] = vectors[7]  # many ties
    data = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    monkeypatch.setattr(knn, "BLOCK", 40)
    rows = sorted(tuple(r) for r in knn.top_k(data.where("id % 10 = 0"), data, 5, whole=True, pivots=8).collect())
    wanted = []
    for q in range(0, 300, 10):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        wanted += [(q, r + 1, i, int(scores[i])) for r, i in enumerate(best)]
    assert rows == wanted
    few = data.where("id < 3")
    assert knn.top_k(few, few, 5).count() == 6
    assert knn.top_k(few.limit(0), few.limit(0), 5).count() == 0


def test_near_duplicate_vectors(spark, monkeypatch):
    random = np.random.default_rng(2)
    bases = random.normal(size=(40, 32))
    vectors = np.concatenate([bases + random.normal(size=bases.shape) * s for s in (0, 0, 0.05, 0.15, 0.25, 0.3)])
    labels = np.arange(len(vectors)) % 40 % 3
    # Odd vectors: null, empty, zero, with a null or endless component, without label, a scaled copy.
    odd = [(900, None, 0), (901, [], 0), (902, [0.0] * 32, 0), (903, [None] + [1.0] * 31, 0),
           (904, [float("inf")] * 32, 0), (905, vectors[0].tolist(), None), (906, (vectors[0] * 4).tolist(), 0)]
    rows = [(i, v.tolist(), int(g)) for i, (v, g) in enumerate(zip(vectors, labels))] + odd
    data = spark.createDataFrame(rows, "id long, vector array<double>, label int")
    monkeypatch.setattr(neardup_vectors, "BLOCK", 50)
    found = {r["id"]: r for r in neardup_vectors.near_duplicates(data, 0.93).collect()}
    assert len(found) == len(rows)
    units = np.concatenate([vectors, vectors[:1]])
    units = units / np.linalg.norm(units, axis=1, keepdims=True)
    same = np.append(labels, 0)
    linked = (units @ units.T >= 0.93) & (same[:, None] == same)
    np.fill_diagonal(linked, False)
    ids = [*range(len(vectors)), 906]
    counts = np.array([found[i]["n_links"] for i in ids])
    assert (counts <= linked.sum(axis=1)).all() and counts.sum() >= 0.9 * linked.sum()
    for row in found.values():
        assert row["kept"] == (row["id"] == row["component_id"])
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(900, 906))
    assert found[906]["component_id"] == 0
    assert neardup_vectors.near_duplicates(data.limit(0), 0.93).count() == 0


def test_near_duplicates_of_vectors_with_a_large_common_mean(spark):
    random = np.random.default_rng(6)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    bases = unit(unit(random.normal(size=(1000, 32))) * 0.4 + np.eye(32)[0] * 0.9)
    aside = random.normal(size=bases.shape)
    aside = unit(aside - (aside * bases).sum(axis=1, keepdims=True) * bases)
    vectors = np.concatenate([bases, 0.935 * bases + math.sqrt(1 - 0.935 ** 2) * aside])
    labels = np.arange(len(vectors)) % 1000 % 100
    data = spark.createDataFrame([(i, v.tolist(), int(g)) for i, (v, g) in enumerate(zip(vectors, labels))],
                                 "id long, vector array<double>, label int")
    linked = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    found = neardup_vectors.near_duplicates(data, 0.93).agg({"n_links": "sum"}).first()[0]
    assert 0.9 * linked.sum() <= found <= linked.sum()


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, 3), (3, 7), (5, 5)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in rows} == {(k, 100) for k in range(100, 161)} | {(7, 3), (3, 3)}


def test_archives_give_pages_back(spark, monkeypatch):
    same = "<p>" + "é" * 600
    pages = [(1, "http://a/\r\nb", same), (2, None, same), (3, "u", same), (4, "u", "short"), (5, "u", "short"), (6, "u", None),
             (None, "u", "x" * 2000), (7, "u", "long " * 50_000), (4, "again", "other")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    archives = warc.write_archives(frame, files.shared_folder(spark, "warc_test"))
    rows = warc.read_archives(archives).collect()
    assert len(rows) == len(pages)
    by_id = {r["page_id"]: r for r in rows if r["page_id"] != 4}
    assert {i: by_id[i]["refers_to"] for i in (1, 2, 3)} == {1: 3, 2: 3, 3: None}
    assert by_id[1]["record_type"] == "revisit" and by_id[1]["payload"] is None and by_id[1]["payload_bytes"] == 1203
    assert by_id[1]["payload_digest"] == hashlib.sha1(same.encode()).hexdigest()
    for i, _, html in pages[2:]:
        if i != 4:
            assert bytes(by_id[i]["payload"]).decode() == (html or "")
    assert by_id[None]["record_type"] == "response"
    assert warc.read_archives(warc.write_archives(frame.limit(0), files.shared_folder(spark, "warc_test"))).count() == 0


def test_zip64_directories(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = Opened()
    with zipfile.ZipFile(out, "w") as packed:
        packed.comment = b"PK\x05\x06 in a comment"
        packed.writestr("a", b"0123456789" * 5)
        packed.writestr("b", b"stored later")
        packed.writestr("c", b"packed", zipfile.ZIP_DEFLATED)
    assert zips.END64 in out.getvalue()
    found = zips.members(out)
    assert {n: m.size for n, m in found.items() if m.stored} == {"a": 50, "b": 12}
    assert zips.read_at(out, zips.data_start(out, found["b"]), 12) == b"stored later"
    with pytest.raises(ValueError, match="compressed"):
        zips.data_start(out, found["c"])
    with pytest.raises(ValueError, match="not a ZIP"):
        zips.members(Opened(b"no archive" * 9))
    assert struct.calcsize("<4sIQ") == 16


#: Made up for the tests.
CALM, RUDE, JUNK = "the river ran under old stone bridges while people walked home".split(), ["blockhead", "nitwit"], ["|", "$$$"]


def texts_of(random, n, extra):
    for _ in range(n):
        words = list(random.choice(CALM, 40))
        marked = bool(random.integers(2))
        if marked:
            for at in random.integers(0, 40, 6):
                words[at] = str(random.choice(extra))
        yield " ".join(words), marked


@pytest.mark.parametrize("model,extra,label", [(toxicity, RUDE, 1), (quality, JUNK, 0)])
def test_classifiers_on_held_out_texts(spark, model, extra, label):
    rows = [(i, t, label if m else 1 - label) for i, (t, m) in enumerate(texts_of(np.random.default_rng(3), 600, extra))]
    odd = [(1000, None, None), (1001, "", None), (1002, "word " * 30_000, None), (None, "no id", None)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows + odd], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (5, None)], "doc_id long, toxic int") \
                  .withColumnRenamed("toxic", "mark")
    trained = model.fit(docs, labels, label="mark", left_out=(4, 2))
    scores = {r["doc_id"]: r["score"] for r in model.with_score(docs, trained).collect()}
    assert len(scores) == len(rows) + len(odd) and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == y for i, _, y in rows]) > 0.95
    untrained = model.fit(docs.limit(0), labels, label="mark")
    assert model.with_score(docs.limit(0), untrained).count() == 0


def test_misspelled_words_count_like_the_words_they_resemble():
    texts, marks = zip(*texts_of(np.random.default_rng(5), 400, RUDE))
    model = toxicity.train(list(texts), np.array(marks, float))
    clean, rude = model.scores(pa.array([" ".join(CALM * 3), " ".join([*CALM * 3, "blockheaad", "nitwitt", "blokhead"])]))
    assert clean < 0.3 < rude


def test_toxicity_learns_from_forty_labels():
    # Made up for the test: one word marks every toxic text.
    chance = np.random.default_rng(8)
    texts = [" ".join([f"w{w}" for w in chance.integers(0, 200, 30)] + ["zorgtwat"] * (k % 2)) for k in range(240)]
    labels = np.arange(240) % 2.0
    scores = toxicity.train(texts[:40], labels[:40]).scores(pa.array(texts[40:]))
    assert ((scores >= 0.5) == labels[40:]).mean() > 0.95


def test_quality_training_takes_texts_one_by_one_and_keeps_no_words_of_them():
    # Invented texts: good ones speak of rivers, bad ones of prizes.
    texts = [f"the river {k % 7} flows past the old town" if k % 2 else f"win a prize {k % 7} now now now" for k in range(60)]
    vectors = quality.context_vectors(text.split() for text in texts)
    assert {"river", "prize", "now"} <= set(vectors) and "absent" not in vectors
    model = quality.train(texts, np.array([k % 2 for k in range(60)], float))
    assert len(model.table) == 0
    good, bad = model.scores(pa.array(["the old river", "win a prize now"]))
    assert good > 0.5 > bad


def test_words_without_a_vector_take_one_row_together():
    table = WordVectors(lambda words: np.array([[len(word) % 2] * 3 for word in words]), 3)
    texts = ["a bb ddd a", "cc", "", *(f"{n:06}" for n in range(25_000)), "eee bb"]
    sums = table.sums(texts)
    assert sums[:, 0].tolist() == [3, 0, 0, *[0] * 25_000, 1]
    assert table.sums(["ddd cc", "ffffff f"]).tolist() == [[1] * 3, [1] * 3]
    assert len(table) > 25_000 and len(table.rows) == 5


def test_long_texts_take_little_memory_beside_their_words():
    table = WordVectors(lambda words: np.ones((len(words), 65)), 65, lambda text: [text] * 200_000)
    table.sums(["a"])
    tracemalloc.start()
    try:
        sums = table.sums(["a", "b"])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (sums == 200_000).all()
    assert peak < 24e6
