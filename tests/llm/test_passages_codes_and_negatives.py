"""Repeated passages, vector codes and hard negatives against brute force, on small made-up rows."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.llm import hard_negatives, repeated_passages, vector_codes

ODD_VECTORS = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, [1.0, None] * 4, 2), (904, [float("inf")] + [0.0] * 7, 2),
               (905, [1.0, 2.0], 3), (906, [], 3), (907, [0.5] * 8, None)]


def _texts():
    """Made-up texts that share passages, with copies, one letter said very often, characters of several bytes and nulls."""
    rng = random.Random(8)
    passage = ["".join(rng.choices("abcdé 中", k=160)) for _ in range(3)]
    out = ["".join(rng.choices("xyz ", k=rng.randrange(90))) + rng.choice(passage)[:rng.randrange(160)] + "".join(rng.choices("xyz ", k=rng.randrange(90)))
           for _ in range(80)]
    return [*out, "a" * 700, "a" * 45, out[3], None, "", "ab" * 90, "short"]


def _without_repeats(texts, length):
    seen, found = set(), {}
    for i, text in enumerate(texts):
        data, gone = (text or "").encode(), set()
        for at in range(len(data) - length + 1):
            string = data[at:at + length]
            if string in seen:
                gone.update(range(at, at + length))
            seen.add(string)
        runs = [(at, next(e for e in range(at, len(data) + 1) if e not in gone)) for at in sorted(gone) if at - 1 not in gone]
        found[i] = (bytes(b for at, b in enumerate(data) if at not in gone), runs)
    return found


@pytest.mark.parametrize("crowded", [False, True])
def test_only_first_passages_stay(spark, monkeypatch, crowded):
    if crowded:  # every key with more than two different pieces is split by whole strings
        monkeypatch.setattr(repeated_passages, "CROWDED", 2)
    monkeypatch.setattr(repeated_passages, "TASK_PIECES", 16)
    texts = _texts()
    rows = [(i, t, "own", "own") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(random.Random(1).sample([*rows, rows[5], (None, texts[0], "own", "own")], len(rows) + 2), "doc_id long, text string, id string, cut string")
    found = repeated_passages.without_repeats(docs, length=40)
    assert found.columns == [*docs.columns, "kept", "removed"] and found.where("id = 'own' and cut = 'own'").count() == len(rows) + 2
    got = found.collect()
    assert {r.doc_id: (bytes(r.kept), [tuple(x) for x in r.removed]) for r in got if r.doc_id is not None} == _without_repeats(texts, 40)
    assert [bytes(r.kept).decode() for r in got if r.doc_id is None] == [texts[0]]
    assert repeated_passages.without_repeats(docs.limit(0)).count() == 0


def test_slices_do_not_change_pieces(monkeypatch):
    texts = [(t or "").encode() for t in _texts()]
    data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])

    def keys():
        key, start, n, _ = repeated_passages.cut_pieces(data, ends, 40)
        return {at: k for k, s, m in zip(key.tolist(), start.tolist(), n.tolist()) for at in range(s, s + m)}

    whole = keys()
    monkeypatch.setattr(repeated_passages, "SLICE_BYTES", 101)
    assert keys() == whole and len(whole) == sum(max(0, len(t) - 39) for t in texts)


def _vectors(spark):
    x = np.random.default_rng(3).standard_normal((300, 8))
    x[200:230] = x[0]  # copies, so that distances and products tie
    rows = [(i, v.tolist(), i % 4) for i, v in enumerate(x)]
    return np.floor(256 * x).astype(np.int64), spark.createDataFrame([*rows, rows[7], *ODD_VECTORS], "vec_id long, embedding array<double>, label int")


def test_codes_equal_plain_clustering(spark):
    x, rows = _vectors(spark)
    x = np.concatenate([x, x[7:8], np.zeros((1, 8), np.int64), np.full((1, 8), 128)])
    keys = [*range(300), 7, 901, 907]
    first = sorted(range(len(x)), key=lambda i: keys[i])[:16]
    parts = x.reshape(-1, 4, 2).transpose(1, 0, 2)
    books = parts[:, first].copy()

    def assign():
        d = ((parts[:, :, None] - books[:, None]) ** 2).sum(3)
        return d.argmin(2), d.min(2).sum(0)

    for _ in range(2):
        codes, _ = assign()
        for p in range(4):
            for e in range(16):
                if (codes[p] == e).any():
                    books[p, e] = parts[p][codes[p] == e].sum(0) // (codes[p] == e).sum()
    codes, error = assign()
    model = vector_codes.fit_codebooks(rows.repartition(5), "vec_id", "embedding", parts=4, entries=16)
    assert np.array_equal(model.entries, books)
    got = rows.select("vec_id", vector_codes.vector_code(F.col("embedding"), model).alias("c")).select("vec_id", "c.*").collect()
    want = Counter((k, bytes(c), e) for k, c, e in zip(keys, codes.T.astype(np.uint8).tolist(), error.tolist()))
    assert Counter((r.vec_id, bytes(r.code), r.error) for r in got if r.code is not None) == want
    assert {r.vec_id for r in got if r.code is None} == {900, 902, 903, 904, 905, 906}
    assert vector_codes.fit_codebooks(rows.limit(0), "vec_id", "embedding") is None


@pytest.mark.parametrize("label", ["int", "string"])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, label):
    monkeypatch.setattr(hard_negatives, "SHELF_ROWS", 120)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 20)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 4)
    x, rows = _vectors(spark)
    ids, labels = [*range(300), 901], np.array([*(i % 4 for i in range(300)), 1])
    product = np.concatenate([x, np.zeros((1, 8), np.int64)])
    product = product @ product.T
    want = defaultdict(list)
    for a in range(0, 300, 10):
        order = sorted((i for i in range(301) if i != a), key=lambda i: (-product[a, i], ids[i]))
        for p in [i for i in order if labels[i] == labels[a]][:3]:
            near = [i for i in order if labels[i] != labels[a] and 30 * product[a, p] <= 100 * product[a, i] <= 90 * product[a, p]]
            want[a, ids[p]] = [(ids[i], product[a, p], product[a, i]) for i in near[:4]]
    rows = rows.withColumn("label", F.col("label").cast(label)).withColumn("shelf", F.lit("own"))
    found = defaultdict(list)
    for r in hard_negatives.hard_negatives(rows, lambda key: (key % 10 == 0) & (key < 300), positives=3, negatives=4).orderBy("anchor_id", "positive_id", "rank").collect():
        found[r.anchor_id, r.positive_id].append((r.negative_id, r.positive_score, r.negative_score))
        assert r["rank"] == len(found[r.anchor_id, r.positive_id])
    assert found == {k: v for k, v in want.items() if v}
    assert hard_negatives.hard_negatives(rows.limit(0), lambda key: key == 0).count() == 0
