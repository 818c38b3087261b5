"""Quality scores: plain neighbour votes, texts that differ in wording only, and very long texts. All texts are made up."""

import random
import tracemalloc

import numpy as np
import pytest

from stratus.llm import quality


def _counts(texts):
    return np.stack([quality.term_counts(t) for t in texts]).astype(np.float32)


def _texts(rng, words, n):
    return [" ".join(rng.choices(words, k=rng.randint(8, 60))) + "." for _ in range(n)]


@pytest.fixture(scope="module")
def wordings():
    """Texts of two sets of words with the same lengths, letters and marks."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(120)]
    return [(t, y) for y in (0, 1) for t in _texts(rng, words[60 * y:60 * y + 60], 120)]


def test_texts_that_differ_in_wording_only_are_told_apart(wordings):
    x, y = _counts([t for t, _ in wordings]), np.array([y for _, y in wordings], float)
    assert np.array_equal(x[:120, :quality.STYLE_TERMS].any(0), x[120:, :quality.STYLE_TERMS].any(0))
    taught = np.arange(len(y)) % 3 > 0
    scores = quality.NeighbourVote.fit(x[taught], y[taught]).score(x[~taught])
    assert ((scores >= 0.5) == y[~taught]).mean() > 0.95


def test_scores_are_votes_of_the_nearest_labelled_vectors(wordings):
    x, y = _counts([t for t, _ in wordings]), np.array([y for _, y in wordings], float)
    model = quality.NeighbourVote.fit(x[::2], y[::2])
    for counts, score in zip(x[1::20], model.score(x[1::20])):
        z = quality._weighted(counts[None], model.weights)[0] @ model.projection
        similar = sorted(((max(0.0, float(z @ v / np.linalg.norm(z))), label) for v, label in zip(model.vectors, model.labels)), reverse=True)
        votes = [(s ** quality.SHARPNESS, label) for s, label in similar[:quality.NEIGHBOURS]]
        assert score == pytest.approx(sum(v * label for v, label in votes) / sum(v for v, _ in votes), abs=1e-3)


def test_terms_of_a_long_text_do_not_depend_on_where_it_is_cut(monkeypatch):
    text = " ".join(random.Random(5).choices(["one", "Two", "two", "élan", "x,y", "\n", "don't", "中文"], k=900))
    whole = quality.term_counts(text)
    for size in (20, 33, 1000):
        monkeypatch.setattr(quality, "SLICE_CHARS", size)
        assert np.array_equal(quality.term_counts(text), whole)
    assert whole[quality.STYLE_TERMS - 1] == sum(a == b for a, b in zip(text.split(), text.split()[1:]))
    assert not quality.term_counts("").any() and quality.term_counts("a" * 5000).any()
    upper, lower = (quality.term_counts(t)[quality.STYLE_TERMS:] for t in ("SAME Words", "same words"))
    assert np.array_equal(upper, lower) and upper.sum() == 2


def test_a_fit_holds_few_copies_of_the_counts():
    rng = np.random.default_rng(1)
    counts = rng.integers(0, 2, (2048, quality.TERMS)).astype(np.float32)
    tracemalloc.start()
    quality.NeighbourVote.fit(counts, counts[:, 0])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.75 * counts.nbytes
