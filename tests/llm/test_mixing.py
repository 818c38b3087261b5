"""Mixes of many and of overlapping sources, against plain and exhaustive solutions. All documents are made up."""

from collections import Counter
from itertools import product

import pytest

from stratus.llm import mixing


def _plain_targets(sizes, weights, total, most=3):
    """Raise a common level until all of ``total`` is dealt, by bisection."""
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(most * n, level * w) for n, w in zip(sizes, weights)) < total else (low, level)
    return [min(most * n, high * w) for n, w in zip(sizes, weights)]


def test_many_sources_weigh_in_code_point_order(spark):
    names = sorted({f"{c}{i}" for i in range(60) for c in ("a", "Z", "é", "😀", "")})
    sizes = [(i * 37) % 90 for i in range(len(names) + 1)]
    rows = [([n], size) for n, size in zip([*names, None], sizes)]
    found = {r.source: r for r in mixing.source_targets(spark.createDataFrame(rows[::-1], "m array<string>, n long").repartition(5)).collect()}
    want = _plain_targets(sizes, [(5, 2, 1)[i % 3] for i in range(len(sizes))], sum(sizes))
    assert [found[n].target for n in [*names, None]] == pytest.approx(want)
    assert [found[n].source_size for n in [*names, None]] == sizes and not any(r.shared for r in found.values())


@pytest.mark.parametrize("patterns", [{"a": 4, "ab": 4, "bc": 8}, {"ab": 2, "ac": 6, "b": 5, "c": 3}, {"abc": 12, "a": 1, "b": 3}])
def test_overlapping_sources_repeat_as_little_as_possible(spark, patterns):
    docs = [(i, list(p), 1) for i, p in enumerate(p for p, n in patterns.items() for _ in range(n))]
    docs += [(100 + i, ["z"], 1) for i in range(8)]  # a source of its own takes no part in the routing
    sized = spark.createDataFrame(docs, "doc_id long, members array<string>, size long")
    mix = mixing.plan_mix(sized)
    targets = {r.source: r.target for r in mix.sources.collect()}
    assert set(targets) == {"a", "b", "c", "z"} and sum(targets.values()) == pytest.approx(24)
    taken = Counter()
    for r in mix.copies(sized, sized.members, sized["size"], "doc_id").collect():
        taken["".join(r.members)] += r.copies
    assert abs(taken.pop("z") - targets.pop("z")) <= 1

    def cost(amounts):
        return sum(max(0, taken - k * n) for taken, n in zip(amounts, patterns.values()) for k in (1, 2))

    # every way to deal the targets, rounded to halves, over the patterns that have the source
    units = {s: round(2 * t) for s, t in targets.items()}
    ways = [[w for w in product(*[range(units[s] + 1 if s in p else 1) for p in patterns]) if sum(w) == units[s]] for s in targets]
    best = min(cost([sum(x) / 2 for x in zip(*way)]) for way in product(*ways) if all(sum(x) <= 6 * n for x, n in zip(zip(*way), patterns.values())))
    assert sum(taken.values()) == pytest.approx(sum(targets.values()), abs=2)
    assert cost([taken[p] for p in patterns]) <= best + 2  # whole documents are taken, so up to half of one more for each pattern
