"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams (one to three letters, word edges
included) of a language in order of frequency. A document goes to the language
whose profile its own most frequent n-grams fit best: the out-of-place distance
adds up how far each n-gram is from its place in the profile, and n-grams
that the profile lacks count as furthest away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 300
UNDETERMINED = "und"
EDGE = 32  # a word edge counts as a blank
SLICE_CHARS = 1 << 18  # texts are counted in slices, so a very long one needs no more memory
FLUSH_GRAMS = 1 << 20


@cache
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else the edge."""
    return np.array([i if chr(i).isalpha() else EDGE for i in range(0x110000)], np.int64)


def _slice_grams(text: str) -> np.ndarray:
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    x = np.empty(len(points) + 2, np.int64)
    x[0] = x[-1] = EDGE
    x[1:-1] = _letters()[points]
    edge = x == EDGE
    keep = np.ones(len(x), bool)
    keep[1:] = ~(edge[1:] & edge[:-1])
    x = x[keep]
    edge = x == EDGE
    two = (x[:-1] << 21) | x[1:]
    three = (two[:-1] << 21) | x[2:]
    return np.concatenate([x[~edge], two, three[~edge[1:-1]]])


def text_grams(text: str) -> Iterator[np.ndarray]:
    """The n-grams of a text as integers (21 bits a character), slice by slice; none without a letter."""
    start = 0
    while start < len(text):
        end = start + SLICE_CHARS
        while end < len(text) and end < start + 2 * SLICE_CHARS and text[end - 1].isalpha():
            end += 1  # slices end at a word edge
        grams = _slice_grams(text[start:end])
        if len(grams) > 1:
            yield grams
        start = end


def _top(counts: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """The most frequent n-grams, ties in order of their code."""
    codes, n = counts[0]
    if len(counts) > 1:
        codes, place = np.unique(np.concatenate([c for c, _ in counts]), return_inverse=True)
        n = np.bincount(place, np.concatenate([k for _, k in counts])).astype(np.int64)
    if len(codes) > size:
        least = np.partition(n, len(n) - size)[len(n) - size]
        codes, n = codes[n >= least], n[n >= least]
    return codes[np.argsort(-n, kind="stable")[:size]]


@dataclass(frozen=True)
class LanguageProfiles:
    """Learned languages; ``places`` has a row for each known n-gram and one, the last, for unknown ones."""

    languages: list[str]
    grams: np.ndarray
    places: np.ndarray
    size: int

    @classmethod
    def from_ranks(cls, ranks: list[tuple[str, int, int]], size: int) -> LanguageProfiles:
        languages = sorted({r[0] for r in ranks})
        grams = np.unique(np.array([r[1] for r in ranks], np.int64))
        places = np.full((len(grams) + 1, len(languages)), size, np.int64)
        for language, gram, rank in ranks:
            places[np.searchsorted(grams, gram), languages.index(language)] = rank
        return cls(languages, grams, places, size)

    def identify(self, text: str | None) -> tuple[str, float]:
        """Language and score, 1 minus the mean out-of-place distance as a share of the furthest."""
        counts = [np.unique(g, return_counts=True) for g in text_grams(text or "")]
        if not counts or not self.languages:
            return UNDETERMINED, 0.0
        top = _top(counts, self.size)
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        at[self.grams[at] != top] = len(self.grams)
        places = self.places[at]
        away = np.where(places == self.size, self.size, np.abs(places - np.arange(len(top))[:, None])).sum(0)
        best = int(np.argmin(away))
        return self.languages[best], 1 - float(away[best]) / (self.size * len(top))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, list[np.ndarray]] = {}
    size = 0

    def flush() -> Iterator[pa.RecordBatch]:
        for language, grams in held.items():
            codes, n = np.unique(np.concatenate(grams), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(codes)), pa.array(codes), pa.array(n)], ["language", "gram", "n"])
        held.clear()

    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for grams in text_grams(text.as_py()):
                held.setdefault(language, []).append(grams)
                size += len(grams)
                if size > FLUSH_GRAMS:
                    yield from flush()
                    size = 0
    yield from flush()


def learn_profiles(docs: DataFrame, text: str = "text", language: str = "lang", size: int = PROFILE_SIZE) -> LanguageProfiles:
    """Count the n-grams of all labelled texts and keep each language's ``size`` most frequent ones.

    Rows with a null text or language teach nothing. The driver receives
    ``size`` rows for each language.
    """
    labelled = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    counts = (labelled.select(F.col(language).cast("string"), F.col(text))
              .mapInArrow(_count_grams, "language string, gram long, n long")
              .groupBy("language", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("language").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < size)
    return LanguageProfiles.from_ranks([(r.language, r.gram, r["rank"]) for r in top.collect()], size)


def language_of(text: Column, profiles: LanguageProfiles) -> Column:
    """Struct of ``language`` and ``score`` (0 to 1) for each text.

    A text that is null, empty or without a letter is ``und`` with score 0, as
    is every text if no language was learned. Equal distances go to the
    language that sorts first.
    """
    @F.arrow_udf("language string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        found = [profiles.identify(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["language", "score"])

    return identify(text)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles, text: str = "text",
                       language: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the predicted language and its score; columns that have these names already are replaced."""
    found = language_of(F.col(text), profiles)
    return docs.withColumns({language: found["language"], score: found["score"]})
