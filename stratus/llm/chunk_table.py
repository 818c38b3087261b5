"""Encode texts by looking up their distinct words, each of which is encoded once.

Tokenizers that never join characters across a word start give a text the
same ids as its words one after another. Prose repeats its words, so a table of
the words seen spares most of the encoding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FIRST = "\t"  # marks the word that begins a text; a text with tabs isn't cut
SLICE_BYTES = 1 << 23
#: What keeps a text from being cut: blanks at its ends or side by side, and all but spaces and line feeds.
OTHER_BLANKS = (r"\A[ \n]|[ \n]\z|[ \n][ \n]|[\t\x0B-\r\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def plain_texts(texts: pa.Array) -> pa.Array:
    """Whether each text has words with single spaces and line feeds between them, and no other blanks."""
    return pc.and_(pc.not_equal(texts, ""), pc.invert(pc.match_substring_regex(texts, OTHER_BLANKS)))


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of neighbouring texts with about :data:`SLICE_BYTES` each, and at least one text."""
    part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield texts.slice(start, end - start).cast(pa.string())


def joined_ids(texts: pa.Array, encode: Callable[[list[str]], list[bytes]]) -> pa.Array:
    """Joined ids of the words of each of many :func:`plain_texts`; ``encode`` gets every distinct marked word once."""
    words = pc.split_pattern(pc.binary_join_element_wise(FIRST, pc.replace_substring(texts, "\n", " \n"), ""), " ")
    places = words.flatten().dictionary_encode()
    ids = pa.array(encode(places.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.binary())
    return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids.take(places.indices)), b"")


class ChunkTable(dict):
    """Ids, as bytes, of each marked word; the oldest half goes when ``limit`` words are held.

    A word is marked by what stands before it: nothing (after a space), a line
    feed, or :data:`FIRST`.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 600_000):
        super().__init__()
        self.encode, self.limit = encode, limit

    def ids(self, text: str) -> bytes | None:
        """Joined ids of the text's words, or None if it has blanks other than single spaces and line feeds."""
        if not text or " ".join(text.split()) != text.replace("\n", " "):
            return None
        words = (FIRST + text.replace("\n", " \n")).split(" ")
        new = [w for w in words if w not in self]
        if new:
            new = list(dict.fromkeys(new))
            found = dict(zip(new, self.encode(new)))
            if len(self) + len(found) > self.limit:
                for w in list(islice(self, len(self) // 2)):
                    del self[w]
                new = [w for w in dict.fromkeys(words) if w not in self and w not in found]
                found.update(zip(new, self.encode(new)))
            self.update(found)
        return b"".join(map(self.__getitem__, words))
