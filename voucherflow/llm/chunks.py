"""Encode text in chunks that a tokenizer treats independently.

Natural text repeats its words, so each worker encodes a chunk once and keeps
the result in a table of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

# About 200 bytes each in a worker's memory.
KEPT_CHUNKS = 500_000
# Texts are looked up in groups of about this many characters.
GROUP_CHARS = 4_000_000


class ChunkTable(dict):
    """Place of each chunk in ``results``.

    ``encode_many`` maps a list of new chunks to their results. The first
    ``kept`` chunks stay, among them all common ones; the results of others
    are dropped after their group of texts.
    """

    def __init__(self, split: Callable[[str], list[str]], encode_many: Callable[[list[str]], Iterable], kept: int = KEPT_CHUNKS):
        super().__init__()
        self.split = split
        self.encode_many = encode_many
        self.kept = kept
        self.results: list = []
        self.new: list[str] = []

    def __missing__(self, chunk: str) -> int:
        place = self[chunk] = len(self)
        self.new.append(chunk)
        return place

    def batch(self, texts: Iterable[str]) -> Iterator[list[int]]:
        """The places of each text's chunks, in order, valid until the next text
        is taken. New chunks of many texts are encoded together."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(list(map(self.__getitem__, self.split(text))))
            size += len(text)
            if size > GROUP_CHARS:
                yield from self.finish(waiting)
                waiting, size = [], 0
        yield from self.finish(waiting)

    def finish(self, texts: list[list[int]]) -> Iterator[list[int]]:
        before, new = len(self.results), self.new
        if new:
            self.results.extend(self.encode_many(new))
            self.new = []
        yield from texts
        if len(self) > self.kept:
            for chunk in new:
                del self[chunk]
            del self.results[before:]
