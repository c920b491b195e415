"""Encoding texts chunk by chunk, each distinct chunk once."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import islice

import numpy as np

#: Different chunks up to which all are remembered, about 100 MB.
REMEMBERED = 500_000


class Numbers(dict):
    """Numbers keys from 0 in the order in which they are first asked for."""

    def __missing__(self, key) -> int:
        self[key] = number = len(self)
        return number


class ChunkEncoder:
    """Encode texts whose chunks are encoded independently of each other.

    ``split`` cuts a text into chunks and ``encode`` turns distinct chunks into token ids, as
    little-endian 32-bit integers; a text's ids are those of its chunks in sequence. Chunks are looked up by
    number, and their ids are gathered for all texts at once. When too many are remembered, those
    that have not come up for longest are forgotten.
    """

    def __init__(self, split: Callable, encode: Callable[[list], list[bytes]], remembered: int = REMEMBERED):
        self.split = split
        self.encode = encode
        self.remembered = remembered
        self.numbers = Numbers()
        #: Ids of all chunks, and for each chunk its first one, their number and the call that last had the chunk.
        self.ids = np.zeros(0, dtype="<u4")
        self.first, self.count, self.used = (np.zeros(0, dtype=np.int64) for _ in range(3))
        self.calls = 0

    def __call__(self, texts: Iterable) -> list[bytes]:
        if len(self.numbers) > self.remembered:
            self.forget()
        self.calls += 1
        number = self.numbers.__getitem__
        found = []
        for text in texts:  # one at a time, so that its chunks are still in the processor's cache when they are looked up
            own = self.split(text)
            found.append(np.fromiter(map(number, own), dtype=np.int64, count=len(own)))
        chunks = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        numbers = np.concatenate([np.zeros(0, dtype=np.int64), *found])
        if len(self.numbers) > len(self.first):
            self.learn(list(islice(reversed(self.numbers), len(self.numbers) - len(self.first)))[::-1])
        self.used[numbers] = self.calls
        ids, ends = self.gather(numbers)
        data = memoryview(ids).cast("B")
        cuts = (4 * np.append(0, ends)[np.append(0, np.cumsum(chunks))]).tolist()
        return [bytes(data[i:j]) for i, j in zip(cuts, cuts[1:])]

    def learn(self, new: list) -> None:
        encoded = self.encode(new)
        count = np.fromiter(map(len, encoded), dtype=np.int64, count=len(new)) // 4
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(count) - count])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(encoded), dtype="<u4")])
        self.count = np.concatenate([self.count, count])
        self.used = np.concatenate([self.used, np.zeros(len(new), dtype=np.int64)])

    def gather(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the numbered chunks in sequence, and where each chunk's end."""
        count = self.count[numbers]
        ends = np.cumsum(count)
        at = np.repeat(self.first[numbers] - ends + count, count)
        at += np.arange(len(at))
        return self.ids[at], ends

    def forget(self) -> None:
        """Keep the chunks that have come up more recently than half of them."""
        kept = np.flatnonzero(self.used > np.median(self.used))
        chunks = list(self.numbers)
        self.numbers = Numbers(zip(map(chunks.__getitem__, kept.tolist()), range(len(kept))))
        self.ids, ends = self.gather(kept)
        self.count, self.used = self.count[kept], self.used[kept]
        self.first = ends - self.count
