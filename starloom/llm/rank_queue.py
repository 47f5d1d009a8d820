"""A bucket queue for small integer priorities, indexed by a hierarchical bitmap."""

from collections.abc import Iterator


class RankQueue:
    """A priority queue of positions, ordered by ascending rank and then by ascending position.

    Each bit in the bottom level marks a non-empty bucket, and each bit in a higher level marks a
    non-zero 64-bit word in the level below. Finding the lowest rank takes one find-first-set per
    level, regardless of how many positions are queued. Three levels cover up to 262,144 ranks.
    """

    def __init__(self, num_ranks: int):
        self._buckets: list[list[int]] = [[] for _ in range(num_ranks)]
        self._levels = [[0] * -(-num_ranks // 64)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * -(-len(self._levels[-1]) // 64))

    def push(self, rank: int, position: int) -> None:
        bucket = self._buckets[rank]
        if not bucket:
            self._flip(rank)
        bucket.append(position)

    def extend(self, rank: int, positions: list[int]) -> None:
        if positions and not self._buckets[rank]:
            self._flip(rank)
        self._buckets[rank] += positions

    def drain(self, limit: int) -> Iterator[tuple[int, list[int]]]:
        """Pop and yield the lowest-ranked bucket while its rank is below ``limit``.

        It is safe to push during iteration.
        """
        while self._levels[-1][0] and (rank := self._first_set()) < limit:
            positions, self._buckets[rank] = self._buckets[rank], []
            self._flip(rank)
            positions.sort()
            yield rank, positions

    def _first_set(self) -> int:
        index = 0
        for level in reversed(self._levels):
            word = level[index]
            index = index << 6 | (word & -word).bit_length() - 1
        return index

    def _flip(self, index: int) -> None:
        for level in self._levels:
            old_word = level[index >> 6]
            new_word = level[index >> 6] = old_word ^ 1 << (index & 63)
            if old_word and new_word:
                return
            index >>= 6
