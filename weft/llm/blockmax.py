"""Inverted index over sparse vectors with the largest weight of each block."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Bounds are sums of rounded weights; a block this close to the limit is still scored.
SLACK = 1e-9
# Decimal digits of the scores by which rows are ranked.
DIGITS = 12


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions of the ranges [start, end), one range after the other."""
    lengths = ends - starts
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class BlockMaxIndex:
    """Exact scores ``sum(query[t] * row[t])`` without scoring every row.

    Rows are held in blocks of consecutive rows.  For every term the index
    knows the blocks it occurs in and its largest weight there, so the sum of
    those weights bounds the score of all rows in a block, and blocks whose
    bound is too low are never opened.
    """

    def __init__(self, rows: Sequence[tuple[Sequence[int], Sequence[float]]], n_terms: int, block: int = 64):
        """``rows``: term numbers (each once) and non-negative weights of every row."""
        lengths = [len(t) for t, _ in rows]
        self.size, self.block, self.blocks = len(rows), block, -(-len(rows) // block)
        term = np.concatenate([np.asarray(t, np.int64) for t, _ in rows] or [np.empty(0, np.int64)])
        weight = np.concatenate([np.asarray(w, float) for _, w in rows] or [np.empty(0)])
        row = np.repeat(np.arange(len(rows)), lengths)
        order = np.lexsort((row, term))
        # Every worker holds the index, so numbers of rows and blocks are short.
        self._row, self._weight = row[order].astype(np.int32), weight[order]
        key = term[order] * max(1, self.blocks) + row[order] // block
        first = np.flatnonzero(np.diff(key, prepend=-1))
        # Where the rows of each entry start; those of the next one follow.
        self._start = np.append(first, len(key))
        self._most = np.maximum.reduceat(self._weight, first) if len(key) else np.empty(0)
        self._in_block = (key[first] % max(1, self.blocks)).astype(np.int32)
        self._of_term = np.searchsorted(key[first] // max(1, self.blocks), np.arange(n_terms + 1))

    def _bounds(self, query_terms: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts, ends = self._of_term[query_terms], self._of_term[query_terms + 1]
        entries, factors = ranges(starts, ends), np.repeat(query, ends - starts)
        return entries, factors, np.bincount(self._in_block[entries], self._most[entries] * factors, self.blocks)

    def _scores(self, entries: np.ndarray, factors: np.ndarray, open_blocks: np.ndarray) -> np.ndarray:
        chosen = open_blocks[self._in_block[entries]]
        entries, factors = entries[chosen], factors[chosen]
        starts, ends = self._start[entries], self._start[entries + 1]
        at = ranges(starts, ends)
        return np.bincount(self._row[at], self._weight[at] * np.repeat(factors, ends - starts), self.size)

    def above(self, query_terms: np.ndarray, query: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows whose score reaches ``least`` (positive, one limit a row), and their scores."""
        entries, factors, bounds = self._bounds(query_terms, query)
        open_blocks = bounds + SLACK >= np.minimum.reduceat(least, np.arange(0, self.size, self.block))
        if not open_blocks.any():
            return np.empty(0, np.int64), np.empty(0)
        scores = self._scores(entries, factors, open_blocks)
        rows = np.flatnonzero(scores + SLACK >= least)
        return rows, scores[rows]

    def top(self, query_terms: np.ndarray, query: np.ndarray, k: int,
            known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` rows of the highest positive scores, highest first.

        Blocks are opened from the highest bound down, twice as many each
        time, until no closed block can hold a higher score than the k-th.
        ``known`` is what terms outside the index add to every row's score.
        """
        entries, factors, bounds = self._bounds(query_terms, query)
        if known is not None:
            bounds = bounds + np.maximum.reduceat(known, np.arange(0, self.size, self.block))
        order = np.argsort(-bounds, kind="stable")
        rows, scores, done, step = np.empty(0, np.int64), np.empty(0), 0, max(1, self.blocks // 8)
        while done < self.blocks and bounds[order[done]] > 0 and (
                len(rows) < k or bounds[order[done]] > scores[-1] + SLACK):
            open_blocks = np.zeros(self.blocks, bool)
            open_blocks[order[done:done + step]] = True
            found = self._scores(entries, factors, open_blocks)
            if known is not None:
                found = found + known * np.repeat(open_blocks, self.block)[:self.size]
            # Sums in another order differ in their last digits; ties must stay ties.
            found = found.round(DIGITS)
            # Only rows that may be among the best k are sorted.
            new = np.flatnonzero(found >= scores[-1] if len(rows) == k else found)
            if len(new) > k:
                new = new[found[new] >= np.partition(found[new], -k)[-k]]
            rows, scores = np.append(rows, new), np.append(scores, found[new])
            best = np.lexsort((rows, -scores))[:k]
            rows, scores, done, step = rows[best], scores[best], done + step, 2 * step
        return rows, scores
