"""Suffix arrays by induced sorting, and common prefixes in text order, as NumPy steps.

A suffix is small (S) if it sorts before its right neighbour, else large (L).  The leftmost
small ones (LMS) are sorted first; their order fixes all others in two sweeps over the buckets
of first bytes.  A sweep handles a bucket's suffixes together, so the work is linear in the
text with a small constant number of steps per bucket."""

from __future__ import annotations

import numpy as np


def classify(text: np.ndarray) -> np.ndarray:
    """True for small suffixes; the last one is large, as the text's end sorts first."""
    ends = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    small = np.append(text[ends[:-1]] < text[ends[:-1] + 1], False)
    return np.repeat(small, np.diff(ends, prepend=-1))


def _sweep(text: np.ndarray, wanted: np.ndarray, seeds: list[np.ndarray], falling: bool) -> list[np.ndarray]:
    """Induce the ``wanted`` suffixes, by bucket, from each bucket's ``seeds``.

    Buckets go from low to high, or falling.  A bucket first serves what was put into it, then
    its seeds; a suffix served puts its left neighbour into the neighbour's bucket."""
    put: list[list[np.ndarray]] = [[] for _ in range(256)]
    done: list[np.ndarray] = [np.empty(0, np.int64)] * 256

    def serve(served: np.ndarray, bucket: int) -> np.ndarray:
        """Put the left neighbours where they belong; return those of the same bucket."""
        left = served[served > 0] - 1
        left = left[wanted[left]]
        first = text[left]
        left = left[np.argsort(first, kind="stable")]
        counts = np.bincount(first, minlength=256)
        stops = np.cumsum(counts)
        same = left[:0]
        for b in np.flatnonzero(counts).tolist():
            part = left[stops[b] - counts[b]:stops[b]]
            if b == bucket:
                same = part
            else:
                put[b].append(part)
        return same

    for bucket in range(255, -1, -1) if falling else range(256):
        here = []
        # The text's last suffix is large and follows the end mark, which sorts first.
        if not falling and bucket == text[-1]:
            here.append(np.array([len(text) - 1]))
        here += put[bucket]
        wave = np.concatenate(here) if here else done[bucket]
        waves = [wave]
        while len(wave):
            wave = serve(wave, bucket)
            waves.append(wave)
        done[bucket] = np.concatenate(waves)
        serve(seeds[bucket], bucket)
    return done


def _induce(text: np.ndarray, small: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the LMS ones in order."""
    first = text[lms]
    by_bucket = np.split(lms[np.argsort(first, kind="stable")], np.cumsum(np.bincount(first, minlength=256))[:-1])
    large = _sweep(text, ~small, by_bucket, False)
    little = _sweep(text, small, [b[::-1] for b in large], True)
    return np.concatenate([part for b in range(256) for part in (large[b], little[b][::-1])])


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` (bytes), sorted by at least their first ``depth``
    bytes."""
    if len(text) == 0:
        return np.empty(0, np.int64)
    small = classify(text)
    is_lms = small & ~np.append(True, small[:-1])
    lms = np.flatnonzero(is_lms)
    if len(lms) > 1:
        order = _induce(text, small, lms)
        order = order[is_lms[order]]  # sorted as far as the next LMS start
        place = np.cumsum(is_lms) - 1
        name = np.empty(len(lms), np.int64)
        name[place[order]] = np.cumsum(np.append(0, _differ(text, order[:-1], order[1:], lms, place)))
        lms = lms[_sort_names(name, depth)]
    return _induce(text, small, lms)


def _differ(text: np.ndarray, a: np.ndarray, b: np.ndarray, lms: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Whether the pieces from ``a`` and ``b`` up to the next LMS start differ."""
    size = np.append(np.diff(lms), len(text) - lms[-1] + 1)
    of_a, of_b = size[place[a]], size[place[b]]
    differ = (of_a != of_b) | (place[a] == len(lms) - 1) | (place[b] == len(lms) - 1)
    rest = np.flatnonzero(~differ)
    step = 0
    while len(rest):
        unlike = text[a[rest] + step] != text[b[rest] + step]
        differ[rest[unlike]] = True
        rest = rest[~unlike]
        step += 1
        rest = rest[of_a[rest] >= step]
    return differ


def _sort_names(name: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of the string of names, by names that cover ``depth`` bytes: names
    still shared are told apart by the names that follow, twice as many each time."""
    n, reach = len(name), 1
    rank = name.copy()
    while 2 * reach < depth + 2:  # a name covers two bytes or more
        counts = np.bincount(rank, minlength=n)
        tied = np.flatnonzero(counts[rank] > 1)
        if not len(tied):
            break
        after = np.full(len(tied), -1)
        inside = tied + reach < n
        after[inside] = rank[tied[inside] + reach]
        # Ranks count the smaller suffixes, so ties can be parted without moving others.
        starts = np.cumsum(counts) - counts
        base = starts[rank]
        key = rank[tied] * (n + 1) + after + 1
        order = np.argsort(key, kind="stable")
        sorted_key = key[order]
        new = np.append(True, sorted_key[1:] != sorted_key[:-1])
        group = np.append(True, rank[tied][order][1:] != rank[tied][order][:-1])
        at = np.arange(len(order))
        within = np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        rank = base
        rank[tied[order]] += within
        reach *= 2
    return np.argsort(rank, kind="stable")


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each start, in text order, how many bytes its suffix shares with the one sorted
    before it.

    Where the next start's neighbour is the next byte of this one's, the value is one less,
    so bytes are compared only where a run of such neighbours begins or breaks."""
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)
    place = np.arange(n)
    begins = np.append(True, before[1:] != before[:-1] + 1) | (before < 0)
    stops = np.append(np.flatnonzero(begins)[1:], n)
    heads = np.flatnonzero(begins)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.ndarray(n + 1, "<u8", padded.tobytes(), 0, (1,))
    while len(heads):
        length = np.zeros(len(heads), np.int64)
        open_ = np.flatnonzero(before[heads] >= 0)
        while len(open_):
            a, b = heads[open_] + length[open_], before[heads[open_]] + length[open_]
            room = n - np.maximum(a, b)
            unlike = words[np.minimum(a, n)] ^ words[np.minimum(b, n)]
            low = unlike & (~unlike + np.uint64(1))
            same = np.where(unlike == 0, 8, (np.log2(np.maximum(low, 1).astype(np.float64)) // 8).astype(np.int64))
            length[open_] += np.minimum(same, np.maximum(room, 0))
            open_ = open_[(same == 8) & (room > 8)]
        covered = np.minimum(length + 1, stops - heads)
        at = np.repeat(heads, covered)
        shared_at = place[:0] if not len(at) else np.arange(len(at)) - np.repeat(np.cumsum(covered) - covered, covered)
        shared[at + shared_at] = np.repeat(length, covered) - shared_at
        heads, stops = heads + covered, stops
        still = heads < stops
        heads, stops = heads[still], stops[still]
    return shared
