"""Merging sorted runs of strings with a loser tree that never looks at known common prefixes again."""

from __future__ import annotations

import numpy as np


def first_difference(a: bytes, b: bytes, start: int) -> int:
    """Where two strings that agree before ``start`` first differ; the shorter length if one begins with the other."""
    n = min(len(a), len(b))
    x, y = a[start:n], b[start:n]
    if x == y:
        return n
    bits = (int.from_bytes(x, "big") ^ int.from_bytes(y, "big")).bit_length()
    return n - (bits + 7) // 8


def common_prefixes(strings: list[bytes]) -> list[int]:
    """Length of the prefix that each string shares with the one before it; 0 for the first."""
    return [first_difference(a, b, 0) for a, b in zip([b"", *strings], strings, strict=False)]


def front_coded(strings: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Shared prefix lengths, lengths (one byte each, so strings have at most 255 bytes) and the rests of sorted strings."""
    shared = common_prefixes(strings)
    return bytes(shared), bytes(map(len, strings)), b"".join([s[n:] for s, n in zip(strings, shared, strict=True)])


def decoded(shared: bytes, lengths: bytes, rests: bytes) -> list[bytes]:
    """The strings of a front-coded run."""
    out, last, at = [], b"", 0
    for keep, n in zip(shared, lengths, strict=True):
        last = last[:keep] + rests[at : at + n - keep]
        at += n - keep
        out.append(last)
    return out


def merge(runs: list[tuple[bytes, list[bytes]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merges sorted runs, given as shared prefix lengths and strings.

    Returns for each string in order its run, its place there and the length
    of the prefix it shares with the string before it.  Every contender knows
    its common prefix with the last winner: the longer one is the smaller, and
    only at equal lengths are characters compared, from there on.
    """
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    total = sum(len(s) for _, s in runs)
    strings, shared = [s for _, s in runs] + [[]] * (leaves - len(runs)), [c for c, _ in runs] + [b""] * (leaves - len(runs))
    at, now = [0] * leaves, [s[0] if s else b"" for s in strings]
    known = [0 if s else -1 for s in strings]
    tree = [0] * leaves

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser remembers its common prefix with the winner."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if known[a] < 0:
            return a, b
        x, y = now[a], now[b]
        n = first_difference(x, y, known[a])
        less = n == len(x) or (n < len(y) and x[n] < y[n])
        winner, loser = (a, b) if less else (b, a)
        known[loser] = n
        return winner, loser

    winners = list(range(leaves))
    level = leaves
    while level > 1:
        level //= 2
        pairs = [play(winners[2 * i], winners[2 * i + 1]) for i in range(level)]
        tree[level : 2 * level] = [loser for _, loser in pairs]
        winners = [winner for winner, _ in pairs]
    top = winners[0]
    out_run, out_at, out_shared = np.empty(total, np.int32), np.empty(total, np.int32), np.empty(total, np.int32)
    for i in range(total):
        place = at[top]
        out_run[i], out_at[i], out_shared[i] = top, place, known[top]
        at[top] = place = place + 1
        if place < len(strings[top]):
            now[top], known[top] = strings[top][place], shared[top][place]
        else:
            known[top] = -1
        node = (top + leaves) >> 1
        while node:
            other = tree[node]
            if known[other] > known[top]:
                tree[node], top = top, other
            elif known[other] == known[top]:
                top, tree[node] = play(top, other)
            node >>= 1
    return out_run, out_at, out_shared
