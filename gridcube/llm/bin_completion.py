"""Few sequences for many documents: bin completion by branch and bound.

Documents of one length are alike, so the search works on how many there are of
each length, and its cost doesn't grow with their number. A filling is a list of
(length, copies); a plan is a list of (times, filling).
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np

Filling = list[tuple[int, int]]
Plan = list[tuple[int, Filling]]

#: Fillings that the search looks at, by default, before it settles for the best plan so far.
TRIES = 20_000
#: Choices that stay open at a time; earlier ones are opened again when the search comes back to them.
OPEN_CHOICES = 32
#: Rounded shares 1/1 to 1/so many of a sequence count in the lower bound.
SHARES = 10


def best_fit(counts: dict[int, int], sequence: int) -> Plan:
    """Put documents, the longest first, where they leave the least space; the plan to beat."""
    plans: list[tuple[int, int, Filling]] = []  # space left, times, filling
    for length in sorted((k for k, n in counts.items() if n), reverse=True):
        left, after = counts[length], []
        for space, times, filling in sorted(plans, key=lambda p: p[0]):
            fit = space // length
            for copies in (fit, left % fit) if fit else ():
                take = min(times, left // copies) if copies else 0
                if take:
                    after.append((space - copies * length, take, [*filling, (length, copies)]))
                    times, left = times - take, left - take * copies
            if times:
                after.append((space, times, filling))
        fit = sequence // length
        for times, copies in ((left // fit, fit), (1, left % fit)):
            if times and copies:
                after.append((sequence - copies * length, times, [(length, copies)]))
        plans = after
    return [(times, filling) for _, times, filling in plans]


class LeastSequences:
    """A number of sequences that no plan can go below, from how many documents each length has."""

    def __init__(self, sequence: int):
        self.sequence = sequence
        size = np.arange(sequence + 1)
        share = np.arange(1, SHARES + 1)[:, None]
        # a length counts as its share of a sequence, rounded down unless it is exact
        exact = (share + 1) * size % sequence == 0
        self.rounded = np.where(exact, share * size, (share + 1) * size // sequence * sequence)
        self.scale = share[:, 0] * sequence

    def __call__(self, counts: np.ndarray) -> int:
        number = np.cumsum(counts)
        tokens = np.cumsum(counts * np.arange(len(counts)))
        half = self.sequence // 2
        short = np.arange(half + 1)
        # no document under a length joins those that leave less space than it
        alone, large = number[-1] - number[self.sequence - short], number[self.sequence - short] - number[half]
        space = large * self.sequence - (tokens[self.sequence - short] - tokens[half])
        over = tokens[half] - np.where(short > 0, tokens[short - 1], 0) - space
        by_waste = (alone + large + np.maximum(0, -(-over // self.sequence))).max()
        return int(max(by_waste, (-(-(self.rounded @ counts) // self.scale)).max()))


def fillings(space: int, counts: np.ndarray, waste: int) -> Iterator[tuple[int, Filling]]:
    """All ways to fill a space but for at most so much waste: the fullest first, then those with the longest documents."""
    lengths = np.flatnonzero(counts[: space + 1]).tolist()
    # bit s of sums[i] tells whether documents of the first i lengths add up to s
    sums = [1]
    for length in lengths:
        reached, copies, step = sums[-1], min(int(counts[length]), space // length), 1
        while copies:
            reached |= reached << min(step, copies) * length
            copies -= min(step, copies)
            step *= 2
        sums.append(reached & ((2 << space) - 1))

    def exactly(total: int, top: int, chosen: Filling) -> Iterator[Filling]:
        if not total:
            yield chosen
            return
        for at in range(bisect_right(lengths, total, 0, top) - 1, -1, -1):
            if not sums[at + 1] >> total & 1:
                return
            length = lengths[at]
            for copies in range(min(int(counts[length]), total // length), 0, -1):
                if sums[at] >> (total - copies * length) & 1:
                    yield from exactly(total - copies * length, at, [*chosen, (length, copies)])

    for unused in range(min(waste, space) + 1):
        if sums[-1] >> (space - unused) & 1:
            for chosen in exactly(space - unused, len(lengths), []):
                yield unused, chosen


def dominated(unused: int, chosen: Filling, counts: np.ndarray) -> bool:
    """Whether one longer document could replace some of a filling's, or join them.

    The replaced ones fit where the longer one would have gone, so no plan gets
    worse by it. An equal length replaces two documents or more, not one.
    """
    left = counts.copy()
    one = many = 0
    for length, copies in chosen:
        left[length] -= copies
        for _ in range(copies):
            many |= many << length | one << length
            one |= 1 << length
    spare = sum(1 << k for k in np.flatnonzero(left).tolist())
    longer = 0
    for more in range(1, unused + 1):
        longer |= spare >> more
    return bool(longer & (one | many | 1) or spare & many)


def plan_sequences(counts: dict[int, int], sequence: int, tries: int | None = TRIES) -> Plan:
    """A plan with as few sequences as the search finds, never more than best fit with the longest first.

    Completes one sequence after another around the longest document left. Each
    undominated filling is a branch, taken as often as the numbers allow or
    once. A branch ends where a lower bound on the waste to come shows that it
    can't beat the best plan. With tries of None the search goes on until the
    plan is proven the shortest, which can take very long; otherwise it exceeds
    the shortest by at most its distance from LeastSequences.
    """
    left = np.zeros(sequence + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    least = LeastSequences(sequence)
    best, goal = best_fit(counts, sequence), least(left)
    fewest = sum(times for times, _ in best)
    used = 0
    path: Plan = []

    def branches() -> Iterator[tuple[int, Filling] | None]:
        longest = int(np.flatnonzero(left)[-1])
        rest = left.copy()
        rest[longest] -= 1
        waste = (fewest - 1 - used) * sequence - int(left @ np.arange(sequence + 1))
        for unused, chosen in fillings(sequence - longest, rest, waste):
            if dominated(unused, chosen, rest):
                yield None
                continue
            filling = Counter(dict(chosen))
            filling[longest] += 1
            times = min(int(left[k]) // n for k, n in filling.items())
            for often in (times, 1) if times > 1 else (1,):
                yield often, sorted(filling.items(), reverse=True)

    def apply(step: tuple[int, Filling], sign: int) -> None:
        nonlocal used
        used += sign * step[0]
        for length, copies in step[1]:
            left[length] -= sign * step[0] * copies

    # for each choice its branches, and how many of them are done
    levels: list[list] = [[branches(), 0]] if fewest > goal else []
    while levels and tries != 0:
        if len(path) == len(levels):
            apply(path.pop(), -1)
        level = levels[-1]
        level[0] = level[0] or islice(branches(), level[1], None)
        step = next(level[0], levels)
        if step is levels:
            levels.pop()
            continue
        level[1] += 1
        tries = tries and tries - 1
        if step is None:
            continue
        path.append(step)
        apply(step, 1)
        if used + least(left) >= fewest:
            continue
        if left.any():
            levels.append([branches(), 0])
            if len(levels) > OPEN_CHOICES:
                levels[-1 - OPEN_CHOICES][0] = None
            continue
        best, fewest = list(path), used
        if fewest == goal:
            break
    return best
