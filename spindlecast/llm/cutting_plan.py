"""Plan sequence packing as a cutting stock problem, using only the histogram of piece lengths.

A *pattern* is a multiset of lengths that fits in one sequence. The configuration linear program
determines how often to use each pattern so that all pieces are packed into the fewest sequences.

It is solved by multiplicative weights. Each length has a weight that increases while its demand is
unmet and decreases while it is oversupplied; its dual price is the logarithm of that weight. A
pattern's usage increases while its total price exceeds the cost of one sequence, and decreases
otherwise. Column generation finds new patterns by solving a knapsack problem over the prices.

Running time depends on the sequence capacity, not on the number of pieces.
"""

from collections import Counter

import numpy as np

from spindlecast.llm import spans

# (length, piece count) pairs, sorted by descending length.
type Pattern = tuple[tuple[int, int], ...]

_PRICING_PASSES = 30
_UPDATES_PER_PASS = 60
_USE_RATE, _PRICE_RATE = 100, 0.0003
_LOOKAHEAD = 30
_NEGLIGIBLE_SHARE = 1e-4

# Minimum fractional usage to round up, for each successive solve of the remaining demand.
_ROUND_UP_THRESHOLDS = (0.8, 0.6, 0.5, 0.4, 0.3, 0.2)

# Per-piece penalties, cycled across passes so that patterns of many tiny pieces do not dominate.
_PIECE_PENALTIES = (0.0, 0.002, 0.01)


def solve_cutting_stock(demand: np.ndarray) -> dict[Pattern, int]:
    """Return sequence counts per pattern that pack exactly ``demand[n]`` pieces of length ``n``.

    The capacity is the last index of ``demand``. The fractional solution is rounded down, then up
    where enough pieces remain. The remaining demand is solved again, and the last few pieces are
    packed with best-fit decreasing.
    """
    remaining = np.array(demand, np.int64)
    sequences = Counter()
    for threshold in _ROUND_UP_THRESHOLDS:
        if remaining.any():
            patterns, usage = solve_relaxation(remaining)
            for targets in (np.floor(usage), usage % 1):
                for index in np.argsort(-targets, kind="stable")[
                    : np.sum(targets >= threshold)
                ]:
                    _allocate_sequences(
                        patterns[index],
                        int(np.ceil(targets[index])),
                        remaining,
                        sequences,
                    )
    return dict(sorted(pack_best_fit_decreasing(remaining, sequences).items()))


def solve_relaxation(demand: np.ndarray) -> tuple[list[Pattern], np.ndarray]:
    """Approximately solve the LP relaxation, and return the patterns and their fractional usage."""
    capacity = len(demand) - 1
    prices = np.where(demand > 0, np.arange(capacity + 1) / capacity, 0)
    pattern_usage = dict(pack_best_fit_decreasing(demand, Counter()))
    for iteration in range(_PRICING_PASSES):
        for pattern in _find_max_value_patterns(
            prices, _PIECE_PENALTIES[iteration % len(_PIECE_PENALTIES)]
        ):
            max_usage = min(demand[length] // quantity for length, quantity in pattern)
            if max_usage:
                pattern_usage.setdefault(pattern, max_usage / 100)
        patterns, usage = list(pattern_usage), np.array(
            [*pattern_usage.values()], float
        )
        usage, prices, shares = _update_primal_dual(patterns, usage, prices, demand)
        pattern_usage = {
            patterns[i]: usage[i] for i in np.flatnonzero(shares > _NEGLIGIBLE_SHARE)
        }
    return list(pattern_usage), np.array([*pattern_usage.values()])


def pack_best_fit_decreasing(demand: np.ndarray, sequences: Counter) -> Counter:
    """Pack pieces, longest first, into the tightest-fitting sequence, or a new one if none fits."""
    capacity = len(demand) - 1
    by_free_space = [Counter() for _ in range(capacity + 1)]
    for pattern, count in sequences.items():
        by_free_space[
            capacity - sum(length * quantity for length, quantity in pattern)
        ][pattern] = count
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            space = next(
                (space for space in range(length, capacity) if by_free_space[space]),
                capacity,
            )
            pattern, available = (
                by_free_space[space].popitem() if space < capacity else ((), remaining)
            )
            per_sequence = min(space // length, remaining)
            filled = min(available, remaining // per_sequence)
            if pattern and filled < available:
                by_free_space[space][pattern] = available - filled
            piece_counts = Counter(dict(pattern)) + Counter({length: per_sequence})
            by_free_space[space - per_sequence * length][
                _to_pattern(piece_counts)
            ] += filled
            remaining -= filled * per_sequence
    return Counter(
        {pattern: count for group in by_free_space for pattern, count in group.items()}
    )


def _update_primal_dual(
    patterns: list[Pattern], usage: np.ndarray, prices: np.ndarray, demand: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Alternate primal (usage) and dual (price) updates.

    Return the usage, the prices, and each pattern's share of the coverage of its lengths.
    """
    pattern_ids, _ = spans.expand_segments(
        np.array([len(pattern) for pattern in patterns])
    )
    lengths, quantities = np.array(
        [entry for pattern in patterns for entry in pattern]
    ).T.copy()
    demand_shares = quantities / demand[lengths]
    step_sizes = _USE_RATE / np.bincount(pattern_ids, quantities)
    # Cap usage so that no pattern covers more than twice the demand for any of its lengths.
    max_log_usage = np.full(len(usage), np.inf)
    np.minimum.at(max_log_usage, pattern_ids, np.log(2 / demand_shares))

    def compute_log_shortage() -> np.ndarray:
        coverage = np.bincount(lengths, usage[pattern_ids] * demand_shares, len(demand))
        return -np.log(np.where(coverage > 0, coverage, 1))

    shortage = compute_log_shortage()
    for _ in range(_UPDATES_PER_PASS):
        gain = step_sizes * (np.bincount(pattern_ids, quantities * prices[lengths]) - 1)
        usage = np.exp((np.log(usage) + gain).clip(-2 * _USE_RATE, max_log_usage))
        prev_shortage = shortage
        shortage = compute_log_shortage()
        # Extrapolate the shortage to damp oscillation between usage and prices.
        prices = prices + _PRICE_RATE * (
            shortage + _LOOKAHEAD * (shortage - prev_shortage)
        )
    return (
        usage,
        prices,
        np.bincount(
            pattern_ids, usage[pattern_ids] * demand_shares * np.exp(shortage[lengths])
        ),
    )


def _find_max_value_patterns(prices: np.ndarray, penalty: float) -> list[Pattern]:
    """Solve the knapsack at every capacity, and extend each length to its highest-value pattern."""
    capacity = len(prices) - 1
    best_value = np.zeros(capacity + 1)
    last_piece = [0] * (capacity + 1)
    gains = np.where(prices > penalty, prices - penalty, -np.inf)
    for space in range(1, capacity + 1):
        candidates = gains[space:0:-1] + best_value[:space]
        remainder = int(candidates.argmax())
        if candidates[remainder] > 0:
            best_value[space], last_piece[space] = (
                candidates[remainder],
                space - remainder,
            )
    patterns = []
    for length in np.flatnonzero(prices).tolist():
        piece_counts, space = Counter([length]), capacity - length
        while last_piece[space]:
            piece_counts[last_piece[space]] += 1
            space -= last_piece[space]
        if (
            sum(prices[piece] * quantity for piece, quantity in piece_counts.items())
            > 0.999
        ):
            patterns.append(_to_pattern(piece_counts))
    return patterns


def _allocate_sequences(
    pattern: Pattern, max_count: int, remaining: np.ndarray, sequences: Counter
) -> None:
    """Allocate up to ``max_count`` sequences of a pattern, limited by the remaining demand."""
    count = min(
        max_count, *(int(remaining[length]) // quantity for length, quantity in pattern)
    )
    if count:
        sequences[pattern] += count
        for length, quantity in pattern:
            remaining[length] -= count * quantity


def _to_pattern(piece_counts: Counter) -> Pattern:
    return tuple(sorted(piece_counts.items(), reverse=True))
