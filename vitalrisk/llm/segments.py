"""Linear-time algorithms for finding maximum-scoring segments of a sequence."""

from __future__ import annotations

from collections.abc import Iterable


def find_best_segment(scores: Iterable[float]) -> tuple[int, int]:
    """Return the first maximum-sum segment `[start, end)`, empty if no score is positive."""
    best_span = (0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum > best_sum:
            best_span, best_sum = (start, end), running_sum
        elif running_sum <= 0:
            start, running_sum = end, 0.0
    return best_span


def find_maximal_segments(
    positives: Iterable[tuple[int, float, float]],
) -> list[tuple[int, int, float]]:
    """Return all maximal-scoring segments as `(first, last, score)` (Ruzzo and Tompa, 1999).

    Each item of `positives` is a position with a positive score and the prefix sums before and
    after it. Negative scores only affect these sums, so the scan takes one step per positive score.
    """
    # Each candidate also stores the index of the nearest earlier one with a lower starting sum.
    candidates: list[tuple[int, int, float, float, int]] = []
    for position, start_sum, end_sum in positives:
        first, prev_idx = position, len(candidates) - 1
        while True:
            while prev_idx >= 0 and candidates[prev_idx][2] >= start_sum:
                prev_idx = candidates[prev_idx][4]
            if prev_idx < 0 or candidates[prev_idx][3] >= end_sum:
                break
            merge_idx = prev_idx
            first, _, start_sum, _, prev_idx = candidates[merge_idx]
            del candidates[merge_idx:]
        candidates.append((first, position, start_sum, end_sum, prev_idx))
    return [
        (first, last, end_sum - start_sum)
        for first, last, start_sum, end_sum, _ in candidates
    ]
