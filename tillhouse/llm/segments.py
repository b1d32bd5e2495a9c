"""Find the maximal-scoring contiguous segments in a sequence of scores."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    """The half-open range `[start, end)`, with the cumulative score before and after it."""

    start: int
    end: int
    before: float
    after: float

    @property
    def score(self) -> float:
        """The sum of the scores in the segment."""
        return self.after - self.before


def maximal_segments(scores: Iterable[float]) -> list[Segment]:
    """Return all maximal-scoring segments in order, in linear time (Ruzzo and Tompa, 1999).

    Equivalent to selecting the highest-scoring segment, then recursing to its left and right.
    """
    segments: list[Segment] = []
    # For each segment, the index of the nearest earlier one with a lower starting total, or -1.
    predecessors: list[int] = []
    running_total = 0.0
    for position, score in enumerate(scores):
        current = Segment(position, position + 1, running_total, running_total + score)
        running_total = current.after
        if score <= 0:
            continue
        index = len(segments) - 1
        while index >= 0:
            previous = segments[index]
            if previous.before < current.before and previous.after >= current.after:
                break
            next_index = predecessors[index]
            if previous.before < current.before:
                current = Segment(
                    previous.start, current.end, previous.before, current.after
                )
                del segments[index:], predecessors[index:]
            index = next_index
        segments.append(current)
        predecessors.append(index)
    return segments
