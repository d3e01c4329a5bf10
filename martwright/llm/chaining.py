"""Collinear chaining of seed matches between two texts, and alignment along a chain."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import compress, count, islice
from operator import ne
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

GAP_COST = 0.05
MAX_GAP_WORDS = 200
MAX_MATCH_WORDS = 256
MAX_GAP_EDITS = 20
MAX_EXTENSION_EDITS = 4
ANCHOR_WORDS = 4
# An isolated word match more than this many diagonals off the alignment is treated as noise and cannot end a passage.
SINGLE_WORD_SHIFT = 2
# With at least this many candidate positions for an anchor, a vectorized prefilter is faster than aligning each one.
MANY_PLACES = 6


class Match(NamedTuple):
    """An alignment of words `start` to `end` of a text with `source_start` to `source_end` of a source text."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0

    @property
    def words(self) -> int:
        """The word count of the longer of the two spans."""
        return max(self.end - self.start, self.source_end - self.source_start)

    @property
    def identity(self) -> float:
        return 1 - self.edits / max(self.words, 1)

    def gap_to(self, next_match: Match) -> Match:
        return Match(
            self.end, next_match.start, self.source_end, next_match.source_start
        )


class MaxFenwickTree:
    """A Fenwick tree supporting point increases and prefix-maximum queries in O(log n) time."""

    def __init__(self, size: int, min_value: tuple) -> None:
        self._nodes = [min_value] * (size + 1)

    def raise_to(self, index: int, value: tuple) -> None:
        """Increase the entry at the 1-based `index` to at least `value`."""
        nodes = self._nodes
        while index < len(nodes) and nodes[index] < value:
            nodes[index] = value
            index += index & -index

    def largest(self, index: int) -> tuple:
        best = self._nodes[0]
        while index:
            if self._nodes[index] > best:
                best = self._nodes[index]
            index &= index - 1
        return best


def seed_runs(
    positions: np.ndarray, is_new_diagonal: np.ndarray, seed_words: int, max_step: int
) -> np.ndarray:
    """Merge seeds within `max_step` on the same diagonal into matches, returning their first and last seed indices.

    `positions` must ascend per diagonal. Matches on a diagonal do not overlap and have at most `MAX_MATCH_WORDS` words.
    """
    steps = np.diff(positions, prepend=0)
    is_first = is_new_diagonal | (steps > max(max_step, seed_words - 1))
    first_idx = np.flatnonzero(is_first)
    last_idx = np.flatnonzero(np.roll(is_first, -1))
    gap_counts = np.cumsum(steps > max_step)
    is_single_match = (gap_counts[first_idx] == gap_counts[last_idx]) & (
        positions[last_idx] - positions[first_idx] + seed_words <= MAX_MATCH_WORDS
    )
    splits = []
    for first, end in zip(
        first_idx[~is_single_match].tolist(), (last_idx[~is_single_match] + 1).tolist()
    ):
        while first < end:
            next_gap = bisect_right(gap_counts, gap_counts[first], first, end)
            last = (
                bisect_right(
                    positions,
                    positions[first] + MAX_MATCH_WORDS - seed_words,
                    first + 1,
                    next_gap,
                )
                - 1
            )
            splits.append((first, last))
            first = bisect_left(positions, positions[last] + seed_words, last, end)
    return np.sort(
        np.hstack(
            [
                [first_idx[is_single_match], last_idx[is_single_match]],
                np.array(splits, np.int64).reshape(-1, 2).T,
            ]
        )
    )


def chain_scores(matches: Sequence[Match]) -> tuple[list[float], list[int]]:
    """Return the best chain score ending at each match and its predecessor index (or -1). Input is sorted by start.

    A chain ascends in both texts without overlap. Its score is its matched word count minus `GAP_COST` for each
    word skipped in either text. The gap cost separates into one term per match, so the best predecessor is a prefix
    maximum over source positions among the matches that have already ended.
    """
    source_ends = sorted({match.source_end for match in matches})
    tree = MaxFenwickTree(len(source_ends), (float("-inf"), -1))
    pending = sorted(range(len(matches)), key=lambda index: -matches[index].end)
    scores, predecessors = [], []
    for match in matches:
        while (prev_match := matches[pending[-1]]).end <= match.start:
            index = pending.pop()
            adjusted_score = scores[index] + GAP_COST * (
                prev_match.end + prev_match.source_end
            )
            tree.raise_to(
                bisect_right(source_ends, prev_match.source_end),
                (adjusted_score, index),
            )
        adjusted_score, index = tree.largest(
            bisect_right(source_ends, match.source_start)
        )
        prefix_score = adjusted_score - GAP_COST * (match.start + match.source_start)
        scores.append(match.end - match.start + max(prefix_score, 0))
        predecessors.append(index if prefix_score > 0 else -1)
    return scores, predecessors


def best_chains(matches: Sequence[Match]) -> list[list[Match]]:
    """Partition the matches into chains, highest score first, splitting at gaps longer than `MAX_GAP_WORDS`."""
    if len(matches) == 1:
        return [list(matches)]
    scores, predecessors = chain_scores(matches)
    chains, visited = [], {-1}
    for index in sorted(range(len(matches)), key=lambda index: -scores[index]):
        next_match = None
        while index not in visited:
            visited.add(index)
            match = matches[index]
            if not next_match or match.gap_to(next_match).words > MAX_GAP_WORDS:
                chains.append([])
            chains[-1].append(match)
            next_match, index = match, predecessors[index]
    return [chain[::-1] for chain in chains]


def max_allowed_edits(words: int, min_identity: float) -> int:
    """Return the maximum number of edits a passage of this length can have and still meet `min_identity`."""
    return int(words * (1 - min_identity) + 1e-9)


def align_passages(
    words: Sequence,
    source: Sequence,
    chain: Sequence[Match],
    min_identity: float,
    min_words: int,
) -> list[Match]:
    """Align the two word lists along the chain's matches, splitting where they diverge, and extend each end.

    Returns passages of at least `min_words` words. Uncovered matches are extended as far as `min_identity` allows.
    """

    def align_match(match: Match) -> Match:
        start, end, source_start, source_end, _ = match
        edits = edit_distance(
            words[start:end], source[source_start:source_end], MAX_GAP_EDITS
        )
        return Match(start, end, source_start, source_end, edits)

    min_matches, candidate_mask, source_mask = (
        min_words - max_allowed_edits(min_words, min_identity),
        None,
        None,
    )
    if chain and chain[-1].end - chain[0].start < min_words:
        candidate_mask = _may_be_in_passage(
            words, set(source), min_identity, min_words, min_matches
        )
        if not candidate_mask[chain[0].start : chain[-1].end].any():
            return []

    passages: list[Match] = []
    for match in map(align_match, chain):
        if passages:
            last = passages[-1]
            gap = align_match(last.gap_to(match))
            edits = last.edits + gap.edits + match.edits
            merged = Match(
                last.start, match.end, last.source_start, match.source_end, edits
            )
            if gap.edits <= MAX_GAP_EDITS and merged.identity >= min_identity:
                passages[-1] = merged
                continue
        passages.append(match)
    edit_penalty = 1 / max(1 - min_identity, 1e-9)
    extended = (
        _extend_passage(words, source, passage, edit_penalty) for passage in passages
    )
    results = [
        p
        for p in extended
        if p.end - p.start >= min_words and p.identity >= min_identity
    ]
    for match in chain:
        size = min(
            match.end - match.start, match.source_end - match.source_start, ANCHOR_WORDS
        )
        for start, source_start in dict.fromkeys(
            [
                (match.start, match.source_start),
                (match.end - size, match.source_end - size),
            ]
        ):
            if not size or any(
                p.start <= start and start + size <= p.end for p in results
            ):
                continue
            if candidate_mask is None:
                candidate_mask = _may_be_in_passage(
                    words, set(source), min_identity, min_words, min_matches
                )
            if not candidate_mask[start]:
                continue
            if source_mask is None:
                source_mask = _may_be_in_passage(
                    source, set(words), min_identity, min_matches, min_matches
                )
            positions = [
                pos
                for pos in _nearby_occurrences(source, source_start, size)
                if source_mask[pos]
            ]
            if len(positions) >= MANY_PLACES:
                positions = _candidate_anchor_positions(
                    words, source, start, size, positions, min_identity, min_words
                )
            anchors = (
                align_match(Match(start, start + size, pos, pos + size))
                for pos in positions
            )
            extended_anchors = (
                _stretched(words, source, anchor, min_identity, min_words)
                for anchor in anchors
            )
            results += islice(filter(None, extended_anchors), 1)
    return results


def _may_be_in_passage(
    words: Sequence, vocab: set, min_identity: float, min_words: int, min_matches: int
) -> np.ndarray:
    """Flag words in a possible passage: a long enough span with both ends and `min_identity` of words in `vocab`."""
    positions = np.frombuffer(bytes(map(vocab.__contains__, words)), bool).nonzero()[0]
    if len(positions) < min_matches:
        return np.zeros(len(words) + 1, bool)
    first_idx = np.arange(len(positions))
    scores = first_idx - min_identity * positions
    last_idx = (
        len(positions)
        - 1
        - np.searchsorted(
            np.maximum.accumulate(scores[::-1]), scores - (1 - min_identity) - 1e-6
        )
    )
    ends = positions[last_idx] + 1
    end_by_start = np.zeros(len(words) + 1, np.int64)
    end_by_start[positions] = ends * (
        (ends - positions >= min_words) & (last_idx - first_idx + 1 >= min_matches)
    )
    return np.maximum.accumulate(end_by_start) > np.arange(len(end_by_start))


def _candidate_anchor_positions(
    words: Sequence,
    source: Sequence,
    start: int,
    size: int,
    positions: list[int],
    min_identity: float,
    min_words: int,
) -> Iterator[int]:
    """Yield the anchor's first source position, then any others from which it can be extended far enough."""
    yield positions[0]
    candidates, word_ids = np.array(positions[1:]), {}
    min_pos = int(candidates.min())
    max_pos = int(candidates.max())
    contexts = (
        words[max(start - MAX_GAP_WORDS, 0) : start][::-1],
        source[max(min_pos - MAX_GAP_WORDS, 0) : max_pos][::-1],
        words[start + size : start + size + MAX_GAP_WORDS],
        source[min_pos + size : max_pos + size + MAX_GAP_WORDS],
    )
    encoded = [
        np.array([word_ids.setdefault(word, len(word_ids)) for word in seq], np.int16)
        for seq in contexts
    ]
    edit_budget = max_allowed_edits(min_words, min_identity)
    edit_rate = 1 - min_identity
    before = _batch_wavefront_ends(
        *encoded[:2], max_pos - candidates, edit_budget, edit_rate
    )
    after = _batch_wavefront_ends(
        *encoded[2:], candidates - min_pos, edit_budget, edit_rate
    )
    lengths, source_lengths = before[:, :, None] + size + after[:, None]
    edits = np.add.outer(np.arange(before.shape[1]), np.arange(after.shape[1]))[
        ..., None
    ]
    meets_thresholds = (lengths >= min_words) & (
        edits <= edit_rate * np.maximum(lengths, source_lengths) + 1e-6
    )
    yield from candidates[meets_thresholds.any(axis=(0, 1))].tolist()


def _batch_wavefront_ends(
    left: np.ndarray,
    right: np.ndarray,
    offsets: np.ndarray,
    edit_budget: int,
    edit_rate: float,
) -> np.ndarray:
    """Run the wavefront search of `_stretched`, vectorized over start offsets in `right`.

    Returns the longest extension ending in a word match, by (text, edit count, offset), or a large negative sentinel.
    """
    unreachable = np.int16(-4 * MAX_GAP_WORDS)
    size = len(left)
    # `is_equal[i, size + j - i]` compares the words before i and j; `run_ends` holds where each run of matches ends.
    padded = np.concatenate(
        [np.full(size + 1, -1, np.int16), right, np.full(size + 1, -1, np.int16)]
    )
    width = np.int64(size + len(right) + 1)
    is_equal = (
        sliding_window_view(padded, width)
        == np.concatenate([[-2], left, [-2]], dtype=np.int16)[:, None]
    )
    rows = np.arange(size + 1, dtype=np.int16)[:, None]
    run_ends = rows + is_equal[1:] * (size - rows)
    for row in reversed(range(size)):
        np.minimum(run_ends[row], run_ends[row + 1], out=run_ends[row])
    right_sizes = np.minimum(len(right) - offsets, MAX_GAP_WORDS).astype(np.int16)
    # The wavefront has one row per diagonal shift and one column per offset. Lookups for inactive cells are ignored.
    wavefront = np.zeros((1, len(offsets)), np.int16)
    shifts = np.zeros((1, 1), np.int16)
    limits = np.minimum(right_sizes, size)
    results = []
    for edits in count():
        is_active = wavefront >= 0
        if not is_active.any():
            break
        diagonals = offsets + (size + shifts)
        i = np.minimum(
            run_ends.take(wavefront * width + diagonals, mode="clip"), limits
        )
        ends = (
            np.where(
                is_active & is_equal.take(i * width + diagonals, mode="clip"),
                i,
                unreachable,
            )
            if edits
            else i
        )
        results.append((ends.max(axis=0), (ends + shifts).max(axis=0)))
        frontier = np.full((len(shifts) + 4, len(offsets)), unreachable)
        should_expand = is_active & (
            edits < edit_budget + edit_rate * (i + (np.maximum(shifts, 0) - edits))
        )
        np.copyto(frontier[2:-2], i, where=should_expand)
        shifts = np.arange(-edits - 1, edits + 2, dtype=np.int16)[:, None]
        limits = np.minimum(right_sizes - shifts, size)
        transitions = np.array([frontier[1:-1] + 1, frontier[2:] + 1, frontier[:-2]])
        wavefront = (transitions + (transitions > limits) * unreachable).max(axis=0)
    return np.swapaxes(results, 0, 1)


def _nearby_occurrences(words: Sequence, start: int, size: int) -> Iterator[int]:
    """Yield `start`, then nearby positions of the same n-gram, since a seed in repeated text may match any of them."""
    yield start
    ngram = words[start : start + size]
    for pos in range(
        max(start - MAX_GAP_WORDS, 0), min(start + MAX_GAP_WORDS, len(words))
    ):
        if pos != start and words[pos] == ngram[0] and words[pos : pos + size] == ngram:
            yield pos


def edit_distance(left: Sequence, right: Sequence, max_edits: int) -> int:
    """Return the Levenshtein distance if at most `max_edits`, else the Hamming distance plus the length difference."""
    if left == right:
        return 0
    shorter, longer = sorted((left, right), key=len)
    upper_bound = sum(map(ne, left, right)) + len(longer) - len(shorter)
    # Each word missing from the other sequence costs an edit, which usually proves that the upper bound is optimal.
    lower_bound = len(longer) - min(
        sum(map(set(shorter).__contains__, longer)), len(shorter)
    )
    max_edits = min(max_edits, upper_bound - 1)
    if lower_bound <= max_edits:
        for edits, i, j in _wavefronts(
            left, right, lambda edits, i, j: edits < max_edits
        ):
            if i == len(left) and j == len(right):
                return edits
    return upper_bound


def _get_match_context(
    words: Sequence, source: Sequence, match: Match
) -> tuple[list[Sequence], list[Sequence]]:
    """Return the words before the match (in reverse order) and after it, for both texts."""
    start, end, source_start, source_end, _ = match
    before = [
        seq[max(pos - MAX_GAP_WORDS, 0) : pos][::-1]
        for seq, pos in ((words, start), (source, source_start))
    ]
    return before, [
        seq[pos : pos + MAX_GAP_WORDS]
        for seq, pos in ((words, end), (source, source_end))
    ]


def _stretched(
    words: Sequence,
    source: Sequence,
    anchor: Match,
    min_identity: float,
    min_words: int,
) -> Match | None:
    """Extend the anchor to the valid passage, if any, that ends in matching words and maximizes matches minus edits."""
    edit_budget = max_allowed_edits(min_words, min_identity)
    edit_rate = 1 - min_identity

    def find_endpoints(left: Sequence, right: Sequence) -> list[tuple[int, int, int]]:
        endpoints = []
        for edits, i, j in _wavefronts(
            left,
            right,
            lambda edits, i, j: edits < edit_budget + edit_rate * (max(i, j) - edits),
        ):
            if edits and not (i and j and left[i - 1] == right[j - 1]):
                continue
            is_isolated = edits and not (
                i > 1 and j > 1 and left[i - 2] == right[j - 2]
            )
            if not is_isolated or any(
                abs(j - i - prev_j + prev_i) <= SINGLE_WORD_SHIFT
                for _, prev_i, prev_j in endpoints
            ):
                endpoints.append((edits, i, j))
        return endpoints

    start, end, source_start, source_end, edits = anchor
    before, after = (
        find_endpoints(*context)
        for context in _get_match_context(words, source, anchor)
    )
    candidates = (
        Match(
            start - backward,
            end + forward,
            source_start - source_backward,
            source_end + source_forward,
            edits + edits_before + edits_after,
        )
        for edits_before, backward, source_backward in before
        for edits_after, forward, source_forward in after
        if backward + end - start + forward >= min_words
    )
    passages = (p for p in candidates if p.identity >= min_identity)
    return min(
        passages,
        key=lambda p: (2 * p.edits - (p.end - p.start), p.edits, p),
        default=None,
    )


def _extend_passage(
    words: Sequence, source: Sequence, passage: Match, edit_penalty: float
) -> Match:
    start, end, source_start, source_end, edits = passage
    before, after = _get_match_context(words, source, passage)
    edits_before, backward, source_backward = _best_prefixes(*before, edit_penalty)
    edits_after, forward, source_forward = _best_prefixes(*after, edit_penalty)
    edits += edits_before + edits_after
    return Match(
        start - backward,
        end + forward,
        source_start - source_backward,
        source_end + source_forward,
        edits,
    )


def _best_prefixes(
    left: Sequence, right: Sequence, edit_penalty: float
) -> tuple[int, int, int]:
    """Return the edit count and lengths of the prefix pair that maximizes aligned words minus edit penalties."""
    common_len = next(
        compress(count(), map(ne, left, right)), min(len(left), len(right))
    )
    if edit_penalty >= 4:
        # Without a shared trigram, each edit gains at most three words, so the search terminates before `end`.
        end = (
            common_len
            + 3
            * (int((MAX_EXTENSION_EDITS - 1) * edit_penalty / (edit_penalty - 3)) + 2)
            + 1
        )
        left_trigrams, right_trigrams = (
            zip(
                seq[common_len:end],
                seq[common_len + 1 : end],
                seq[common_len + 2 : end],
            )
            for seq in (left, right)
        )
        if set(left_trigrams).isdisjoint(right_trigrams):
            return 0, common_len, common_len
    best, best_score = (0, 0, 0), 0.0

    def should_expand(edits: int, i: int, j: int) -> bool:
        return (
            min(i, j) - edit_penalty * (edits + 1 - MAX_EXTENSION_EDITS) >= best_score
        )

    for edits, i, j in _wavefronts(left, right, should_expand):
        if (score := min(i, j) - edit_penalty * edits) > best_score:
            best, best_score = (edits, i, j), score
    return best


def _wavefronts(
    left: Sequence, right: Sequence, should_expand: Callable[[int, int, int], bool]
) -> Iterator[tuple[int, int, int]]:
    """Yield each diagonal's furthest (edits, i, j) by increasing edit count, pruning where `should_expand` is false."""
    wavefront = {0: 0}
    left_size = len(left)
    right_size = len(right)
    for edits in count():
        next_wavefront: dict[int, int] = {}
        for diagonal, i in wavefront.items():
            j = i + diagonal
            while i < left_size and j < right_size and left[i] == right[j]:
                i, j = i + 1, j + 1
            yield edits, i, j
            if should_expand(edits, i, j):
                if i < left_size:
                    if j < right_size and next_wavefront.get(diagonal, -1) <= i:
                        next_wavefront[diagonal] = i + 1
                    if next_wavefront.get(diagonal - 1, -1) <= i:
                        next_wavefront[diagonal - 1] = i + 1
                if j < right_size and next_wavefront.get(diagonal + 1, -1) < i:
                    next_wavefront[diagonal + 1] = i
        if not next_wavefront:
            return
        wavefront = next_wavefront
