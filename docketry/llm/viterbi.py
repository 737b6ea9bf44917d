"""Viterbi decoding of word sequences with a constant penalty for each label transition."""

import numpy as np

# A batch's words are concatenated and split into lanes of this length, which are processed in vectorized lockstep.
LANE_WORDS = 64


def _forward_pass(scores: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Return the score of the best path ending at each label and word, relative to the best path at that word.

    Each lane starts from a speculative state and is recomputed if the previous lane ends in a different one. With a
    bounded penalty, paths soon become independent of their initial state, so two passes usually converge to the
    result of a sequential pass. Integer arithmetic makes the result exact.
    """
    num_labels, num_words = scores.shape
    padding = -num_words % LANE_WORDS
    by_step = (
        np.pad(scores, [(0, 0), (0, padding)])
        .reshape(num_labels, -1, LANE_WORDS)
        .transpose(2, 0, 1)
        .copy()
    )
    switch_scores = np.pad(-penalties, (0, padding)).reshape(-1, LANE_WORDS).T.copy()
    path_scores = np.empty_like(by_step)
    initial_states = np.zeros_like(by_step[0])
    stale_lanes = np.arange(by_step.shape[2])
    while len(stale_lanes):
        state = initial_states.take(stale_lanes, axis=1)
        steps = by_step.take(stale_lanes, axis=2)
        for step, switch_score in zip(steps, switch_scores.take(stale_lanes, axis=1)):
            step += np.maximum(state, switch_score)
            step -= step.max(axis=0)
            state = step
        path_scores[:, :, stale_lanes] = steps
        stale_lanes = (
            np.flatnonzero(
                (initial_states[:, 1:] != path_scores[-1, :, :-1]).any(axis=0)
            )
            + 1
        )
        initial_states[:, 1:] = path_scores[-1, :, :-1]
    return path_scores.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_words]


def best_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and label of each span, in order, on the paths that maximize score minus penalties.

    ``scores`` is an int32 matrix of shape (labels, words), and ``offsets`` splits the words into sequences. Ties are
    broken by preferring the path that keeps its label longer when backtracking, and then the lower label.
    """
    num_words = scores.shape[1]
    if not num_words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    is_nonempty = np.diff(offsets) > 0
    is_sequence_start = np.zeros(num_words, bool)
    is_sequence_start[offsets[:-1][is_nonempty]] = True
    path_scores = _forward_pass(
        scores, np.where(is_sequence_start, 0, penalty).astype(np.int32)
    )
    is_span_start = is_sequence_start | np.roll(path_scores < -penalty, 1, axis=1)
    span_start = np.maximum.accumulate(
        is_span_start * np.arange(num_words, dtype=np.int32), axis=1
    )

    spans, ends = [], offsets[1:][is_nonempty] - 1
    while len(ends):
        labels = path_scores[:, ends].argmax(axis=0)
        starts = span_start[labels, ends]
        spans.append(np.stack([starts, labels]))
        ends = starts[~is_sequence_start[starts]] - 1
    starts, labels = np.concatenate(spans, axis=1)
    order = np.argsort(starts)
    return starts[order], labels[order]
