"""Batched Viterbi decoding with a constant penalty for switching state."""

from __future__ import annotations

import numpy as np

from lexmast.llm.arrays import Ragged, run_offsets


def viterbi_decode(sequences: Ragged, scores: np.ndarray, penalty: float) -> np.ndarray:
    """Return each observation's state on the path maximising total score minus switch penalties.

    If a run of observations favours one state by a total margin above twice the penalty, every
    optimal path assigns it that state. Only the segments between such runs are decoded, as a batch.

    Args:
        sequences: Observations, as row indices into ``scores``.
        scores: Emission scores of shape (observation types, states).
    """
    states = scores.argmax(axis=1).take(sequences.values)
    if scores.shape[1] == 1:
        return states
    second_best, best = np.sort(scores, axis=1)[:, -2:].T
    runs = run_offsets(Ragged(states, sequences.offsets))
    margins = Ragged((best - second_best).take(sequences.values), runs).sums()
    is_ambiguous = np.repeat(margins <= 2 * penalty, np.diff(runs))

    boundaries = run_offsets(Ragged(is_ambiguous, sequences.offsets))
    segments = np.flatnonzero(is_ambiguous[boundaries[:-1]])
    segments = segments[np.argsort(-np.diff(boundaries)[segments])]
    starts = boundaries[segments]
    ends = boundaries[segments + 1]
    # Segments are sorted longest first, so the first n_active[step] are still active at each step.
    n_active = np.searchsorted(
        starts - ends, -np.arange((ends - starts).max(initial=0))
    )

    path_scores = np.zeros((len(starts), scores.shape[1]))
    follows_run = np.flatnonzero(~np.isin(starts, sequences.offsets))
    path_scores[follows_run, states[starts[follows_run] - 1]] += penalty
    backpointers = []
    for step, n in enumerate(n_active):
        switch_scores = path_scores[:n].max(axis=1, keepdims=True) - penalty
        backpointers.append(
            (path_scores[:n] >= switch_scores, path_scores[:n].argmax(axis=1))
        )
        path_scores[:n] = (
            np.maximum(path_scores[:n], switch_scores)
            + scores[sequences.values[starts[:n] + step]]
        )
    precedes_run = np.flatnonzero(~np.isin(ends, sequences.offsets))
    path_scores[precedes_run, states[ends[precedes_run]]] += penalty

    current = path_scores.argmax(axis=1)
    for step, (keeps_state, best_previous) in reversed(list(enumerate(backpointers))):
        n = len(best_previous)
        states[starts[:n] + step] = current[:n]
        current[:n] = np.where(
            keeps_state[np.arange(n), current[:n]], current[:n], best_previous
        )
    return states
