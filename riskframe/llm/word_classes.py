"""Exchange clustering (Martin, Liermann and Ney, 1998): find word classes that maximize class bigram likelihood."""

from __future__ import annotations

import numpy as np

MIN_GAIN = 1e-6


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def class_bigrams(
    bigrams: np.ndarray, assignments: np.ndarray, num_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    one_hot = np.eye(num_classes)[assignments]
    return one_hot.T @ bigrams @ one_hot


def log_likelihood(transitions: np.ndarray) -> float:
    """Compute the class-dependent part of the training text's log-likelihood."""
    return float(
        _n_log_n(transitions).sum()
        - sum(_n_log_n(transitions.sum(axis)).sum() for axis in (0, 1))
    )


def _n_log_n_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + increments) - _n_log_n(counts)


def move_gains(
    transitions: np.ndarray,
    old_class: np.ndarray,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Compute the log-likelihood gain of moving each word (row) individually from ``old_class`` to each class (column).

    ``outgoing`` and ``incoming`` count its successors and predecessors by class, excluding repeats (``self_loops``).
    """
    words = np.arange(len(old_class))
    num_classes = len(transitions)
    diagonal = transitions.diagonal()
    # The four cells where the old and new classes intersect get both row and column updates.
    intra_class = outgoing + incoming + self_loops[:, None]
    gains = (
        _n_log_n_delta(diagonal, intra_class)
        + _n_log_n_delta(diagonal[old_class], -intra_class[words, old_class])[:, None]
    )
    for matrix, forward, backward in (
        (transitions, outgoing, incoming),
        (transitions.T, incoming, outgoing),
    ):
        class_totals = matrix.sum(axis=1)
        word_totals = forward.sum(axis=1) + self_loops
        gains -= (
            _n_log_n_delta(class_totals, word_totals[:, None])
            + _n_log_n_delta(class_totals[old_class], -word_totals)[:, None]
        )
        inter_class = forward.copy()
        old_rows = matrix[old_class]
        current_terms = _n_log_n(matrix)[old_class]
        inter_class[words, old_class] = 0
        remaining_terms = _n_log_n(old_rows - inter_class)
        gains += (
            (remaining_terms - current_terms).sum(axis=1, keepdims=True)
            + _n_log_n(old_rows - inter_class + backward[words, old_class, None])
            - remaining_terms
        )

        # Many words share a (count, neighbour class) pair, so compute its effect on each target class only once.
        word_ids, class_ids = np.nonzero(inter_class)
        keys, inverse = np.unique(
            inter_class[word_ids, class_ids].astype(np.int64) * num_classes + class_ids,
            return_inverse=True,
        )
        insertion_gains = (
            _n_log_n(matrix[:, keys % num_classes] + keys // num_classes)
            - _n_log_n(matrix)[:, keys % num_classes]
        )
        insertion_gains[keys % num_classes, np.arange(len(keys))] = 0
        starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
        gains[word_ids[starts]] += np.transpose(
            [np.add.reduceat(row.take(inverse), starts) for row in insertion_gains]
        )
    gains[words, old_class] = 0
    return gains


def exchange_classes(
    bigrams: np.ndarray, num_classes: int, max_sweeps: int = 12
) -> np.ndarray:
    """Assign a class to each word, where ``bigrams[i, j]`` counts how often word j follows word i.

    The most frequent words start in singleton classes and the rest in the last class. Each word is then greedily moved
    to the class with the largest likelihood gain, until convergence or for at most ``max_sweeps`` sweeps.
    """
    out_totals = bigrams.sum(axis=1)
    in_totals = bigrams.sum(axis=0)
    by_frequency = np.argsort(-in_totals, kind="stable")
    assignments = np.minimum(np.argsort(by_frequency), num_classes - 1)
    transitions = class_bigrams(bigrams, assignments, num_classes)

    for _ in range(max_sweeps):
        previous_assignments = assignments.copy()
        for word in by_frequency[(out_totals + in_totals)[by_frequency] > 0]:
            old_class = assignments[word]
            self_loops = bigrams[word, word]
            outgoing, incoming = (
                np.bincount(assignments, counts, num_classes)
                for counts in (bigrams[word], bigrams[:, word])
            )
            outgoing[old_class] -= self_loops
            incoming[old_class] -= self_loops
            transitions[old_class] -= outgoing
            transitions[:, old_class] -= incoming
            transitions[old_class, old_class] -= self_loops

            current_terms = _n_log_n(transitions)
            diagonal = transitions.diagonal()
            deltas = (
                _n_log_n(transitions + outgoing)
                - current_terms
                + (_n_log_n(transitions + incoming[:, None]) - current_terms).T
            )
            np.fill_diagonal(
                deltas,
                _n_log_n(diagonal + outgoing + incoming + self_loops)
                - current_terms.diagonal(),
            )
            gains = deltas.sum(axis=1)
            marginals = np.stack(
                [transitions.sum(axis=1) + incoming, transitions.sum(axis=0) + outgoing]
            )
            gains -= (
                _n_log_n(marginals + [[out_totals[word]], [in_totals[word]]])
                - _n_log_n(marginals)
            ).sum(axis=0)

            new_class = assignments[word] = (
                gains.argmax()
                if gains.max() > gains[old_class] + MIN_GAIN
                else old_class
            )
            transitions[new_class] += outgoing
            transitions[:, new_class] += incoming
            transitions[new_class, new_class] += self_loops
        if np.array_equal(assignments, previous_assignments):
            break
    return assignments
