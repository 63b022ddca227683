"""Exchange algorithm (Martin, Liermann and Ney, 1998) for Brown word clustering (Brown et al., 1992)."""

from __future__ import annotations

import numpy as np

from topicloom.llm.kernels.ragged import factorize

_WORDS_PER_BATCH = 2048


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, num_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into a matrix of class transition counts."""
    one_hot = np.eye(num_classes)[classes]
    return one_hot.T @ bigrams @ one_hot


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the training log likelihood."""
    marginal_terms = (
        _n_log_n(transitions.sum(axis=0)).sum()
        + _n_log_n(transitions.sum(axis=1)).sum()
    )
    return float(_n_log_n(transitions).sum() - marginal_terms)


def cluster(bigrams: np.ndarray, num_classes: int, passes: int) -> np.ndarray:
    """Assign each word a class from bigram counts. Class 0 is reserved for word 0, the text boundary token.

    All other words start in one class. Each pass visits them in descending frequency and moves each
    to the class with the highest likelihood gain, stopping early on convergence. The first pass applies
    a complexity penalty to new classes, so that noise between similar words does not exhaust the classes.
    """
    order = 1 + np.argsort(-bigrams[1:].sum(axis=1), kind="stable")
    classes = np.minimum(np.arange(len(bigrams)), 1)
    transitions = count_class_bigrams(bigrams, classes, num_classes)
    observed_words = order[bigrams.any(axis=1)[order]]

    def update_transitions(class_id: int, sign: int) -> None:
        transitions[class_id] += sign * following
        transitions[:, class_id] += sign * preceding
        transitions[class_id, class_id] += sign * self_loops

    for new_class_penalty in [
        num_classes * np.log1p(bigrams.sum()),
        *[0] * (passes - 1),
    ]:
        previous_classes = classes.copy()
        for word in observed_words:
            current, self_loops = classes[word], bigrams[word, word]
            following, preceding = (
                np.bincount(classes, counts, num_classes)
                for counts in (bigrams[word], bigrams[:, word])
            )
            following[current] -= self_loops
            preceding[current] -= self_loops
            update_transitions(current, -1)
            gains = _insertion_gains(
                transitions, following, preceding, self_loops
            ) - new_class_penalty * ~transitions.any(axis=1)
            best = 1 + int(np.argmax(gains[1:]))
            classes[word] = best if gains[best] > gains[current] + 1e-6 else current
            update_transitions(classes[word], 1)
        if not new_class_penalty and np.array_equal(classes, previous_classes):
            break
    return classes


def _insertion_gains(
    transitions: np.ndarray,
    following: np.ndarray,
    preceding: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return the likelihood gain from inserting a word with the given neighbour counts into each class."""
    base = _n_log_n(transitions)
    diagonal = transitions.diagonal()
    row_gains = _n_log_n(transitions + following) - base
    col_gains = _n_log_n(transitions + preceding[:, None]) - base
    gains = (
        row_gains.sum(axis=1)
        - row_gains.diagonal()
        + col_gains.sum(axis=0)
        - col_gains.diagonal()
    )
    gains += _n_log_n(diagonal + following + preceding + self_loops) - base.diagonal()
    # The word's bigrams count towards its neighbours' marginals regardless of its target class.
    marginals = transitions.sum(axis=1) + preceding, transitions.sum(axis=0) + following
    for marginal, neighbours in zip(marginals, (following, preceding)):
        gains -= _n_log_n(marginal + neighbours.sum() + self_loops) - _n_log_n(marginal)
    return gains


def best_classes(
    transitions: np.ndarray,
    classes: np.ndarray,
    self_loops: np.ndarray,
    word_ids: np.ndarray,
    context_ids: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Return the highest-gain class for each word, holding all other words fixed. Class 0 is unchanged.

    ``word_ids``, ``context_ids`` and ``counts`` form a sparse (COO) matrix of neighbour counts, excluding
    self-loops. A context id is the next word's class, or the number of classes plus the previous word's
    class. ``self_loops`` counts how often each word follows itself.
    """
    width, best = 2 * len(transitions), classes.copy()
    starts = range(0, len(classes), _WORDS_PER_BATCH)
    word_ids = word_ids.astype(np.int64)
    batch_ids = (word_ids // _WORDS_PER_BATCH).astype(np.min_scalar_type(len(starts)))
    ends = np.cumsum(np.bincount(batch_ids, minlength=len(starts)))
    for start, indices in zip(
        starts, np.split(np.argsort(batch_ids, kind="stable"), ends)
    ):
        batch = slice(start, start + _WORDS_PER_BATCH)
        current = classes[batch].astype(np.int64)
        contexts = np.bincount(
            (word_ids[indices] - start) * width + context_ids[indices],
            counts[indices],
            len(current) * width,
        )
        gains = move_gains(
            transitions, current, contexts.reshape(-1, width), self_loops[batch]
        )
        gains[:, 0] = -np.inf
        target = gains.argmax(axis=1)
        best[batch] = np.where(
            (gains[np.arange(len(current)), target] > 1e-6) & (current > 0),
            target,
            current,
        )
    return best


def move_gains(
    transitions: np.ndarray,
    current: np.ndarray,
    contexts: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return the word-by-class matrix of likelihood gains from moving a single word out of its ``current`` class."""
    num_classes = len(transitions)
    all_rows = np.arange(len(current))
    stacked = np.vstack([transitions.T, transitions])
    nonzero = np.flatnonzero(contexts > 0)
    word_ids = nonzero // (2 * num_classes)
    counts = contexts.take(nonzero).astype(np.int64)
    context_ids = nonzero - word_ids * 2 * num_classes

    # Most counts are 1 and the rest have few distinct values, so compute each distinct delta only once.
    gains = (contexts == 1).astype(float) @ _n_log_n_delta(stacked, 1)
    is_repeated = counts > 1
    uniques, codes = factorize(
        counts[is_repeated] * 2 * num_classes + context_ids[is_repeated]
    )
    deltas = _n_log_n_delta(
        stacked[uniques % (2 * num_classes)], uniques[:, None] // (2 * num_classes)
    )
    unique_words, starts = np.unique(word_ids[is_repeated], return_index=True)
    gains[unique_words] += np.add.reduceat(deltas[codes], starts)
    removal_gains = np.bincount(
        word_ids,
        _n_log_n_delta(stacked[context_ids, current[word_ids]], -counts),
        len(current),
    )

    # Correct the four cells where the source and target classes intersect: they get both row and column updates.
    following = contexts[:, :num_classes]
    preceding = contexts[:, num_classes:]
    diagonal = transitions.diagonal()
    current_following = following[all_rows, current]
    current_preceding = preceding[all_rows, current]
    removal_gains = removal_gains + _interaction_term(
        diagonal[current], -current_following, -current_preceding
    )
    removal_gains += _n_log_n_delta(
        diagonal[current] - current_following - current_preceding, -self_loops
    )
    following_coords = _filter_arrays(context_ids < num_classes, word_ids, context_ids)
    rows, cols = _filter_arrays(preceding[following_coords] > 0, *following_coords)
    gains[rows, cols] += _interaction_term(
        diagonal[cols], following[rows, cols], preceding[rows, cols]
    )
    rows, cols = _filter_arrays(
        current_preceding[following_coords[0]] > 0, *following_coords
    )
    gains[rows, cols] += _interaction_term(
        transitions[current[rows], cols],
        current_preceding[rows],
        -following[rows, cols],
    )
    rows, cols = _filter_arrays(
        (context_ids >= num_classes) & (current_following[word_ids] > 0),
        word_ids,
        context_ids - num_classes,
    )
    gains[rows, cols] += _interaction_term(
        transitions[cols, current[rows]],
        current_following[rows],
        -preceding[rows, cols],
    )
    rows = np.flatnonzero(self_loops)
    gains[rows] += _n_log_n_delta(
        diagonal + following[rows] + preceding[rows], self_loops[rows, None]
    )

    # A word has as many predecessors as successors, so the row and column marginals change equally.
    marginal = transitions.sum(axis=1)
    totals = following.sum(axis=1) + self_loops
    uniques, codes = factorize(totals)
    gains -= (2 * _n_log_n_delta(marginal, uniques[:, None]))[codes]
    gains += (removal_gains - 2 * _n_log_n_delta(marginal[current], -totals))[:, None]
    gains[all_rows, current] = 0
    return gains


def _filter_arrays(mask: np.ndarray, *arrays: np.ndarray) -> tuple[np.ndarray, ...]:
    indices = np.flatnonzero(mask)
    return tuple(array.take(indices) for array in arrays)


def _n_log_n_delta(counts: np.ndarray, delta: np.ndarray | int) -> np.ndarray:
    return _n_log_n(counts + delta) - _n_log_n(counts)


def _interaction_term(
    counts: np.ndarray, delta_a: np.ndarray, delta_b: np.ndarray
) -> np.ndarray:
    """Return the joint effect of two count deltas on n log n, minus their individual effects."""
    return _n_log_n_delta(counts + delta_a, delta_b) - _n_log_n_delta(counts, delta_b)
