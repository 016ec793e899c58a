"""NumPy implementation of a hashed maximum-entropy language model with a class-factored softmax.

Tokens are encoded as *slots*: `CLASSES` classes of `CLASS_SIZE` slots each, with slot 0 as the end
token. P(slot | history) is P(class | history) times P(slot | class, history), as in Goodman,
"Classes for Fast Maximum Entropy Training" (2001). Each factor is a softmax over a log prior plus
one row of weights per feature. Rows are selected by feature hashing, so the model size is fixed
regardless of the number of n-grams in the corpus.
"""

from collections.abc import Iterator

import numpy as np

CLASSES = CLASS_SIZE = 32
SLOTS = CLASSES * CLASS_SIZE
END_SLOT = 0
# Context distances for each feature: a bigram, a trigram, and a skip bigram over one word.
FEATURES = ((1,), (1, 2), (2,))
HASH_BITS = 16
WEIGHTS_SHAPE = (len(FEATURES), 1 << HASH_BITS, CLASS_SIZE)
UNSEEN_COUNT = 0.1

BATCH_TOKENS = 2048
# Cap on the combined step size of all tokens that update the same weight row in one batch.
_MAX_STEP = 8.0
_LOGIT_LIMIT = 60.0


class MaxEnt:
    """A maximum-entropy model. With all-zero `weights` it uses only the smoothed `slot_counts`."""

    def __init__(self, slot_counts: np.ndarray, weights: np.ndarray):
        counts = (slot_counts + UNSEEN_COUNT).reshape(CLASSES, CLASS_SIZE)
        counts = np.vstack([counts, counts.sum(axis=1)])
        self._priors = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        self.weights = weights

    def log10_probabilities(self, slots: np.ndarray) -> np.ndarray:
        """Return log10 P(slot | earlier slots in its text). `slots` must hold complete texts."""
        probabilities = np.ones(len(slots))
        for softmax_ids, targets, weight_rows in _iter_softmax_factors(
            slots, _hash_contexts(slots)
        ):
            for batch in _batch_slices(len(slots)):
                exp_logits, normalizers = self._odds(
                    softmax_ids[batch], weight_rows[:, batch]
                )
                probabilities[batch] *= exp_logits[
                    np.arange(len(exp_logits)), targets[batch]
                ]
                probabilities[batch] /= normalizers
        return np.log10(probabilities)

    def learn(self, slots: np.ndarray, rate: float) -> None:
        """Run one epoch of mini-batch gradient ascent on the shuffled tokens of complete texts."""
        order = np.random.default_rng(0).permutation(len(slots))
        for softmax_ids, targets, weight_rows in _iter_softmax_factors(
            slots[order], _hash_contexts(slots)[:, order]
        ):
            for batch in _batch_slices(len(slots)):
                self._step(
                    softmax_ids[batch], targets[batch], weight_rows[:, batch], rate
                )

    def _odds(
        self, softmax_ids: np.ndarray, weight_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        logits = self._priors.take(softmax_ids, axis=0)
        for table, row_indices in zip(self.weights, weight_rows, strict=True):
            logits += table.take(row_indices, axis=0)
        exp_logits = np.exp(
            logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits
        )
        return exp_logits, exp_logits @ np.ones(CLASS_SIZE, np.float32)

    def _step(
        self,
        softmax_ids: np.ndarray,
        targets: np.ndarray,
        weight_rows: np.ndarray,
        rate: float,
    ) -> None:
        gradient, normalizers = self._odds(softmax_ids, weight_rows)
        max_row_counts = np.max(
            [np.bincount(row_indices)[row_indices] for row_indices in weight_rows],
            axis=0,
        )
        step_sizes = np.minimum(rate, _MAX_STEP / max_row_counts).astype(np.float32)
        gradient *= (-step_sizes / normalizers)[:, None]
        gradient[np.arange(len(step_sizes)), targets] += step_sizes
        # View float32 pairs as complex64 to update two weights per addition.
        pairs = gradient.view(np.complex64)
        column_indices = np.tile(np.arange(pairs.shape[1]), len(pairs))
        for table, row_indices in zip(self.weights, weight_rows, strict=True):
            flat_indices = np.repeat(
                row_indices.astype(np.int64) * pairs.shape[1], pairs.shape[1]
            )
            flat_indices += column_indices
            np.add.at(table.view(np.complex64).ravel(), flat_indices, pairs.ravel())


def _hash_contexts(slots: np.ndarray) -> np.ndarray:
    """Hash each token's context for every feature, left-padding each text with `END_SLOT`."""
    lagged_slots = {}
    in_same_text = np.ones(len(slots), bool)
    for distance in range(1, max(map(max, FEATURES)) + 1):
        lagged_slots[distance] = (
            np.pad(slots, (distance, 0))[: len(slots)] * in_same_text
        )
        in_same_text = lagged_slots[distance] != END_SLOT
    hashes = np.zeros((len(FEATURES), len(slots)), np.uint32)
    for feature, distances in enumerate(FEATURES):
        for distance in distances:
            hashes[feature] = hashes[feature] * SLOTS + lagged_slots[distance]
    return hashes


def _iter_softmax_factors(
    slots: np.ndarray, context_hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield per-token softmax ids, targets and weight rows for the class, then the slot factor."""
    classes, members = np.divmod(slots, CLASS_SIZE)
    for softmax_ids, targets in (
        (np.full_like(slots, CLASSES), classes),
        (classes, members),
    ):
        weight_rows = (context_hashes * (CLASSES + 1) + softmax_ids) * 0x9E3779B1 >> (
            32 - HASH_BITS
        )
        yield softmax_ids, targets, weight_rows


def _batch_slices(n_tokens: int) -> Iterator[slice]:
    return (
        slice(start, start + BATCH_TOKENS) for start in range(0, n_tokens, BATCH_TOKENS)
    )
