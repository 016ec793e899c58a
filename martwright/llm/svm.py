"""Linear support vector machines on sparse examples, one Spark task per binary problem.

The solver is dual coordinate descent with the squared hinge loss (Hsieh et al., ICML 2008).
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from martwright.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    release_memory,
    unpack_binary,
    utf8_bytes,
)

# Maps a text to its unique feature indices and their values.
Featurizer = Callable[[str | None], tuple[np.ndarray, np.ndarray]]

MAX_EPOCHS = 30
TOLERANCE = 0.05
# Maps a margin of 1, where the hinge loss reaches zero, to a confidence of 0.95.
_CONFIDENCE_SLOPE = 3.0


def sparse_vector(text: Column, featurize: Featurizer) -> Column:
    """Featurize a text column into a struct of packed `features` (indices) and `values`."""

    @arrow_udf("features binary, values binary")
    def vectorize(texts: pa.Array) -> pa.Array:
        release_memory()
        indices, values = zip(*(featurize(text.as_py()) for text in texts), strict=True)
        offsets = lengths_to_offsets([len(row) for row in indices])
        columns = {
            "features": pack_binary(np.concatenate(indices).astype(np.int32), offsets),
            "values": pack_binary(np.concatenate(values).astype(np.float32), offsets),
        }
        return pa.record_batch(columns).to_struct_array()

    return vectorize(text)


def fit_svms(
    examples: DataFrame, n_problems: int, n_features: int, cost: float
) -> np.ndarray:
    """Fit one SVM per problem and return feature-by-problem weights, with biases in the last row.

    `examples` has the columns problem (zero-based), draw (the sort key), positive and vector. The
    caller must limit the examples per problem. A problem with no examples gets zero weights.
    """

    def fit_problem(group: pa.Table) -> pa.Table:
        release_memory()
        data, offsets = utf8_bytes(group["features"])
        indices = data.view(np.int32)
        values = unpack_binary(group["values"], np.float32)
        splits = offsets[1:-1] // 4
        vectors = list(
            zip(np.split(indices, splits), np.split(values, splits), strict=True)
        )
        labels = np.where(group["positive"], 1.0, -1.0)
        order = np.lexsort((labels, group["draw"]))
        weights = solve_svm(
            [vectors[i] for i in order], labels[order].tolist(), n_features, cost
        )
        return pa.table(
            {"problem": group["problem"][:1], "weights": [weights.tobytes()]}
        )

    flat_df = examples.select(
        col("problem").cast("int"), "draw", "positive", "vector.*"
    )
    weights = np.zeros((n_features + 1, n_problems), np.float32)
    grouped = flat_df.repartitionById(max(n_problems, 1), "problem").groupBy("problem")
    for row in grouped.applyInArrow(
        fit_problem, "problem int, weights binary"
    ).collect():
        weights[:, row.problem] = np.frombuffer(row.weights)
    return weights


def solve_svm(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    labels: list[float],
    n_features: int,
    cost: float,
) -> np.ndarray:
    """Fit an SVM to sparse `vectors` and +1/-1 `labels`; return the weights, then the bias."""
    weights = np.zeros(n_features)
    bias = 0.0
    ridge = 0.5 / cost
    duals = [0.0] * len(vectors)
    hessian_diag = [float(values @ values) + 1 + ridge for _, values in vectors]
    for order in _epoch_permutations(len(vectors)):
        max_violation = 0.0
        for i in order:
            (indices, values), label = vectors[i], labels[i]
            gradient = (
                label * (float(weights.take(indices) @ values) + bias)
                - 1
                + ridge * duals[i]
            )
            step = max(-gradient / hessian_diag[i], -duals[i])
            if step:
                max_violation = max(max_violation, abs(gradient))
                duals[i] += step
                weights[indices] += step * label * values
                bias += step * label
        if max_violation < TOLERANCE:
            break
    return np.append(weights, bias)


def decision_function(
    texts: pa.Array, featurize: Featurizer, weights: np.ndarray
) -> np.ndarray:
    """Return signed decision scores with shape (n_texts, n_problems)."""
    release_memory()
    scores = np.empty((len(texts), weights.shape[1]))
    for i, text in enumerate(texts):
        indices, values = featurize(text.as_py())
        scores[i] = values @ weights.take(indices, axis=0)
    return scores + weights[-1]


def confidence(margin: np.ndarray) -> np.ndarray:
    """Map a margin to [0, 1] with a sigmoid, giving 0.5 at the decision boundary."""
    return 0.5 + 0.5 * np.tanh(margin * _CONFIDENCE_SLOPE / 2)


def _epoch_permutations(n_examples: int) -> Iterator[list[int]]:
    rng = np.random.default_rng(0)
    return (rng.permutation(n_examples).tolist() for _ in range(MAX_EPOCHS))
