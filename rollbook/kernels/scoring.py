"""Score candidate courses for learners, given as ``(owner, numbers)`` rows of course indices.

A similarity matrix has one row per course and one column per candidate.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

Batches = Iterable[pa.RecordBatch]

SCORING_BATCH_SIZE = 1024

_TOP_K_SCHEMA = pa.schema(
    {
        "owner": pa.string(),
        "rank": pa.int32(),
        "number": pa.int64(),
        "score": pa.float64(),
    }
)


def make_dense_scorer(similarity: Broadcast, k: int) -> Callable[[Batches], Batches]:
    """Return a function that maps learners to the top ``k`` courses they have not taken."""
    return lambda learners: _top_k_batches(learners, similarity.value, 0, k)


def make_block_scorer(
    courses: int, block_width: int, k: int
) -> Callable[..., pa.Table]:
    """Return a cogroup function that finds each learner's top ``k`` in one block of candidates."""

    def score_block(
        key: tuple[pa.Scalar, ...], learners: pa.Table, entries: pa.Table
    ) -> pa.Table:
        first = key[0].as_py() * block_width
        similarity = np.zeros((courses, min(block_width, courses - first)))
        rows = entries["number"].to_numpy()
        columns = entries["candidate"].to_numpy() - first
        similarity[rows, columns] = entries["score"].to_numpy()
        return pa.Table.from_batches(
            _top_k_batches(learners.to_batches(), similarity, first, k), _TOP_K_SCHEMA
        )

    return score_block


def _top_k_batches(
    batches: Batches, similarity: np.ndarray, first: int, k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), SCORING_BATCH_SIZE):
            learners = batch.slice(start, SCORING_BATCH_SIZE)
            scores = _score_candidates(learners["numbers"], similarity, first)
            learner_idx = np.arange(len(learners))
            for rank in range(1, k + 1):
                best_idx = scores.argmax(axis=1)
                best_scores = scores[learner_idx, best_idx]
                scores[learner_idx, best_idx] = -np.inf
                columns = [
                    learners["owner"],
                    np.full(len(learners), rank),
                    first + best_idx,
                    best_scores,
                ]
                yield pa.record_batch(columns, _TOP_K_SCHEMA).filter(
                    np.isfinite(best_scores)
                )


def _score_candidates(
    histories: pa.ListArray, similarity: np.ndarray, first: int
) -> np.ndarray:
    """Sum the similarity rows of each learner's courses, masking courses already taken with -inf."""
    course_idx = histories.flatten().to_numpy()
    sizes = histories.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    scores = similarity[course_idx[starts]]
    for position in range(1, sizes.max()):
        active_idx = np.flatnonzero(sizes > position)
        scores[active_idx] += similarity[course_idx[starts[active_idx] + position]]
    is_candidate = (course_idx >= first) & (course_idx < first + similarity.shape[1])
    learner_idx = np.repeat(np.arange(len(sizes)), sizes)
    scores[learner_idx[is_candidate], course_idx[is_candidate] - first] = -np.inf
    return scores
