"""Text quality classifier that learns passage-level attention from document-level labels."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.attention import AttentionModel, Bags, train, init_attention_model
from rollbook.llm.expressions import hash_fraction, whole_text
from rollbook.llm.tasks import map_slices_to_columns
from rollbook.llm.words import (
    TokenizedTexts,
    splitmix64,
    run_indices,
    run_starts,
    tokenize_whitespace,
)
from rollbook.sources.scratch import materialize

PASSAGE_WORDS = 40
QUALITY_THRESHOLD = 0.3

# Classes for the last character of a word. Unmatched characters fall into one extra class.
WORD_ENDING_PATTERNS = (r"\pL", r"\pN", r"\.", "[,;:]", "[!?]", r"""["')\]]""")
CASES, LENGTHS, WORD_BUCKETS = 4, 16, 32
NUM_WORD_SHAPES = CASES * (len(WORD_ENDING_PATTERNS) + 1)
NUM_FEATURES = NUM_WORD_SHAPES + LENGTHS + WORD_BUCKETS + 5


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_passages: int = 160_000,
    max_passages_per_doc: int = 2_000,
    text_col: str = "text",
) -> AttentionModel:
    """Train a quality model on ``labels`` (doc_id, label), where 1 is good and 0 is poor.

    Training uses a hash-based sample of at most ``max_documents`` labelled documents and
    ``max_passages`` passages in total. Documents with more than ``max_passages_per_doc`` passages
    are skipped rather than truncated. Features are extracted on the executors, so no text is
    collected to the driver. Null ids, invalid labels and labels without a matching document are
    ignored. Duplicate rows count once and conflicting labels are averaged. With no training data,
    the model scores every text 0.5.
    """
    labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").cast("double").isin(0, 1)
    )
    (num_labelled,) = labels.agg(F.approx_count_distinct("doc_id")).first()
    sampled_labels = (
        labels.filter(hash_fraction("doc_id") * num_labelled <= 2 * max_documents)
        .groupBy("doc_id")
        .agg(F.avg(F.col("label").cast("double")).alias("label"))
        .orderBy(hash_fraction("doc_id"), "doc_id")
        .limit(max_documents)
    )
    sample = (
        docs.select("doc_id", whole_text(text_col).alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(F.xxhash64("doc_id", "text").alias("draw"), "label", "text")
        .distinct()
    )
    features_df = map_slices_to_columns(
        sample, F.col("text"), "size int, features binary", lambda: _pack_features
    )
    within_limit = F.col("size") <= min(max_passages, max_passages_per_doc)
    features_df = materialize(features_df.drop("text").filter(within_limit))
    sizes = features_df.select("draw", "size").orderBy("draw").take(max_documents)
    if not sizes:
        return init_attention_model(np.zeros(NUM_FEATURES))
    num_docs = np.searchsorted(
        np.cumsum([row.size for row in sizes]), max_passages, side="right"
    )
    rows = sorted(
        features_df.filter(F.col("draw") <= sizes[num_docs - 1].draw).collect()
    )
    features = np.frombuffer(b"".join(row.features for row in rows), np.float16)
    bags = Bags(
        features.reshape(-1, NUM_FEATURES), np.array([row.size for row in rows])
    )
    return train(bags, np.array([row.label for row in rows]))


def score_quality(
    docs: DataFrame, model: AttentionModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that a text is good, based solely on its full set of passages.

    Also adds ``n_passages``, ``key_passage`` (zero-based index of the highest-attention passage,
    the first on ties) and its attention weight, ``key_attention``. A null text, or one without
    words, is treated as a single empty passage. Returns one row per input row, including
    duplicates, and overwrites existing columns with the same names.
    """

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, ...]:
        bags = describe_passages(texts)
        output = model.forward(bags)
        starts = run_starts(bags.sizes)
        # Round away floating-point noise, which depends on a row's position in a matrix product.
        attention = output.attention.round(9)
        top_idx = np.lexsort((-attention, run_indices(bags.sizes)[0]))[starts]
        return output.scores.round(9), bags.sizes, top_idx - starts, attention[top_idx]

    schema = "score double, n_passages long, key_passage long, key_attention double"
    return map_slices_to_columns(
        docs, whole_text(text_col), schema, lambda: score_batch
    )


def describe_passages(texts: pa.Array) -> Bags:
    """Split each text evenly into passages of up to ``PASSAGE_WORDS`` words and extract features.

    The features are normalized histograms of word shape, word length and hash bucket; the fractions
    of words that repeat the previous word, an earlier word in the passage, or an earlier trigram
    in the text; and the passage length.
    """
    words = tokenize_whitespace(texts)
    passage_counts = np.maximum(1, -(-words.counts // PASSAGE_WORDS))
    text_idx, word_pos = run_indices(words.counts)
    passage_idx = (
        run_starts(passage_counts)[text_idx]
        + word_pos * passage_counts[text_idx] // words.counts[text_idx]
    )
    num_passages = passage_counts.sum()

    def histogram(codes: np.ndarray, num_bins: int) -> np.ndarray:
        flat_idx = passage_idx * num_bins + codes[words.ids]
        return np.bincount(flat_idx, minlength=num_passages * num_bins).reshape(
            num_passages, num_bins
        )

    def count_per_passage(mask: np.ndarray) -> np.ndarray:
        return np.bincount(passage_idx[mask], minlength=num_passages)

    hashes = words.hashes()
    trigram_hashes = text_idx.astype(np.uint64)
    for lag in range(3):
        trigram_hashes = splitmix64(
            trigram_hashes + np.roll(hashes[words.ids], lag) * (word_pos >= lag)
        )
    length_bins = np.minimum(pc.utf8_length(words.vocabulary).to_numpy(), LENGTHS) - 1
    counts = [
        histogram(_encode_word_shapes(words), NUM_WORD_SHAPES),
        histogram(length_bins, LENGTHS),
        histogram((hashes % WORD_BUCKETS).astype(np.int64), WORD_BUCKETS),
        count_per_passage((words.ids == np.roll(words.ids, 1)) & (word_pos > 0)),
        count_per_passage(_is_repeated(passage_idx * len(hashes) + words.ids)),
        count_per_passage(_is_repeated(trigram_hashes)),
    ]
    passage_lengths = np.bincount(passage_idx, minlength=num_passages)
    fractions = np.column_stack(counts) / np.maximum(passage_lengths, 1)[:, None]
    features = np.column_stack(
        [fractions, passage_lengths / PASSAGE_WORDS, 1 / np.sqrt(1 + passage_lengths)]
    )
    return Bags(features.astype(np.float16), passage_counts)


def _pack_features(texts: pa.Array) -> tuple[np.ndarray, list[bytes]]:
    bags = describe_passages(texts)
    doc_features = np.split(bags.features, run_starts(bags.sizes)[1:])
    return bags.sizes, [matrix.tobytes() for matrix in doc_features]


def _encode_word_shapes(words: TokenizedTexts) -> np.ndarray:
    """Encode the letter case and ending of each vocabulary word as a single integer."""

    def first_true_index(conditions: list[pa.Array]) -> np.ndarray:
        masks = [condition.to_numpy(zero_copy_only=False) for condition in conditions]
        return np.select(masks, range(len(conditions)), len(conditions))

    case_checks = (pc.utf8_is_lower, pc.utf8_is_title, pc.utf8_is_upper)
    case = first_true_index([check(words.vocabulary) for check in case_checks])
    last_chars = pc.utf8_slice_codeunits(words.vocabulary, -1).dictionary_encode()
    ending = first_true_index(
        [
            pc.match_substring_regex(last_chars.dictionary, pattern)
            for pattern in WORD_ENDING_PATTERNS
        ]
    )
    return ending[last_chars.indices.to_numpy()] * CASES + case


def _is_repeated(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that already appeared earlier in the array.

    Dictionary codes are assigned in order of first appearance, so a key is new when its code
    exceeds all previous codes.
    """
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
