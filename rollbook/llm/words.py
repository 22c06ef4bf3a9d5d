"""The two ways in which tasks cut texts into words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = ord(" ")

# Maps A to Z to lower case, and all ASCII other than letters and digits to a space.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else SPACE for b in range(256)
).lower()


def normalized_words(text: str) -> list[bytes]:
    """The runs of ASCII letters, digits and non-ASCII characters, A to Z lower-cased, in UTF-8."""
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def normalized_word_offsets(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Where each of the ``normal_words`` starts and ends in the text, in code points."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    inside = (
        np.frombuffer(_NORMALIZATION_TABLE, np.uint8)[np.minimum(points, 255)] != SPACE
    )
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return edges[::2], edges[1::2]


class TokenizedTexts(NamedTuple):
    """The words of several texts, one text after the other.

    Attributes:
        vocabulary: The distinct words.
        ids: Each word's place in the vocabulary.
        counts: The number of words in each text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word of the vocabulary, the same in every task."""
        words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """The runs of characters between ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts)
    filled = pc.not_equal(pieces.flatten(), "")
    words = pieces.flatten().filter(filled).dictionary_encode()
    owners = pc.list_parent_indices(pieces).filter(filled).to_numpy()
    counts = np.bincount(owners, minlength=len(texts))
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), counts)


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """The ``normal_words`` of several texts."""
    folded = [
        text.translate(_NORMALIZATION_TABLE)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return tokenize_whitespace(pa.array(folded, pa.string()))


def run_starts(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts."""
    return np.cumsum(lengths) - lengths


def run_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of several consecutive runs: its run, and its place in that run."""
    runs = np.repeat(np.arange(len(lengths)), lengths)
    return runs, np.arange(len(runs)) - run_starts(lengths)[runs]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, with the finalizer of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
