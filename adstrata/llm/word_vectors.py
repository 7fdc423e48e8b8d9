"""Learn word vectors by random indexing, and pool them per document.

Every token has a sparse random index vector. Its context vector is the sum of its neighbours'
index vectors over the whole corpus, so training takes a single pass and no gradient descent. See
Sahlgren, "An Introduction to Random Indexing", 2005.

Each word produces two tokens: the word itself and its form, which combines the word shape (its
pattern of capitals, digits and symbols) with whether it occurred recently. Forms give rare and
out-of-vocabulary words a useful vector. Tokens are hashed into a fixed number of rows (the hashing
trick), so the table size does not depend on the corpus.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adstrata.llm.batches import TokenizedBatch, hash_all, aggregate_counts

RECENT_WORDS = 4

_LOWERCASE_BYTES = ascii_lowercase.encode() + bytes(range(128, 256))
_CHARACTER_CLASSES = bytes.maketrans(
    _LOWERCASE_BYTES + (ascii_uppercase + digits).encode(),
    b"a" * len(_LOWERCASE_BYTES) + b"A" * len(ascii_uppercase) + b"0" * len(digits),
)
_REPEATED_CHAR_PATTERN = re.compile(rb"(.)\1\1+")


@dataclass(frozen=True)
class RandomIndexingConfig:
    """Embedding table settings. The default table has 36,864 rows of 64 floats (9 MB)."""

    word_rows: int = 1 << 15
    form_rows: int = 1 << 12
    dimensions: int = 64
    nonzeros: int = 4
    seed: int = 0

    def pool(self, vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
        """Concatenate each text's mean word vector and mean form vector (zeros if it has no words)."""
        words = TokenizedBatch.of(texts)
        bounds = np.searchsorted(words.text_index, np.arange(1, len(texts)))
        pooled = np.zeros((len(texts), 2, self.dimensions), np.float32)
        for channel, tokens in enumerate(self._tokens(words)):
            for text_index, text_tokens in enumerate(np.split(tokens, bounds)):
                rows, counts = np.unique(text_tokens, return_counts=True)
                pooled[text_index, channel] = (
                    counts.astype(np.float32) @ vectors[rows] / max(len(text_tokens), 1)
                )
        return pooled.reshape(len(texts), 2 * self.dimensions)

    def index_vectors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and signs of each row's nonzeros, one per equal block of dimensions."""
        rng = np.random.default_rng(self.seed)
        shape = (self.nonzeros, self.word_rows + self.form_rows)
        block_size = self.dimensions // self.nonzeros
        indices = (
            rng.integers(block_size, size=shape)
            + block_size * np.arange(self.nonzeros)[:, None]
        )
        return indices, rng.choice([-1, 1], shape)

    def _tokens(self, words: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding table row indices for each word and for its form."""
        word_rows = (
            hash_all(map(bytes.lower, words.distinct), self.seed) % self.word_rows
        )
        char_classes = [word.translate(_CHARACTER_CLASSES) for word in words.distinct]
        char_classes = pa.array(char_classes, pa.large_binary()).dictionary_encode()
        shapes = [
            _REPEATED_CHAR_PATTERN.sub(rb"\1\1", shape)
            for shape in char_classes.dictionary.to_pylist()
        ]
        shape_hashes = hash_all(shapes, self.seed)[char_classes.indices.to_numpy()][
            words.codes
        ]
        is_recent = np.zeros(len(shape_hashes), bool)
        for lag in range(1, RECENT_WORDS + 1):
            same_text = words.text_index[lag:] == words.text_index[:-lag]
            is_recent[lag:] |= same_text & (words.codes[lag:] == words.codes[:-lag])
        form_rows = self.word_rows + (shape_hashes + is_recent) % self.form_rows
        return word_rows.astype(np.int64)[words.codes], form_rows.astype(np.int64)

    def add_contexts(self, contexts: np.ndarray, batch: pa.RecordBatch) -> None:
        """Add the index vectors of each token's two neighbours to its `contexts` row, in place."""
        words = TokenizedBatch.of(batch["text"])
        bigram_starts = words.window_starts(2)
        index_vectors = list(zip(*self.index_vectors()))
        for tokens in self._tokens(words):
            left = tokens[bigram_starts]
            right = tokens[bigram_starts + 1]
            for token, neighbour in ((left, right), (right, left)):
                row_starts = token * self.dimensions
                for indices, signs in index_vectors:
                    np.add.at(
                        contexts.ravel(),
                        row_starts + indices[neighbour],
                        signs[neighbour],
                    )


def fit_word_vectors(docs: DataFrame, config: RandomIndexingConfig) -> np.ndarray:
    """Fit the embedding table on `docs`. Each row sums its normalized context and index vectors."""
    indices, signs = config.index_vectors()
    contexts = aggregate_counts(
        docs.select("text"), config.add_contexts, (indices.shape[1], config.dimensions)
    )
    index_matrix = np.zeros(contexts.shape)
    np.put_along_axis(index_matrix, indices.T, signs.T, axis=1)
    return (_normalize_rows(contexts) + _normalize_rows(index_matrix)).astype(
        np.float32
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
