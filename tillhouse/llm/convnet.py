"""A small byte-level convolutional network for text classification.

Each chunk passes through a byte embedding, a convolution, global max pooling and a hidden layer to produce a logit.
The mean logit over all chunks is the text's log-odds.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import lengths_to_bounds, sequence_indices, sigmoid

CHUNK_BYTES = 256
CHUNK_OVERLAP = 16
FILTER_BYTES = 5
EMBEDDING_SIZE = 8
FILTERS = 32
HIDDEN_UNITS = 32
# Padding token for texts shorter than one chunk.
PADDING = 256
# Sized so that a batch's activations fit in the CPU cache.
CHUNKS_PER_BATCH = 16
TEXTS_PER_STEP = 32
CHUNKS_PER_TEXT_AND_STEP = 3


class Chunks:
    """Overlapping chunks that fully cover each input text. An empty text has one chunk of padding."""

    def __init__(self, texts: list[bytes]):
        sizes = np.array([len(text) for text in texts], np.int64)
        stride = CHUNK_BYTES - CHUNK_OVERLAP
        self.counts = np.maximum(-((CHUNK_OVERLAP - sizes) // stride), 1)
        self.bounds = lengths_to_bounds(self.counts)
        self.text = sequence_indices(self.bounds)
        offsets = (np.arange(self.bounds[-1]) - self.bounds[self.text]) * stride
        self._sizes = np.minimum(sizes, CHUNK_BYTES)[self.text]
        self._starts = lengths_to_bounds(sizes)[self.text] + np.minimum(
            offsets, sizes[self.text] - self._sizes
        )
        self._bytes = sliding_window_view(
            np.frombuffer(b"".join([*texts, bytes(CHUNK_BYTES)]), np.uint8), CHUNK_BYTES
        )

    def symbols(self, chunk_indices: np.ndarray | slice) -> np.ndarray:
        valid_mask = np.arange(CHUNK_BYTES) < self._sizes[chunk_indices, None]
        return np.where(
            valid_mask, self._bytes[self._starts[chunk_indices]], np.intp(PADDING)
        )


@dataclass
class ConvNet:
    """Network weights. The same structure is used to hold gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ConvNet":
        """Initialise a network that predicts a probability of 0.5 for every text."""

        def init_normal(rows: int, columns: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, (rows, columns)).astype(np.float32)

        window_size = FILTER_BYTES * EMBEDDING_SIZE
        return cls(
            embedding=init_normal(PADDING + 1, EMBEDDING_SIZE, 0.5),
            filters=init_normal(window_size, FILTERS, window_size**-0.5),
            hidden=init_normal(FILTERS, HIDDEN_UNITS, FILTERS**-0.5),
            hidden_bias=np.zeros(HIDDEN_UNITS, np.float32),
            output=np.zeros(HIDDEN_UNITS, np.float32),
            output_bias=np.zeros(1, np.float32),
        )

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        chunks = Chunks(texts)
        pooled = np.empty((len(chunks.text), FILTERS))
        for start in range(0, len(pooled), CHUNKS_PER_BATCH):
            batch = slice(start, start + CHUNKS_PER_BATCH)
            pooled[batch] = (self._windows(chunks.symbols(batch)) @ self.filters).max(
                axis=1
            )
        logits = self._hidden(pooled) @ self.output + self.output_bias
        return sigmoid(np.bincount(chunks.text, logits) / chunks.counts)

    def gradient(self, tokens: np.ndarray, labels: np.ndarray) -> "ConvNet":
        """Compute the gradient of the mean log loss. Each label must have the same number of consecutive chunks."""
        windows = self._windows(tokens)
        activations = windows @ self.filters
        chunk_indices = np.arange(len(tokens))[:, None]
        max_indices = activations.argmax(axis=1)
        pooled = activations[chunk_indices, max_indices, np.arange(FILTERS)]
        hidden = self._hidden(pooled)
        logits = (hidden @ self.output + self.output_bias).reshape(len(labels), -1)

        grad_logits = np.repeat(
            sigmoid(logits.mean(axis=1)) - labels, logits.shape[1]
        ) / len(tokens)
        grad_hidden = np.outer(grad_logits, self.output) * (hidden > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        grad_embedded = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        max_window_tokens = sliding_window_view(tokens, FILTER_BYTES, axis=1)[
            chunk_indices, max_indices
        ].ravel()
        return ConvNet(
            embedding=np.stack(
                [
                    np.bincount(max_window_tokens, column, PADDING + 1)
                    for column in grad_embedded.T
                ],
                axis=1,
            ),
            filters=np.einsum(
                "cfw,cf->wf", windows[chunk_indices, max_indices], grad_pooled
            ),
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=hidden.T @ grad_logits,
            output_bias=grad_logits.sum(keepdims=True),
        )

    def _windows(self, tokens: np.ndarray) -> np.ndarray:
        embedded = self.embedding.take(tokens, axis=0).reshape(len(tokens), -1)
        return np.ascontiguousarray(
            sliding_window_view(embedded, len(self.filters), axis=1)[
                :, ::EMBEDDING_SIZE
            ]
        )

    def _hidden(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


def train(
    texts: list[bytes],
    labels: np.ndarray,
    steps: int,
    seed: int,
    learning_rate: float = 0.01,
) -> ConvNet:
    """Train with Adam on class-balanced batches, sampling chunks uniformly from each text."""
    rng = np.random.default_rng(seed)
    model = ConvNet.untrained(rng)
    chunks = Chunks(texts)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    moments = {
        name: np.zeros((2, *weights.shape)) for name, weights in vars(model).items()
    }
    for step in range(1, steps + 1 if all(map(len, class_indices)) else 0):
        batch = np.concatenate(
            [rng.choice(indices, TEXTS_PER_STEP // 2) for indices in class_indices]
        )
        text_indices = np.repeat(batch, CHUNKS_PER_TEXT_AND_STEP)
        chunk_indices = rng.integers(
            chunks.bounds[text_indices], chunks.bounds[text_indices + 1]
        )
        step_size = learning_rate * min(1, 2 * (1 - step / steps))
        for name, grad in vars(
            model.gradient(chunks.symbols(chunk_indices), labels[batch])
        ).items():
            first_moment, second_moment = moments[name]
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weights = getattr(model, name)
            weights -= (
                step_size
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
    # Restore the class prior, which balanced sampling removed.
    model.output_bias += np.log(
        (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
    )
    return model
