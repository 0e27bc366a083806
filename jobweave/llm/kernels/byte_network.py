"""A byte-level convolutional network: embedding, filters of several widths, max pooling and softmax."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from jobweave.llm.kernels.arrays import flatten_strings, concat_ranges

WINDOW_BYTES = 128
EMBEDDING_SIZE = 8
FILTER_WIDTHS = (1, 2, 3, 4)
MIN_FILTERS_PER_WIDTH = 12

# This byte never occurs in valid UTF-8.
_PADDING = 0xFF
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_WINDOWS_PER_BATCH = 32


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN classifier. Filters are stored as columns of one matrix, zero-padded to the maximum width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        seed: int,
        batch_size: int = 48,
    ) -> "ByteNetwork":
        """Train with Adam on class-balanced mini-batches, randomly truncating windows for augmentation."""
        rng = np.random.default_rng(seed)
        counts = np.bincount(labels)
        widths = np.repeat(FILTER_WIDTHS, max(MIN_FILTERS_PER_WIDTH, len(counts)))
        filter_mask = (
            np.arange(_MAX_FILTER_WIDTH * EMBEDDING_SIZE)[:, None]
            < widths * EMBEDDING_SIZE
        )
        weights = [
            rng.standard_normal((256, EMBEDDING_SIZE), np.float32) * 0.3,
            rng.standard_normal(filter_mask.shape, np.float32) * 0.2 * filter_mask,
            np.zeros(len(widths), np.float32),
            rng.standard_normal((len(widths), len(counts)), np.float32) * 0.1,
            np.zeros(len(counts), np.float32),
        ]
        network = cls(*weights)
        first_moments = [np.zeros_like(w) for w in weights]
        second_moments = [np.zeros_like(w) for w in weights]
        for step, rows in enumerate(
            rng.choice(
                len(labels), (steps, batch_size), p=1 / counts[labels] / len(counts)
            ),
            1,
        ):
            length_mask = np.arange(windows.shape[1]) < rng.integers(
                12, 3 * WINDOW_BYTES // 2, (batch_size, 1)
            )
            gradients = network.gradients(
                np.where(length_mask, windows[rows], _PADDING), labels[rows]
            )
            gradients[1] *= filter_mask
            step_size = (
                0.02
                * (1 - step / (steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weight, gradient, first_moment, second_moment in zip(
                weights, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
        return network

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        return self._classified(self._responses(self._patches(windows)).max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return mean cross-entropy gradients in field order. Max pooling backpropagates only to argmax positions."""
        patches = self._patches(windows)
        rows = np.arange(len(windows))[:, None]
        responses = self._responses(patches)
        max_positions = responses.argmax(axis=0)
        hidden, d_logits = self._classified(responses.max(axis=0))
        d_logits[rows[:, 0], labels] -= 1
        d_logits /= len(windows)
        d_pooled = d_logits @ self.output.T * (hidden > 0)
        d_embedding = np.zeros_like(self.embedding)
        patch_bytes = windows[
            rows[..., None], max_positions[..., None] + np.arange(_MAX_FILTER_WIDTH)
        ]
        np.add.at(
            d_embedding,
            patch_bytes,
            d_pooled[..., None, None]
            * self.filters.T.reshape(-1, _MAX_FILTER_WIDTH, EMBEDDING_SIZE),
        )
        d_filters = np.einsum("wfp,wf->pf", patches[max_positions, rows], d_pooled)
        return [
            d_embedding,
            d_filters,
            d_pooled.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return the byte embeddings in the widest filter's receptive field, indexed by position and window."""
        patch_bytes = sliding_window_view(windows.T, _MAX_FILTER_WIDTH, axis=0)
        return self.embedding.take(patch_bytes, axis=0).reshape(
            *patch_bytes.shape[:2], -1
        )

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        return (patches.reshape(-1, patches.shape[2]) @ self.filters).reshape(
            *patches.shape[:2], -1
        )

    def _classified(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def iter_byte_windows(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Split the lowercased texts into windows and yield batches of (windows, row indices, byte lengths).

    Windows overlap enough for the widest filter to cover every byte n-gram. The last window of each text is padded.
    """
    data, offsets = flatten_strings(pc.utf8_lower(texts))
    counts = -(-np.diff(offsets) // WINDOW_BYTES)
    rows = np.repeat(np.arange(len(texts)), counts)
    starts = offsets[rows] + concat_ranges(np.zeros_like(counts), counts) * WINDOW_BYTES
    remaining = offsets[rows + 1] - starts
    columns = np.arange(WINDOW_BYTES + _MAX_FILTER_WIDTH - 1)
    window_view = sliding_window_view(np.pad(data, (0, len(columns))), len(columns))
    for batch_start in range(0, len(rows), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        windows = np.where(
            columns < remaining[batch, None], window_view[starts[batch]], _PADDING
        )
        yield windows, rows[batch], np.minimum(remaining[batch], WINDOW_BYTES)
