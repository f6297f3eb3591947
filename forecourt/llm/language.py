"""Language identification with a small byte-level convolutional neural network (CNN).

The model embeds a fixed-length window of bytes, applies convolution filters of several widths,
max-pools over positions and classifies with a softmax layer (Kim, 2014). It is trained with NumPy
on a bounded sample, and then applied to every window of every text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from forecourt.llm.batches import flatten_bytes, ragged_indices, with_computed_columns
from forecourt.llm.corpus import sanitize_text
from forecourt.sources.tables import create_local_df

UNDETERMINED = "und"

# Training sample limits: the number of texts, and the number of characters taken from each.
MAX_EXAMPLES = 8000
EXCERPT_CHARACTERS = 1500
TRAINING_STEPS = 1000

WINDOW_BYTES = 64
FILTER_WIDTHS = (1, 2, 3, 4)
FILTERS_PER_WIDTH = (4, 12, 20, 28)
EMBEDDING_SIZE = 8

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Windows overlap so that every byte n-gram a filter can match is fully contained in one of them.
_STRIDE = WINDOW_BYTES - _MAX_FILTER_WIDTH + 1
_WINDOW_BATCH_SIZE = 64
_LEARNING_RATE = 0.02
_LETTER_PATTERN = r"\p{L}"


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _preprocess_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased bytes and offsets, prefixing each text with a space as a word boundary."""
    return flatten_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts.cast(pa.string())), " ")
    )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one column of bytes per start offset, padded with spaces from its end offset on."""
    positions = np.arange(WINDOW_BYTES)[:, None] + starts
    return np.where(positions < ends, data.take(positions, mode="clip"), ord(" "))


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN weights. Narrow filters are zero-padded to the maximum filter width."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return byte n-grams, their embeddings and feature maps, indexed by position and window."""
        ngrams = np.stack(
            [windows[i : i + _STRIDE] for i in range(_MAX_FILTER_WIDTH)], axis=-1
        )
        embedded = self.embedding.take(ngrams, axis=0).reshape(-1, len(self.filters))
        shape = (*ngrams.shape[:2], -1)
        return ngrams, embedded.reshape(shape), (embedded @ self.filters).reshape(shape)

    def _pool(self, feature_maps: np.ndarray) -> np.ndarray:
        return np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)

    def logits(self, windows: np.ndarray) -> np.ndarray:
        return self._pool(self._convolve(windows)[2]) @ self.output + self.output_bias

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, keyed by parameter name."""
        ngrams, embedded, feature_maps = self._convolve(windows)
        pooled = self._pool(feature_maps)
        row_idx = np.arange(len(labels))
        logits_grad = _softmax(pooled @ self.output + self.output_bias)
        logits_grad[row_idx, labels] -= 1
        logits_grad /= len(labels)
        pooled_grad = (logits_grad @ self.output.T) * (pooled > 0)
        max_idx = (feature_maps.argmax(axis=0), row_idx[:, None])
        embedding_grad = np.zeros_like(self.embedding)
        input_grad = (pooled_grad[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        np.add.at(embedding_grad, ngrams[max_idx].ravel(), input_grad)
        return {
            "embedding": embedding_grad,
            "filters": np.einsum("nfe,nf->ef", embedded[max_idx], pooled_grad)
            * _filter_mask(),
            "filter_bias": pooled_grad.sum(axis=0),
            "output": pooled.T @ logits_grad,
            "output_bias": logits_grad.sum(axis=0),
        }

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Predict each text's language and probability, as a length-weighted mean over windows."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        data, offsets = _preprocess_texts(texts)
        text_idx, window_idx = ragged_indices(-(-np.diff(offsets) // _STRIDE))
        starts = offsets[text_idx] + window_idx * _STRIDE
        ends = offsets[text_idx + 1]
        batches = (
            slice(i, i + _WINDOW_BATCH_SIZE)
            for i in range(0, len(text_idx), _WINDOW_BATCH_SIZE)
        )
        logits = np.concatenate(
            [self.logits(_extract_windows(data, starts[b], ends[b])) for b in batches]
        )
        weighted_probs = _softmax(logits) * np.minimum(ends - starts, _STRIDE)[:, None]
        scores = np.add.reduceat(weighted_probs, np.flatnonzero(window_idx == 0))
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        return (
            np.where(
                has_letter,
                np.array(self.languages)[scores.argmax(axis=1)],
                UNDETERMINED,
            ),
            np.where(has_letter, scores.max(axis=1) / scores.sum(axis=1), 0.0),
        )


def _filter_mask() -> np.ndarray:
    widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    return (
        np.arange(_MAX_FILTER_WIDTH * EMBEDDING_SIZE)[:, None] < widths * EMBEDDING_SIZE
    )


def init_network(languages: list[str], rng: np.random.Generator) -> ByteNetwork:
    def init_weights(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    mask = _filter_mask()
    return ByteNetwork(
        languages,
        embedding=init_weights(0.5, 256, EMBEDDING_SIZE),
        filters=init_weights(0.2, *mask.shape) * mask,
        filter_bias=init_weights(0, mask.shape[1]),
        output=init_weights(0.1, mask.shape[1], len(languages)),
        output_bias=init_weights(0, len(languages)),
    )


def _train_network(
    texts: pa.Array, text_languages: list[str], steps: int
) -> ByteNetwork:
    """Train with Adam on random windows, truncating half to mimic short texts and final windows."""
    languages, labels = np.unique(text_languages, return_inverse=True)
    rng = np.random.default_rng(0)
    network = init_network(languages.tolist(), rng)
    if len(languages) < 2:
        return network
    data, offsets = _preprocess_texts(texts)
    first_moments, second_moments = {}, {}
    for step in range(1, steps + 1):
        text_idx = rng.integers(len(labels), size=_WINDOW_BATCH_SIZE)
        window_sizes = rng.integers(8, 2 * WINDOW_BYTES, len(text_idx)).clip(
            max=WINDOW_BYTES
        )
        text_starts = offsets[text_idx]
        text_ends = offsets[text_idx + 1]
        starts = rng.integers(
            text_starts,
            np.maximum(text_starts, text_ends - window_sizes),
            endpoint=True,
        )
        windows = _extract_windows(
            data, starts, np.minimum(starts + window_sizes, text_ends)
        )
        lr = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in network.gradients(windows, labels[text_idx]).items():
            first_moments[name] = 0.9 * first_moments.get(name, 0) + 0.1 * gradient
            second_moments[name] = (
                0.99 * second_moments.get(name, 0) + 0.01 * gradient**2
            )
            getattr(network, name)[...] -= (
                lr * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return network


def train_language_network(
    examples_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    excerpt_characters: int = EXCERPT_CHARACTERS,
    steps: int = TRAINING_STEPS,
) -> ByteNetwork:
    """Train a network to predict ``lang`` from ``text``, ignoring rows with no label or no letters.

    The sample has at most ``max_examples`` excerpts of ``excerpt_characters``, stratified with an
    equal quota per language so that rare ones are learned too. Sampling uses a hash of id and text,
    so the network does not depend on row order, and duplicates of one text cannot fill a quota.
    """
    sample_hash = xxhash64("doc_id", "text").alias("lot")
    labelled_df = examples_df.select(
        "lang", sanitize_text().alias("text"), sample_hash
    ).filter(isnotnull("lang"))
    language_counts = labelled_df.groupBy("lang").count().take(max_examples + 1)
    if len(language_counts) > max_examples:
        raise ValueError(
            f"there are more languages than the {max_examples} examples allowed"
        )
    quota = max_examples // max(len(language_counts), 1)
    # Pre-sample so that each task shuffles only its share of a quota plus a margin, not a full quota.
    fractions = [
        (language, (1.2 * quota + 20) / doc_count)
        for language, doc_count in language_counts
    ]
    fractions = create_local_df(
        examples_df.sparkSession, fractions, "lang string, share double"
    )
    num_starts = greatest(length("text") - excerpt_characters + 1, lit(1))
    excerpt = substring(
        "text", pmod("lot", num_starts).cast("int") + 1, lit(excerpt_characters)
    )
    sample = (
        labelled_df.join(broadcast(fractions), "lang")
        .filter(
            (col("lot") / 2.0**64 + 0.5 <= col("share"))
            & col("text").rlike(_LETTER_PATTERN)
        )
        .withColumn("text", excerpt)
        .withColumn(
            "rank", row_number().over(Window.partitionBy("lang").orderBy("lot"))
        )
        .filter(col("rank") <= quota)
        .toArrow()
        .sort_by([("lang", "ascending"), ("lot", "ascending")])
    )
    return _train_network(
        sample["text"].combine_chunks(), sample["lang"].to_pylist(), steps
    )


def identify_language(docs_df: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``lang_pred``, the language of the whole ``text``, and its probability ``score``.

    Reads only the text column, needs no shuffle and preserves every row. A text that is null or has
    no letters gets ``und`` with score 0, as does every text if the network had no training examples.
    Ties go to the language that sorts first.
    """
    return with_computed_columns(
        docs_df, [sanitize_text()], network.predict, "lang_pred string, score double"
    )
