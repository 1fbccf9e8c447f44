"""Language identification by a small convolutional network over bytes.

A text is cut into fixed-length windows of bytes that overlap by a few bytes
and together cover all of it. Filters of several widths slide over the
embedded bytes of a window, each filter keeps its largest response, and a
softmax turns the responses into a probability for each language. A
document's probabilities are the means over its windows. The network is
trained in numpy on labelled documents and is a few kilobytes in size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.arrow_text import byte_view, slices
from callscope.llm.labelled import labelled_sample

SAMPLE_ROWS = 4_000
SAMPLE_WINDOWS = 4
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
EMBEDDING = 4
WINDOWS_AT_ONCE = 64
UNDETERMINED = "und"

_STRIDE = WINDOW - max(WIDTHS) + 1


def byte_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows over all texts, filled up with zero bytes, and the row of the text that each belongs to."""
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-(sizes - max(WIDTHS) + 1) // _STRIDE))
    rows = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = offsets[rows] + nth * _STRIDE
    places = begin[:, None] + np.arange(WINDOW)
    padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
    return np.where(places < offsets[rows + 1][:, None], padded[np.minimum(places, len(data))], 0), rows


@dataclass
class ByteNetwork:
    """Embedding, filters of each width with their biases, and the softmax layer."""

    languages: list[str]
    parts: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def new(cls, languages: list[str], seed: int = 0) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        shapes = {"embedding": (256, EMBEDDING), "out": (FILTERS * len(WIDTHS), len(languages))}
        shapes |= {f"filter{width}": (width * EMBEDDING, FILTERS) for width in WIDTHS}
        parts = {name: draw.normal(0, shape[0] ** -0.5 if name != "embedding" else 0.5, shape).astype(np.float32)
                 for name, shape in shapes.items()}
        parts |= {f"bias{width}": np.zeros(FILTERS, np.float32) for width in WIDTHS}
        return cls(languages, parts | {"out_bias": np.zeros(len(languages), np.float32)})

    def _responses(self, windows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        embedded = self.parts["embedding"][windows].reshape(len(windows), -1)
        for width in WIDTHS:
            patches = np.lib.stride_tricks.sliding_window_view(embedded, width * EMBEDDING, axis=1)[:, ::EMBEDDING]
            flat = np.ascontiguousarray(patches).reshape(-1, width * EMBEDDING)
            yield width, (flat @ self.parts[f"filter{width}"]).reshape(len(windows), -1, FILTERS)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        values = pooled @ self.parts["out"] + self.parts["out_bias"]
        values = np.exp(values - values.max(axis=1, keepdims=True))
        return values / values.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """One row of language probabilities for each window."""
        found = [np.zeros((0, len(self.languages)), np.float32)]
        for first in range(0, len(windows), WINDOWS_AT_ONCE):
            pooled = [np.maximum(all_places.max(axis=1) + self.parts[f"bias{width}"], 0)
                      for width, all_places in self._responses(windows[first:first + WINDOWS_AT_ONCE])]
            found.append(self._softmax(np.concatenate(pooled, axis=1)))
        return np.concatenate(found)

    def _slopes(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy; only the place of each largest response matters."""
        best, pooled = [], []
        for width, all_places in self._responses(windows):
            best.append(all_places.argmax(axis=1))
            pooled.append(np.maximum(all_places.max(axis=1) + self.parts[f"bias{width}"], 0))
        pooled = np.concatenate(pooled, axis=1)
        error = self._softmax(pooled)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        slopes = {"out": pooled.T @ error, "out_bias": error.sum(axis=0), "embedding": np.zeros((256, EMBEDDING), np.float32)}
        back = (error @ self.parts["out"].T) * (pooled > 0)
        for k, width in enumerate(WIDTHS):
            own = back[:, k * FILTERS:(k + 1) * FILTERS]
            letters = windows[np.arange(len(windows))[:, None, None], best[k][:, :, None] + np.arange(width)]
            patches = self.parts["embedding"][letters].reshape(len(windows), FILTERS, -1)
            slopes[f"filter{width}"] = np.einsum("nfp,nf->pf", patches, own)
            slopes[f"bias{width}"] = own.sum(axis=0)
            to_letters = own[:, :, None] * self.parts[f"filter{width}"].T
            np.add.at(slopes["embedding"], letters.reshape(-1), to_letters.reshape(-1, EMBEDDING))
        return slopes

    def train(self, windows: np.ndarray, labels: np.ndarray, passes: int = 6, batch: int = 64, rate: float = 0.01) -> None:
        """Adam steps over the windows in a fixed random order."""
        draw, step = np.random.default_rng(0), 0
        mean, square = ({name: np.zeros_like(part) for name, part in self.parts.items()} for _ in range(2))
        for done in range(passes):
            order = draw.permutation(len(windows))
            for first in range(0, len(order), batch):
                chosen, step = order[first:first + batch], step + 1
                for name, slope in self._slopes(windows[chosen], labels[chosen]).items():
                    mean[name] += 0.1 * (slope - mean[name])
                    square[name] += 0.001 * (slope * slope - square[name])
                    change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
                    self.parts[name] -= (rate * (1 - done / passes) * change).astype(np.float32)

    def of_texts(self, column: pa.Array) -> np.ndarray:
        """One row of language probabilities for each text."""
        data, offsets = byte_view(column)
        found = [np.zeros((0, len(self.languages)))]
        for first, last in slices(offsets):
            windows, rows = byte_windows(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
            sums = np.zeros((last - first, len(self.languages)))
            np.add.at(sums, rows, self.probabilities(windows))
            found.append(sums / np.bincount(rows)[:, None])
        return np.concatenate(found)


def fit_language_network(docs: DataFrame, labels: DataFrame, label: str = "lang",
                         sample_rows: int = SAMPLE_ROWS) -> ByteNetwork:
    """Train on at most ``sample_rows`` labelled documents (doc_id, ``label``) and a few windows of each."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_view(batch.column(0))
            for first, last in slices(offsets):
                windows, rows = byte_windows(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
                counts = np.bincount(rows)
                nth = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
                spread = nth % np.maximum(1, counts // SAMPLE_WINDOWS)[rows] == 0
                chosen = spread & (nth // np.maximum(1, counts // SAMPLE_WINDOWS)[rows] < SAMPLE_WINDOWS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([one.tobytes() for one in windows[chosen].astype(np.uint8)], pa.binary()),
                     batch.column(1).take(pa.array(first + rows[chosen]))], ["window", "label"])

    sample = labelled_sample(docs, labels, label, sample_rows).select("text", "label")
    found = sample.where(F.col("text").rlike(r"\p{L}")).mapInArrow(cut, "window binary, label string").toPandas()
    languages = sorted(set(found["label"]))
    network = ByteNetwork.new(languages)
    if len(languages) > 1:
        windows = np.frombuffer(b"".join(found["window"]), np.uint8).reshape(-1, WINDOW)
        network.train(windows, np.searchsorted(languages, found["label"].to_numpy(str)))
    return network


def languages_of(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """(doc_id, lang_pred, score) of every whole text.

    lang_pred is the likeliest learned language and score its probability.
    Null texts, texts without any letter, and all texts if no language was
    learned, give ``und`` with score 0. Other columns are ignored; repeated
    rows give repeated results, an empty table an empty one.
    """
    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = network.of_texts(batch.column(1)) if network.languages else np.zeros((len(batch), 1))
            known = batch.column(2).to_numpy(zero_copy_only=False) & bool(network.languages)
            names = np.array(network.languages or [UNDETERMINED], object)[found.argmax(axis=1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.where(known, names, UNDETERMINED), pa.string()),
                 pa.array(np.where(known, np.clip(found.max(axis=1, initial=0), 0, 1), 0.0))],
                ["doc_id", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", "text", letters).mapInArrow(predict, "doc_id long, lang_pred string, score double")
