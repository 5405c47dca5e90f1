"""Quality scores of whole texts from pooled word vectors and a small neural network.

Random indexing gives each word a vector: every word has a fixed sparse vector of +1 and -1
chosen by its hash, and a word's own vector is the sum of those of its neighbours in the
training texts. Words too rare to have met are known by their shape (``Word``, ``WORD!!``,
``123``), which is indexed in the same way. A document's mean vector feeds a network with
one hidden layer, and a temperature fitted on rows kept from training calibrates its output.
Training uses a bounded sample of labelled rows; scoring reads every whole text once.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoscope.llm.words import mix
from promoscope.session import stored

TERMS = 1 << 14
DIMENSIONS = 96
SAMPLE_ROWS = 12_000
TRAINING_TASKS = 4
WORDS_AT_ONCE = 1 << 15
RUNS = re.compile(r"([^\W\d_]+)|\d+")


def _run_shape(letters: str | None) -> str:
    """``A`` for a run of capitals, ``a`` for other letters, ``0`` for digits (no letters)."""
    return "0" if not letters else "A" if len(letters) > 1 and letters.isupper() else "a"


class Terms(dict):
    """Two rows of the vector table for each word, its own and its shape's, packed into one number."""

    def __missing__(self, word: str) -> int:
        if len(self) > 400_000:
            self.clear()
        # Most words are letters only; their shape needs no search for runs.
        shape = _run_shape(word) if word.isalpha() else RUNS.sub(lambda run: _run_shape(run[1]), word)
        pair = self[word] = xxhash.xxh3_64_intdigest(word) % TERMS * TERMS + xxhash.xxh3_64_intdigest(shape) % TERMS
        return pair

    def of(self, text: str | None) -> np.ndarray:
        """Rows (words x 2) of a whole text."""
        words = text.split() if text else []
        pairs = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return np.column_stack([pairs // TERMS, TERMS + pairs % TERMS])


def index_vectors() -> np.ndarray:
    """The fixed sparse vectors: eight entries of +1 or -1 for each term."""
    out = np.zeros((2 * TERMS, DIMENSIONS), np.float32)
    rows = np.arange(2 * TERMS, dtype=np.uint64)
    for i in range(8):
        draw = mix(rows * np.uint64(8) + np.uint64(i))
        np.add.at(out, (rows.astype(np.int64), ((draw >> np.uint64(8)) % np.uint64(DIMENSIONS)).astype(np.int64)), 1.0 - 2.0 * (draw & np.uint64(1)))
    return out


def slices(rows: np.ndarray) -> list[np.ndarray]:
    """``rows`` in parts of bounded length, so that a very long text needs little memory."""
    return [rows[i:i + WORDS_AT_ONCE] for i in range(0, len(rows), WORDS_AT_ONCE)]


def pool(rows: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean vectors of a document's words and of their shapes, side by side; zeros for a text without words."""
    if not len(rows):
        return np.zeros(2 * DIMENSIONS, np.float32)
    return sum(vectors[part].sum(axis=0).ravel() for part in slices(rows)) / np.float32(len(rows))


@dataclass
class QualityModel:
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((pooled - self.centre) / self.scale @ w1 + b1, 0.0) @ w2 + b2[0]

    def score(self, pooled: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(pooled) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * np.asarray(x, np.float64)))


def train_network(pooled: np.ndarray, labels: np.ndarray, vectors: np.ndarray, hidden: int = 32,
                  epochs: int = 60, decay: float = 1e-3, seed: int = 7) -> QualityModel:
    """Adam on the log loss of four fifths of the rows; the rest set the temperature."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    held, used = order[: len(order) // 5], order[len(order) // 5:]
    scale = pooled[used].std(axis=0) + 1e-3 if len(used) else np.ones(pooled.shape[1])
    centre = pooled[used].mean(axis=0) if len(used) else np.zeros(pooled.shape[1])
    layers = [rng.normal(0, (2 / pooled.shape[1]) ** 0.5, (pooled.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    inputs = (pooled - centre) / scale
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(used), max(1, len(used) // 128)):
            if not len(part):
                continue
            x, y = inputs[part], labels[part]
            inner = np.maximum(x @ layers[0] + layers[1], 0.0)
            error = (_sigmoid(inner @ layers[2] + layers[3][0]) - y) / len(part)
            back = np.outer(error, layers[2]) * (inner > 0)
            step += 1
            for i, slope in enumerate((x.T @ back + decay * layers[0], back.sum(axis=0), inner.T @ error + decay * layers[2], error.sum(keepdims=True))):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope * slope
                layers[i] = layers[i] - 0.003 * first[i] / (1 - 0.9 ** step) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    model = QualityModel(vectors, centre.astype(np.float32), scale.astype(np.float32), [w.astype(np.float32) for w in layers])
    if len(held):
        logits, truth = model.logits(pooled[held]), labels[held]
        choices = np.geomspace(0.25, 16.0, 49)
        loss = [np.mean(np.logaddexp(0.0, np.where(truth > 0, -logits, logits) / t)) for t in choices]
        model.temperature = float(choices[int(np.argmin(loss))])
    return model


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learns ``labels`` (doc_id, quality) from the texts of ``docs``.

    With more than ``sample_rows`` labels, a hash of doc_id picks about that many. Null labels
    take no part; a doc_id with several labels counts with the greatest.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = known.count()
    if rows > sample_rows:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(rows)) < F.lit(sample_rows))
    # The sample is bounded by its parameter, so it may go to every task that reads the texts.
    # Those are read once; a fixed number of tasks then learns from the stored sample side by side.
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"), "quality-sample").coalesce(TRAINING_TASKS)

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms, index, sums = Terms(), index_vectors(), np.zeros((2 * TERMS, DIMENSIONS), np.float32)
        for batch in batches:
            for found in (part for text in batch["text"] for part in slices(terms.of(text))):
                own = index[found[:, 0]] + index[found[:, 1]]
                around = np.zeros_like(own)
                for gap in (1, 2):
                    around[gap:] += own[:-gap]
                    around[:-gap] += own[gap:]
                for column in (0, 1):
                    order = np.argsort(found[:, column], kind="stable")
                    key, start = np.unique(found[order, column], return_index=True)
                    sums[key] += np.add.reduceat(around[order], start)
        yield pd.DataFrame({"sums": [sums.tobytes()]})

    def unit_vectors(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = index_vectors()
        for sums in rows["sums"]:
            vectors += np.frombuffer(sums, np.float32).reshape(vectors.shape)
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
        return pd.DataFrame({"vectors": [vectors.tobytes()]})

    # One table for each of the few training tasks; only the finished vectors go to the driver.
    found = sample.select("text").mapInPandas(neighbours, "sums binary").groupBy().applyInPandas(unit_vectors, "vectors binary").first()
    packed = found[0] if found else unit_vectors(pd.DataFrame({"sums": []}))["vectors"][0]
    vectors = np.frombuffer(packed, np.float32).reshape(2 * TERMS, DIMENSIONS)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pooled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = Terms()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"],
                                "pooled": [pool(terms.of(t), shared.value).tobytes() for t in batch["text"]]})

    def train(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values(["doc_id", "pooled"])
        features = np.frombuffer(b"".join(table["pooled"]), np.float32).reshape(-1, 2 * DIMENSIONS)
        network = train_network(features, (table["quality"].to_numpy() > 0).astype(np.float64), np.zeros((0, DIMENSIONS), np.float32))
        return pd.DataFrame({"network": [pickle.dumps(network)]})

    # The network learns in a task, so that the driver never holds the sample.
    columns = "doc_id long, quality int, pooled binary"
    trained = sample.mapInPandas(pooled, columns).groupBy().applyInPandas(train, "network binary").first()
    shared.destroy()
    packed = trained[0] if trained else train(pd.DataFrame({"doc_id": [], "quality": [], "pooled": []}))["network"][0]
    return replace(pickle.loads(packed), vectors=vectors)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``: the calibrated probability (0 to 1) that the text is of good quality.

    Null, empty and blank texts have no words and share one score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms = Terms()
        for texts in batches:
            found = [pool(terms.of(t), shared.value.vectors) for t in texts]
            yield pd.Series(shared.value.score(np.stack(found)) if found else [], dtype="float64")

    return docs.drop("score").withColumn("score", score("text"))
