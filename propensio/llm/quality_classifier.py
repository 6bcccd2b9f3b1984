"""Text quality by compression: does a text compress better after good or after bad examples?

Two zstandard dictionaries are trained, on texts labelled good and bad. A text that is written
like the good ones takes fewer bytes with their dictionary. The size difference, normalised
by the length and by the compressed size, and the compressed size itself (which shows
repetition) are calibrated to a probability on labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensio.llm.labelled import Logistic, training_sample
from propensio.llm.packed_rows import slices, texts_of


_PIECE_BYTES = 16_384


class CompressionClassifier:
    """Scores texts with a dictionary of good and one of bad examples."""

    def __init__(self, good: bytes, bad: bytes, level: int = 3):
        self._dictionaries, self._level = (good, bad), level
        self._calibration: Logistic | None = None

    def features(self, texts: Sequence[bytes]) -> np.ndarray:
        """Size difference by length and by compressed size, and compressed size by length; zeros for empty texts."""
        sizes = []
        for content in self._dictionaries:
            known = zstandard.ZstdCompressionDict(content) if content else None
            packer = zstandard.ZstdCompressor(self._level, dict_data=known, write_content_size=False, write_dict_id=False)
            sizes.append(np.array([len(packer.compress(t)) for t in texts], float))
        good, bad = sizes
        length = np.array([len(t) for t in texts], float)
        columns = ((bad - good) / np.maximum(length, 1), (bad - good) / (bad + good), good / np.maximum(length, 1))
        return np.column_stack(columns) * (length > 0)[:, None]

    def calibrate(self, features: np.ndarray, labels: np.ndarray) -> None:
        self._calibration = Logistic(features, labels)

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        return self._calibration.score(self.features(texts))


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    max_rows: int = 20_000,
    dictionary_rows: int = 2_000,
    dictionary_pieces: int = 4_000,
    dictionary_bytes: int = 112_640,
) -> CompressionClassifier:
    """Learn from at most ``max_rows`` labelled documents that are not held out.

    Half of them, by key hash, serve the dictionaries: up to ``dictionary_rows`` texts of each
    label, cut into pieces of 16 KB, of which up to ``dictionary_pieces`` are drawn from all parts of the
    texts. The other half is compressed on the cluster for calibration.
    A dictionary with too few texts to train stays empty.
    """
    sample = training_sample(docs, labels, label, key, text, max_rows)
    first_half = F.col("order") % 2 == 0
    dictionaries = []
    for value in (1, 0):
        rows = sample.where(first_half & (F.col("label") == value)).orderBy("order", "text").limit(dictionary_rows)
        numbers = F.sequence(F.lit(0), F.floor((F.octet_length("text") - 1) / _PIECE_BYTES))
        pieces = rows.select("order", F.encode("text", "UTF-8").alias("data"), F.explode(numbers).alias("at"))
        piece = F.substring("data", (F.col("at") * _PIECE_BYTES + 1).cast("int"), F.lit(_PIECE_BYTES))
        pieces = pieces.orderBy(F.xxhash64("order", "at"), "order", "at").limit(dictionary_pieces)
        texts = [bytes(r[0]) for r in pieces.select(piece).collect()]
        try:
            dictionaries.append(zstandard.train_dictionary(dictionary_bytes, texts).as_bytes())
        except zstandard.ZstdError:
            dictionaries.append(b"")
    model = CompressionClassifier(*dictionaries)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = [pa.array(c) for c in model.features(texts_of(batch, "text")).T.copy()]
            yield pa.RecordBatch.from_arrays([batch["label"], *columns], ["label", "a", "b", "c"])

    rest = sample.where(~first_half).mapInArrow(measure, "label int, a double, b double, c double").toPandas()
    model.calibrate(rest[["a", "b", "c"]].to_numpy(float), rest["label"].to_numpy(float))
    return model


def score_texts(docs: DataFrame, model, text: str = "text", name: str = "score") -> DataFrame:
    """The documents with a column ``name`` (0 to 1, replacing one of that name) from ``model.score(texts)``.

    Missing texts count as empty ones, which get a score as well.
    """
    docs = docs.drop(name)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = pa.array(model.score(texts_of(batch, text)), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, name])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))
