"""Toxicity by compression distance.

Two zstandard dictionaries are trained on passages of labelled text: the ordinary
one on what ordinary texts have in common, the toxic one on the same and on what
toxic texts say significantly more often. A window of three words that compresses
better with the toxic dictionary speaks for toxicity; how strongly, for each
difference of lengths, is calibrated on labelled texts that the dictionaries have
not seen, and so is the threshold for whole documents.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from math import log

import numpy as np
import pyarrow as pa
import xxhash
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.llm.texts import byte_slices, tidy
from podium.session import materialize

_PARAMETERS = dict(
    window_log=15, chain_log=13, hash_log=13, min_match=6, target_length=16, search_log=4, strategy=zstd.STRATEGY_LAZY2,
    write_content_size=0, write_dict_id=0, write_checksum=0,
)
_PUNCTUATION = bytes(32 if c < 128 and not chr(c).isalnum() else c for c in range(256))
_WINDOW = 3  # words
_GRAM = 6  # bytes, the shortest match of the compressor
_DIFFERENCES = 64
_KEYNESS = 25.0  # least log-likelihood ratio of a telling gram; by chance one in millions reaches it


def _words(text: str) -> list[bytes]:
    """The words of a text without ASCII punctuation, each between spaces."""
    return [b" %b " % w for w in text.lower().encode("utf-8", "replace").translate(_PUNCTUATION).split()]


def _windows(text: str) -> list[bytes]:
    """Three words at a time, to the end of the text."""
    words = text.lower().encode("utf-8", "replace").translate(_PUNCTUATION).split()
    return [b" %b " % b" ".join(words[i : i + _WINDOW]) for i in range(0, len(words), _WINDOW)]


def _compressed(compressor: zstd.ZstdCompressor, windows: list[bytes]) -> np.ndarray:
    """Compressed lengths of the windows, each twice over."""
    places = np.empty((len(windows), 2), np.uint64)
    places[:, 1] = 2 * np.fromiter(map(len, windows), np.uint64, len(windows)) - 1
    places[:, 0] = np.cumsum(places[:, 1]) - places[:, 1]
    twice = zstd.BufferWithSegments(b"".join([w + w[1:] for w in windows]), places.tobytes())
    return np.fromiter(map(len, compressor.multi_compress_to_buffer(twice)), np.int64, len(windows))


@dataclass
class ToxicityModel:
    """Dictionaries, the weight of each difference in compressed length, and the document threshold."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray = field(default_factory=lambda: np.zeros(8 * _DIFFERENCES))
    coefficients: np.ndarray = field(default_factory=lambda: np.array([-30.0, 0.0, 0.0, 0.0]))

    def __post_init__(self):
        self._compressors = None

    def __getstate__(self):
        return {**self.__dict__, "_compressors": None}

    def cells(self, windows: list[bytes]) -> np.ndarray:
        """Each window's cell of size and difference between its two compressed lengths.

        A window is compressed twice over: the second copy costs the same either
        way and pays for the frame, so that a short match shows too.
        """
        if self._compressors is None:
            parameters = zstd.ZstdCompressionParameters(**_PARAMETERS)
            self._compressors = [
                zstd.ZstdCompressor(dict_data=zstd.ZstdCompressionDict(d, dict_type=zstd.DICT_TYPE_RAWCONTENT), compression_params=parameters)
                for d in (self.ordinary, self.toxic)
            ]
        if not windows:
            return np.zeros(0, np.int64)
        ordinary, toxic = (_compressed(c, windows) for c in self._compressors)
        sizes = np.minimum(np.fromiter(map(len, windows), np.int64, len(windows)) // 8, 7)
        return sizes * _DIFFERENCES + np.clip(ordinary - toxic + 16, 0, _DIFFERENCES - 1)

    def features(self, texts: Iterable[str]) -> np.ndarray:
        """For each text a constant, its strongest window, its share of strong windows and the mean of its three strongest."""
        windows = [_windows(t) for t in texts]
        ends = np.cumsum([len(w) for w in windows])
        weights = self.weights[self.cells([w for of_text in windows for w in of_text])]
        found = np.tile([1.0, 0.0, 0.0, 0.0], (len(windows), 1))
        for row, own, end in zip(found, windows, ends):
            if own:
                w = weights[end - len(own) : end]
                top = np.partition(w, -3)[-3:] if len(w) > 3 else w
                row[1:] = w.max(), min(100 * np.maximum(w - 1, 0).mean(), 20) ** 0.5, top.mean()
        return found

    def scores(self, texts: Iterable[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.coefficients, -30, 30)))


def _without_copies(texts: Iterable[str]) -> list[str]:
    """Leave out texts that share a least shingle hash with an earlier one; copies would pass for common usage."""
    seen: set[tuple[int, int]] = set()
    kept = []
    for text in texts:
        words = text.lower().encode("utf-8", "replace").split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        least = {(seed, min(xxhash.xxh64_intdigest(s, seed) for s in shingles)) for seed in range(3)}
        if not least & seen:
            kept.append(text)
        seen |= least
    return kept


def _grams(passage: bytes) -> set[bytes]:
    return {passage[i : i + _GRAM] for i in range(len(passage) - _GRAM + 1)}


def _texts_with_gram(texts: list[str]) -> Counter:
    """In how many texts each gram of a word occurs."""
    found = Counter()
    for text in texts:
        found.update(set().union(*map(_grams, set(_words(text)))))
    return found


def _telling(own: Counter, other: Counter, n_own: int, n_other: int) -> dict[bytes, float]:
    """Grams significantly more common in one class, with the difference of their shares."""
    gain = {}
    for gram, a in own.items():
        b = other[gram]
        expected = (a + b) * n_own / (n_own + n_other)
        if a > expected and 2 * (a * log(a / expected) + (b * log(b / (a + b - expected)) if b else 0)) >= _KEYNESS:
            gain[gram] = a / n_own - b / n_other
    return gain


def _passages(texts: list[str], gain: dict[bytes, float], size: int) -> bytes:
    """The passages that cover the most gain in ``size`` bytes, the best last, where they are cheapest to refer to."""
    left = dict(gain)
    value = lambda grams, passage: -sum(left.get(g, 0.0) for g in grams) / (len(passage) + 10)
    heap = []
    for passage in {w for text in texts for w in _windows(text)}:
        grams = _grams(passage) & gain.keys()
        if grams:
            heap.append((value(grams, passage), passage, tuple(sorted(grams))))
    heapq.heapify(heap)
    chosen, used = [], 0
    while heap and used < size:
        _, passage, grams = heapq.heappop(heap)
        now = value(grams, passage)
        if heap and now > heap[0][0]:  # others cover part of it by now
            if now:
                heapq.heappush(heap, (now, passage, grams))
        elif now:
            chosen.append(passage.strip())
            used += len(passage)
            left.update(dict.fromkeys(grams, 0.0))
    return b" " + b" ".join(reversed(chosen)) + b" "


def train(toxic: list[str], ordinary: list[str], toxic_share: float | None = None, dictionary_bytes: int = 4096) -> ToxicityModel:
    """Fit a model on labelled texts: two thirds give the dictionaries, one third weights and threshold.

    ``toxic_share`` is the share of toxic texts to expect where the sample has
    another one. Without texts of both classes every score is close to 0.
    """
    toxic, ordinary = _without_copies(toxic), _without_copies(ordinary)
    if len(toxic) < 3 or len(ordinary) < 3:
        return ToxicityModel(b" " * 8, b" " * 8)
    learn = [[t for i, t in enumerate(c) if i % 3] for c in (toxic, ordinary)]
    check = [toxic[::3], ordinary[::3]]
    with_gram = [_texts_with_gram(c) for c in learn]
    sizes = [len(c) for c in learn]
    common = _passages(learn[1], dict(with_gram[1].most_common(2000)), dictionary_bytes // 4)
    own = [_passages(c, _telling(with_gram[k], with_gram[1 - k], sizes[k], sizes[1 - k]), dictionary_bytes) for k, c in enumerate(learn)]
    model = ToxicityModel(common + own[0], common + own[1])
    counts = [np.bincount(model.cells([w for t in c for w in _windows(t)]), minlength=len(model.weights)) for c in check]
    model.weights = np.log((counts[0] + 1) / (counts[0].sum() + 50) * (counts[1].sum() + 50) / (counts[1] + 1))
    x = np.vstack([model.features(c) for c in check])
    y = np.repeat([1.0, 0.0], [len(c) for c in check])
    beta = np.zeros(x.shape[1])
    for _ in range(30):  # Newton's method for logistic regression with a slight ridge
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
        beta += np.linalg.solve(hessian, x.T @ (y - p) - 0.1 * beta)
    if toxic_share is not None and 0 < toxic_share < 1:
        beta[0] += log(toxic_share / (1 - toxic_share)) - log(len(toxic) / len(ordinary))
    model.coefficients = beta
    return model


def train_on_labels(
    docs: DataFrame, labels: DataFrame, label: str, id: str = "doc_id", text: str = "text", most: int = 3000, most_chars: int = 8_000_000
) -> ToxicityModel:
    """Fit a model on a bounded sample of the labelled texts.

    ``labels`` holds ids and a label of 1 (toxic) or 0; other values and null
    texts are left out. The sample is drawn from the label rows by a hash of
    the id, about ``most`` of each class, and only its texts are fetched. Of
    these, whole texts of up to ``most_chars`` characters together and class
    reach the driver; a text that no longer fits is passed over.
    """
    rows = labels.select(F.col(id).alias("id"), F.col(label).cast("int").alias("label")).filter("label IN (0, 1) AND id IS NOT NULL")
    totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(totals) < 2:
        return train([], [])
    order = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    limit = F.when(F.col("label") == 1, F.lit(most / totals[1])).otherwise(F.lit(most / totals[0]))
    sample = rows.filter(order / (1 << 30) < limit).groupBy("id").agg(F.max("label").alias("label"))
    texts = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text")).filter("text IS NOT NULL")
    # The sample has about 2 * most rows of two numbers, whatever the size of the tables.
    found = texts.join(F.broadcast(sample), "id").groupBy("id", "label").agg(F.min("text").alias("text"))
    found = materialize(found, "labelled_texts")
    left, chosen = {0: most_chars, 1: most_chars}, []
    for r in found.select("id", "label", F.length("text").alias("chars")).orderBy(order, "id").collect():
        if r["chars"] <= left[r["label"]]:
            left[r["label"]] -= r["chars"]
            chosen.append((r["id"],))
    ids = docs.sparkSession.createDataFrame(chosen, found.select("id").schema)
    picked = found.join(F.broadcast(ids), "id").orderBy(order, "id").select("label", "text").collect()
    toxic, ordinary = ([r["text"] for r in picked if r["label"] == k] for k in (1, 0))
    return train(toxic, ordinary, totals[1] / (totals[0] + totals[1]))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, score, predicted`` for the whole text of every row.

    A null or empty text is scored as one without any telling window.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text", 1_000_000):
                scores = model.scores([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(scores)], ["id", "score"])

    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("score", T.DoubleType())])
    scored = rows.mapInArrow(tidy(score), schema).withColumnRenamed("id", id)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
