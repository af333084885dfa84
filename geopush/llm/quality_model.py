"""Quality classifier: naive Bayes weights inside a linear support vector machine.

A text is the set of its n-grams: words and word pairs, runs of one to three
bytes, and runs of three distances at which words come back. Each n-gram is
scaled by how much more often it occurs in good texts than in bad ones; a
linear model with hinge loss is then fitted to the scaled sets by dual
coordinate descent, and its margins are turned into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from geopush.llm.words import WHITE_SPACE, chunks, mix, pair, raw_bytes, split_words

#: Labelled texts used for fitting, at most.
SAMPLE_ROWS = 6_000
#: N-grams are told apart by this many bits of their hash.
FEATURE_BITS = 20
#: A word that comes back within this many words has its distance noted.
FARTHEST = 16

_U64 = np.uint64
_last = np.zeros(1 << FEATURE_BITS, np.int64)


def _distances(words: np.ndarray) -> np.ndarray:
    """For each word, how many words ago it stood last; 0 beyond ``FARTHEST``."""
    found = np.zeros(len(words), _U64)
    for back in range(min(FARTHEST, len(words) - 1), 0, -1):
        same = np.flatnonzero(words[back:] == words[:-back]) + back
        found[same] = back
    return found


def _distinct(features: np.ndarray) -> np.ndarray:
    """Each feature once, in no particular order: of equal ones, the last to be written down stays."""
    place = np.arange(len(features))
    _last[features] = place
    return features[_last[features] == place]


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text, as numbers below ``2**FEATURE_BITS``."""
    data, at = raw_bytes(texts)
    words = split_words(texts, WHITE_SPACE)
    shift, kinds = _U64(64 - FEATURE_BITS), mix(np.arange(1, 7, dtype=_U64))
    codes = data.astype(_U64)
    for i in range(len(texts)):
        own, raw = words.hashes[words.bounds[i] : words.bounds[i + 1]], codes[at[i] : at[i + 1]]
        apart = _distances(own)
        grams = [
            own ^ kinds[0],
            pair(own[:-1], own[1:]) ^ kinds[1],
            raw + kinds[2],
            raw[:-1] * _U64(256) + raw[1:] + kinds[3],
            (raw[:-2] * _U64(256) + raw[1:-1]) * _U64(256) + raw[2:] + kinds[4],
            (apart[:-2] * _U64(64) + apart[1:-1]) * _U64(64) + apart[2:] + kinds[5],
        ]
        yield _distinct((mix(np.concatenate(grams)) >> shift).astype(np.int64))


class QualityModel(NamedTuple):
    """Each n-gram's scale and weight, the intercept, and the line that turns margins into log odds."""

    scale: np.ndarray
    weights: np.ndarray
    intercept: float
    slope: float
    offset: float

    def margin(self, features: np.ndarray) -> float:
        scale = self.scale[features]
        return float(scale @ self.weights[features]) / max(float(scale @ scale) ** 0.5, 1e-9) + self.intercept

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of each text being good."""
        margins = np.array([self.margin(f) for f in text_features(texts)])
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


def log_count_ratios(sets: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Per n-gram, the log of its share among good texts' n-grams over that among bad ones', one added to each count."""
    size = 1 << FEATURE_BITS
    counts = [np.ones(size), np.ones(size)]
    for features, label in zip(sets, good.astype(int).tolist(), strict=True):
        counts[label][features] += 1
    return (np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())).astype(np.float32)


def descend(sets: list[np.ndarray], good: np.ndarray, scale: np.ndarray, cost: float = 1.0, turns: int = 20, enough: float = 1e-2) -> tuple[np.ndarray, float]:
    """Weights and intercept with the least hinge loss, one text's multiplier at a time.

    Scaled sets have length one, and a constant feature of one carries the
    intercept. A turn visits all texts in a fixed random order; it ends early
    once no multiplier wants to move by more than ``enough``.
    """
    sign = np.where(good, 1.0, -1.0)
    values = [scale[s] / max(float(np.linalg.norm(scale[s])), 1e-9) for s in sets]
    length = [float(v @ v) + 1.0 for v in values]
    weights, intercept, held = np.zeros(len(scale), np.float32), 0.0, np.zeros(len(sets))
    order = np.random.default_rng(0)
    for _ in range(turns):
        moved = 0.0
        for i in order.permutation(len(sets)).tolist():
            gap = sign[i] * (float(weights[sets[i]] @ values[i]) + intercept) - 1.0
            new = min(max(held[i] - gap / length[i], 0.0), cost)
            if step := (new - held[i]) * sign[i]:
                weights[sets[i]] += np.float32(step) * values[i]
                intercept += step
                held[i] = new
                moved = max(moved, abs(step))
        if moved < enough:
            break
    return weights, intercept


def log_odds_line(margins: np.ndarray, good: np.ndarray, turns: int = 50) -> tuple[float, float]:
    """Slope and offset of the log odds as a line over the margins, by damped Newton steps."""
    rows = np.stack([margins, np.ones(len(margins))])
    line = np.array([1.0, 0.0])
    for _ in range(turns):
        odds = 1 / (1 + np.exp(-np.clip(line @ rows, -30, 30)))
        slope = rows @ (odds - good) + 1e-2 * line
        bend = (rows * (odds * (1 - odds))) @ rows.T + 1e-2 * np.eye(2)
        line = line - np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(max(line[0], 0.0)), float(line[1])


def fit_sets(sets: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit the weights on four fifths of the sets and the probabilities on the rest."""
    size = 1 << FEATURE_BITS
    rest = np.arange(len(sets)) % 5 == 0
    if min(np.count_nonzero(good[~rest]), np.count_nonzero(~good[~rest])) < 2:  # nothing to tell apart
        share = (np.count_nonzero(good) + 1) / (len(good) + 2)
        return QualityModel(np.zeros(size, np.float32), np.zeros(size, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    own = [s for s, out in zip(sets, rest, strict=True) if not out]
    scale = log_count_ratios(own, good[~rest])
    weights, intercept = descend(own, good[~rest], scale)
    model = QualityModel(scale, weights, intercept, 1.0, 0.0)
    margins = np.array([model.margin(s) for s, out in zip(sets, rest, strict=True) if out])
    slope, offset = log_odds_line(margins, good[rest].astype(float))
    return model._replace(slope=slope, offset=offset)


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text, quality`` of at most ``sample_rows`` labelled documents, chosen by a hash of their id."""
    chosen = labels.where("quality is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on rows ``text, quality`` (1 for good), whose number the caller bounds as ``labelled_sample`` does.

    N-grams are taken from whole texts where the texts are; only their numbers
    reach the driver. With too few rows of either class, every text gets the
    share of good ones. Null labels are left out, null texts are empty.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in chunks(batch.column("text")):
                sets = [np.sort(f).astype(np.uint32).tobytes() for f in text_features(texts)]
                yield pa.RecordBatch.from_arrays([batch.column("quality").slice(row, len(texts)), pa.array(sets, pa.binary())], names=["quality", "features"])

    rows = labelled.where("quality is not null").select("text", F.col("quality").cast("int").alias("quality")).mapInArrow(extract, "quality int, features binary").toArrow()
    order = sorted(zip(rows["features"].to_pylist(), rows["quality"].to_pylist(), strict=True))  # the same model whatever order tasks end in
    order = [order[i] for i in np.random.default_rng(1).permutation(len(order)).tolist()]
    return fit_sets([np.frombuffer(f, np.uint32) for f, _ in order], np.array([q == 1 for _, q in order], bool))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` plus ``score``, the probability that the whole text is good.

    Null and empty texts get the score of a text without n-grams. Equal texts
    get equal scores. A column already named ``score`` is replaced.
    """
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != score])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(texts) for _, texts in chunks(batch.column(text))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([*scores, np.zeros(0)]))], names=[*batch.schema.names, score])

    return docs.mapInArrow(apply, StructType([*docs.schema]).add(score, DoubleType()))
