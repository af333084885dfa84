"""Toxicity classifier that does not react to which group a text mentions.

A logistic model over the distinct words of a text and their beginnings. For every labelled text
that names an identity term, a copy with the terms swapped is made, and the
loss adds the squared change of the score between the two, so that neutral
mentions of one group score like those of another.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from geopush.llm.substrings import known
from geopush.llm.words import NOT_ALPHANUMERIC, chunks, hash_spans, raw_bytes, spans

#: Groups of terms that can stand for one another in a sentence.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("female", "male"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"), ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "natives"), ("disabled", "deaf", "blind"), ("old", "young"),
)
#: Labelled texts used for fitting, at most.
SAMPLE_ROWS = 12_000
#: A feature must occur in this many fitted texts.
LEAST_TEXTS = 4


#: A text's features are its words and, as insults come in many forms, their first bytes, this many.
BEGINNINGS = (4, 6)
#: Features kept for fitting: those whose share differs most between toxic and other texts.
MOST_FEATURES = 4000


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word (first row) and its beginnings, and where each text's words start."""
    data, bounds = raw_bytes(texts)
    starts, ends = spans(data, bounds, NOT_ALPHANUMERIC)
    stops = np.concatenate([ends, *(np.minimum(ends, starts + length) for length in BEGINNINGS)])
    hashes = hash_spans(data, np.tile(starts, len(BEGINNINGS) + 1), stops, fold_case=True)
    return hashes.reshape(len(BEGINNINGS) + 1, -1), np.searchsorted(starts, bounds)


class ToxicityModel(NamedTuple):
    """Feature hashes in ascending order, their weights (and a last one of zero), and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of each text being toxic."""
        hashes, bounds = features(texts)
        kind, at = np.nonzero(known(hashes, self.features))
        text = np.searchsorted(bounds, at, "right") - 1
        size = len(self.weights)
        pairs = np.unique(text * size + np.searchsorted(self.features, hashes[kind, at]))
        sums = np.bincount(pairs // size, self.weights[pairs % size], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(self.intercept + sums, -30, 30)))


def _terms(groups: tuple[tuple[str, ...], ...]) -> tuple[np.ndarray, np.ndarray]:
    """Features of each identity term, sorted by word, and of the term that replaces it."""
    terms = [(term, group[(i + 1) % len(group)]) for group in groups for i, term in enumerate(group)]
    own, other = (features(pa.array(column, pa.large_string()))[0] for column in zip(*terms, strict=True))
    order = np.argsort(own[0])
    return own[0, order], other[:, order]


def feature_sets(labelled: DataFrame, groups: tuple[tuple[str, ...], ...]) -> DataFrame:
    """``toxic, own, swapped``: distinct features of each text, and with identity terms swapped (null without any)."""
    terms, others = _terms(groups)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in chunks(batch.column("text")):
                hashes, bounds = features(texts)
                named = known(hashes[0], terms)
                other = hashes.copy()
                other[:, named] = others[:, np.searchsorted(terms, hashes[0, named])]
                own, swapped = [], []
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    own.append(np.unique(hashes[:, a:b]).tobytes())
                    swapped.append(np.unique(other[:, a:b]).tobytes() if named[a:b].any() else None)
                yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(row, len(texts)), pa.array(own, pa.binary()), pa.array(swapped, pa.binary())], names=["toxic", "own", "swapped"])

    return labelled.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(extract, "toxic int, own binary, swapped binary")


def fit_weights(toxic: np.ndarray, own: list[bytes], swapped: list[bytes | None], fairness: float = 10.0, sparsity: float = 1e-4, turns: int = 500) -> ToxicityModel:
    """Logistic regression with an L1 penalty and the counterfactual penalty, by accelerated proximal gradient steps."""
    sets = [np.frombuffer(w, np.uint64) for w in own]
    flat = np.concatenate([*sets, np.zeros(0, np.uint64)])
    found, texts = np.unique(flat, return_counts=True)
    in_toxic, count = np.unique(np.concatenate([*(s for s, t in zip(sets, toxic, strict=True) if t), np.zeros(0, np.uint64)]), return_counts=True)
    of_toxic = np.zeros(len(found))
    of_toxic[np.searchsorted(found, in_toxic)] = count
    del flat
    mean = toxic.mean() if len(toxic) else 0.0
    differs = np.abs(of_toxic - texts * mean) / np.sqrt(texts * mean * (1 - mean) + 1e-9)
    differs[texts < LEAST_TEXTS] = 0
    found = np.sort(found[np.argsort(-differs, kind="stable")[: min(MOST_FEATURES, int((differs > 0).sum()))]])
    if not len(found) or toxic.min() == toxic.max():
        share = (toxic.sum() + 0.5) / (len(toxic) + 1) if len(toxic) else 0.01
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(1), float(np.log(share / (1 - share))))

    def entries(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        flat = np.concatenate([*rows, np.zeros(0, np.uint64)])
        keep = known(flat, found)
        return row[keep], np.searchsorted(found, flat[keep])

    row, column = entries(sets)
    pairs = [(np.frombuffer(s, np.uint64), before) for s, before in zip(swapped, sets, strict=True) if s is not None]
    plus, minus = entries([before for _, before in pairs]), entries([after for after, _ in pairs])
    n, m = len(sets), len(found)
    # texts hold different numbers of words: each feature gets a step of its own
    size = np.bincount(row, minlength=n).max() + 1
    rate = 1 / (np.bincount(column, minlength=m) / n * size / 4 + 2 * fairness * len(pairs) / n + 1e-4)
    weights = ahead = np.zeros(m)
    bias, momentum = float(np.log(toxic.mean() / (1 - toxic.mean()))), 1.0
    for _ in range(turns):
        miss = 1 / (1 + np.exp(-np.clip(np.bincount(row, ahead[column], minlength=n) + bias, -30, 30))) - toxic
        slope = np.bincount(column, miss[row], minlength=m) / n
        if pairs:
            change = np.bincount(plus[0], ahead[plus[1]], minlength=len(pairs)) - np.bincount(minus[0], ahead[minus[1]], minlength=len(pairs))
            slope += 2 * fairness / n * (np.bincount(plus[1], change[plus[0]], minlength=m) - np.bincount(minus[1], change[minus[0]], minlength=m))
        moved = ahead - rate * slope
        moved = np.sign(moved) * np.maximum(0, np.abs(moved) - rate * sparsity)
        following = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        if ((ahead - moved) * (moved - weights)).sum() > 0:  # going up again: start the momentum anew
            following = momentum = 1.0
        ahead = moved + (momentum - 1) / following * (moved - weights)
        weights, momentum = moved, following
        bias -= 2 * miss.mean()
    used = weights != 0
    return ToxicityModel(found[used], np.append(weights[used], 0.0), bias)


def fit_toxicity(labelled: DataFrame, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit on rows ``text, toxic`` (1 for toxic), whose number the caller bounds as ``labelled_sample`` does.

    Without rows of both classes, every text gets the same low or high score.
    """
    rows = feature_sets(labelled.where("toxic is not null"), groups).toArrow()
    return fit_weights(rows["toxic"].to_numpy().astype(float), rows["own"].to_pylist(), rows["swapped"].to_pylist())


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text, toxic`` of at most ``sample_rows`` labelled documents, chosen by a hash of their id."""
    chosen = labels.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` plus ``score``, the probability that the whole text is toxic; null and empty texts get the intercept's.

    A column already named ``score`` is replaced.
    """
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != score])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(texts) for _, texts in chunks(batch.column(text))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([*scores, np.zeros(0)]))], names=[*batch.schema.names, score])

    return docs.mapInArrow(apply, StructType([*docs.schema]).add(score, DoubleType()))


def fold(doc_id: Column, folds: int = 5) -> Column:
    """A fixed fold number for each document, from the checksum of its id as text."""
    return F.crc32(doc_id.cast("string")) % folds
