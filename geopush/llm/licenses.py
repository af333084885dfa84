"""Find licence statements in texts by an exact set-similarity join with templates.

A line matches a template when it holds at least a given share of the
template's distinct words. So does a run of words a quarter longer than the
template, whatever line breaks and comment signs it spans. Words are ordered from rare to frequent in the whole
corpus; a match must contain one of the template's rarest words (prefix
filter), enough words at all (length filter), and enough words from the first
shared one on (positional filter). What passes is compared exactly. Fixed
phrases are found besides, wherever their words stand consecutively.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from geopush.llm.words import NOT_ALPHANUMERIC, Words, chunks, raw_bytes, run_sums, split_words

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: (Label, notice) pairs: how texts usually state these licences.
TEMPLATES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
)


def _hash(text: str) -> np.ndarray:
    return split_words(pa.array([text], pa.large_string()), NOT_ALPHANUMERIC, fold_case=True).hashes


def word_counts(docs: DataFrame, words: np.ndarray, text: str = "text") -> np.ndarray:
    """How often each of a few words (sorted hashes) occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            for _, texts in chunks(batch.column(0)):
                hashes = split_words(texts, NOT_ALPHANUMERIC, fold_case=True).hashes
                at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                total += np.bincount(at[words[at] == hashes], minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(words))), pa.array(total)], names=["word", "count"])

    counts = np.zeros(len(words), np.int64)
    for row in docs.select(F.col(f"`{text}`")).mapInArrow(count, "word bigint, count bigint").groupBy("word").agg(F.sum("count")).collect():
        counts[row[0]] = row[1]
    return counts


class TemplateIndex:
    """Templates as word sets from rare to frequent, with the filters' bounds."""

    def __init__(self, templates: tuple[tuple[str, str], ...], words: np.ndarray, counts: np.ndarray, threshold: float):
        self.words = words
        self.rank = np.empty(len(words), np.int64)
        self.rank[np.lexsort((words, counts))] = np.arange(len(words))
        self.labels = [label for label, _ in templates]
        self.sets = [np.sort(self.rank[np.searchsorted(words, np.unique(_hash(notice)))]) for _, notice in templates]
        self.least = [ceil(threshold * len(s) - 1e-9) for s in self.sets]
        self.widths = [ceil(1.25 * len(_hash(notice))) for _, notice in templates]

    def matches(self, words: Words, line: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(Line, template, share of the template's words) for each match."""
        at = np.minimum(np.searchsorted(self.words, words.hashes), len(self.words) - 1)
        hit = self.words[at] == words.hashes
        pairs = np.unique(line[hit] * len(self.words) + self.rank[at[hit]])  # distinct template words by line, rare ones first
        lines, ranks = pairs // len(self.words), pairs % len(self.words)
        for number, (own, least) in enumerate(zip(self.sets, self.least, strict=True)):
            prefix = own[: len(own) - least + 1]
            for one in np.unique(lines[np.isin(ranks, prefix)]):
                held = ranks[np.searchsorted(lines, one) : np.searchsorted(lines, one, "right")]
                if len(held) < least:
                    continue
                first = np.flatnonzero(np.isin(own, held, assume_unique=True))[0]
                if min(len(own) - first, (held >= own[first]).sum()) < least:
                    continue
                shared = np.isin(own, held, assume_unique=True).sum()
                if shared >= least:
                    yield int(one), number, shared / len(own)

    def runs(self, words: Words, owner: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(Text, template, largest share of the template's words in a run of words) for each match."""
        at = np.minimum(np.searchsorted(self.words, words.hashes), len(self.words) - 1)
        hit = np.flatnonzero(self.words[at] == words.hashes)
        ranks = self.rank[at[hit]]
        for number, (own, least, width) in enumerate(zip(self.sets, self.least, self.widths, strict=True)):
            rare = np.isin(ranks, own[: len(own) - least + 1])
            if not rare.any():
                continue
            place = hit + width * owner[hit]  # no run reaches from one text into the next
            anchors = place[rare]
            before = np.searchsorted(anchors, place, "right")
            near = (place - anchors[np.maximum(before - 1, 0)] < width) & (before > 0)
            near |= (anchors[np.minimum(before, len(anchors) - 1)] - place < width) & (before < len(anchors))
            near &= np.isin(ranks, own)
            place, rank, text = place[near], ranks[near], owner[hit[near]]
            # as these are the template's words only, the length filter covers the positional one
            if (np.arange(1, len(place) + 1) - np.searchsorted(place, place - width, "right")).max() < least:
                continue
            order = np.lexsort((place, rank))
            again = rank[order[1:]] == rank[order[:-1]]
            until = place + width
            until[order[:-1][again]] = np.minimum(until[order[:-1][again]], place[order[1:][again]])
            # distinct words in the run that ends at each place: a word counts until it recurs or the run has passed it
            left = np.bincount(np.searchsorted(place, until), minlength=len(place) + 1)[:-1]
            shared = np.arange(1, len(place) + 1) - np.cumsum(left)
            found = np.flatnonzero(shared >= least)
            for one in np.unique(text[found]):
                yield int(one), number, shared[found[text[found] == one]].max() / len(own)


def scan_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, threshold: float = 0.9, phrases: dict[str, str] = PHRASES, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, plus what its whole text says about licences.

    Adds ``n_words``; ``n_base, first_word, last_word``: places where a phrase
    stands, and the smallest and largest word number (from 0, else null);
    ``base_labels`` and ``labels``: labels of phrases, and of phrases and
    templates, distinct, sorted and joined by commas; ``score``: 1 with a
    phrase, else the largest share of a template found in one line or run of words. Null and
    empty texts have no words and score 0. Columns with these names are replaced.
    """
    words = np.unique(np.concatenate([_hash(notice) for _, notice in templates]))
    index = TemplateIndex(templates, words, word_counts(docs, words, text), threshold)
    sought = [(_hash(phrase), label) for phrase, label in phrases.items()]
    made = [("n_words", LongType()), ("n_base", LongType()), ("first_word", LongType()), ("last_word", LongType()), ("base_labels", StringType()), ("labels", StringType()), ("score", DoubleType())]
    others = [c for c in docs.columns if c != text and c not in dict(made)]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("row"), F.col(f"`{text}`").alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in chunks(batch.column("text")):
                split = split_words(texts, NOT_ALPHANUMERIC, fold_case=True)
                hashes, bounds, n = split.hashes, split.bounds, len(texts)
                data, byte_bounds = raw_bytes(texts)
                owner = np.repeat(np.arange(n), np.diff(bounds))
                base, labels, score = [set() for _ in range(n)], [set() for _ in range(n)], np.zeros(n)
                place = np.zeros(len(hashes), np.int64)
                for phrase, label in sought:
                    at = np.flatnonzero(hashes[: max(0, len(hashes) - len(phrase) + 1)] == phrase[0])
                    for k in range(1, len(phrase)):
                        at = at[hashes[at + k] == phrase[k]]
                    at = at[at + len(phrase) <= bounds[owner[at] + 1]]
                    place[at] += 1
                    for one in np.unique(owner[at]):
                        base[one].add(label)
                        labels[one].add(label)
                        score[one] = 1.0
                breaks = np.sort(np.concatenate([np.flatnonzero(data == 0x0A), byte_bounds[1:-1]]))
                line = np.searchsorted(breaks, split.starts, "right")
                for one, template, share in index.matches(split, line):
                    text_number = owner[np.searchsorted(line, one)]
                    labels[text_number].add(index.labels[template])
                    score[text_number] = max(score[text_number], share)
                for text_number, template, share in index.runs(split, owner):
                    labels[text_number].add(index.labels[template])
                    score[text_number] = max(score[text_number], share)
                found = np.flatnonzero(place)
                first, last = np.full(n, -1), np.full(n, -1)
                last[owner[found]] = found - bounds[owner[found]]
                first[owner[found[::-1]]] = found[::-1] - bounds[owner[found[::-1]]]
                optional = lambda x: pa.array(x, pa.int64(), mask=x < 0)
                join = lambda sets: pa.array([",".join(sorted(s)) for s in sets], pa.string())
                columns = [pa.array(np.diff(bounds), pa.int64()), pa.array(run_sums(place, bounds), pa.int64()), optional(first), optional(last), join(base), join(labels), pa.array(score)]
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(row, n), *columns], names=["row", *[name for name, _ in made]])

    schema = StructType([rows.schema["row"]])
    for name, kind in made:
        schema.add(name, kind)
    return rows.mapInArrow(scan, schema).select(*[F.col(f"row.`{c}`") for c in others], *[name for name, _ in made])
