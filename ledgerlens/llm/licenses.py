"""Finding license notices by phrase and by similarity to license templates.

A phrase counts wherever its words stand in a row. Templates are found by an
exact set-similarity join between every block of a text and each template: a
block is a window of words a little longer than the template, and it matches
when it holds at least `threshold` of the template's distinct words. The words
of a template are ordered by how often the documents use them. A matching
block must hold one of its rarest few (the prefix), so only windows around
those words are looked at.
"""

from __future__ import annotations

import math
from bisect import bisect

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import slices, texts_of
from ledgerlens.llm.words import PLAIN_WORDS, hashed_words

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Notices as the licenses themselves word them.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                 "in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation, either version 3 of the "
            "License, or (at your option) any later version."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                 "International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
                 "International License"),
]


def words(text: str) -> np.ndarray:
    return hashed_words(pa.array([text]), PLAIN_WORDS)[0]


def word_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often the documents use each word of a (small, sorted) vocabulary."""

    def count(batches):
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for first, last in slices(batch.column(0)):
                found = hashed_words(batch.column(0)[first:last], PLAIN_WORDS)[0]
                at = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
                total += np.bincount(at[vocabulary[at] == found], minlength=len(vocabulary))
        yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], names=["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect()
    counts = np.zeros(len(vocabulary), np.int64)
    for word, n in rows:
        counts[word] = n
    return counts


class Template:
    """One template's words, rarest first, and its window length."""

    def __init__(self, label: str, text: str, vocabulary: np.ndarray, counts: np.ndarray, threshold: float):
        hashes = words(text)
        ids = np.searchsorted(vocabulary, np.unique(hashes))
        self.label, self.size = label, len(ids)
        self.ids = ids[np.lexsort((ids, counts[ids]))]
        self.least = math.ceil(threshold * self.size - 1e-9)
        self.prefix = self.ids[:self.size - self.least + 1]
        self.window = math.ceil(len(hashes) / threshold)

    def blocks(self, found: np.ndarray, places: np.ndarray, text: np.ndarray) -> list[tuple]:
        """(text, share, first word, last word) of every matching block; none overlaps a better one.

        `found` are vocabulary words, `places` their word positions over all
        texts and `text` the texts they are in.
        """
        mine = np.flatnonzero(np.isin(found, self.ids))
        found, places, text = found[mine], places[mine], text[mine]
        hits = np.flatnonzero(np.isin(found, self.prefix))
        # Windows that reach a rare word, each looked at once.
        near = np.zeros(len(found) + 1, np.int64)
        np.add.at(near, np.maximum(np.searchsorted(places, places[hits] - self.window + 1),
                                   np.searchsorted(text, text[hits])), 1)
        np.add.at(near, hits + 1, -1)
        starts = np.flatnonzero(np.cumsum(near) > 0)
        stops = np.minimum(np.searchsorted(places, places[starts] + self.window),
                           np.searchsorted(text, text[starts], "right"))
        enough = stops - starts >= self.least
        matches = []
        for start, stop in zip(starts[enough], stops[enough], strict=True):
            held, at = np.unique(found[start:stop], return_index=True)
            if len(held) >= self.least:
                first, last = int(places[start]), int(places[start + at.max()])
                matches.append((-len(held), last, -first, int(text[start])))
        taken, blocks = [], []
        # Of equal ones the earliest end comes first, so that notices in a row are told apart.
        for held, last, first, doc in sorted(matches):
            at = bisect(taken, (-first, last))
            if (at and taken[at - 1][1] >= -first) or (at < len(taken) and taken[at][0] <= last):
                continue
            taken.insert(at, (-first, last))
            blocks.append((doc, -held / self.size, -first, last))
        return blocks


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  templates: list[tuple[str, str]] = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """Phrases and template blocks of every text.

    One row per document: doc_id, n_words, phrases (start word and label of
    each place) and blocks (label, first and last word, share of the
    template's words). Words are ASCII-lower-cased runs of letters, digits and
    characters beyond ASCII; a null text has none. Repeated rows each give
    their own row.
    """
    docs = texts_of(docs)
    vocabulary = np.unique(np.concatenate([words(text) for _, text in templates]))
    counts = word_counts(docs, vocabulary)
    known = [Template(label, text, vocabulary, counts, threshold) for label, text in templates]
    sought = [(label, words(phrase)) for phrase, label in phrases.items()]
    place = pa.list_(pa.struct([("start", pa.int64()), ("label", pa.string())]))
    block = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("last", pa.int64()),
                                ("share", pa.float64())]))
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("phrases", place), ("blocks", block)])

    def scan(batches):
        for batch in batches:
            for begin, end in slices(batch.column(1)):
                found, first = hashed_words(batch.column(1)[begin:end], PLAIN_WORDS)
                places, blocks = [[] for _ in first[1:]], [[] for _ in first[1:]]
                for label, phrase in sought:
                    hits = np.flatnonzero(found[:max(0, len(found) - len(phrase) + 1)] == phrase[0])
                    for i, word in enumerate(phrase[1:], 1):
                        hits = hits[found[hits + i] == word]
                    text = np.searchsorted(first, hits, "right") - 1
                    for doc, hit in zip(text, hits, strict=True):
                        if hit + len(phrase) <= first[doc + 1]:
                            places[doc].append({"start": int(hit - first[doc]), "label": label})
                at = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
                where = np.flatnonzero(vocabulary[at] == found)
                text = np.searchsorted(first, where, "right") - 1
                for template in known:
                    for doc, share, start, last in template.blocks(at[where], where, text):
                        blocks[doc].append({"label": template.label, "start": start - int(first[doc]),
                                            "last": last - int(first[doc]), "share": share})
                yield pa.record_batch([batch.column(0)[begin:end], pa.array(np.diff(first)),
                                       pa.array(places, place), pa.array(blocks, block)], schema=schema)

    return docs.mapInArrow(scan, "doc_id long, n_words long, phrases array<struct<start: long, label: string>>, "
                                 "blocks array<struct<label: string, start: long, last: long, share: double>>")
