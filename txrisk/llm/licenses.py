"""Licence notices in texts, found by an exact set-similarity join with notice templates.

Each template is a set of words. Texts are cut into overlapping blocks long enough to hold
it. A block matches when it contains enough of the template's words. All words are ordered
by how often they occur in the whole corpus, the rarest first. A matching block must hold
one of the first few (the prefix), enough words of the template in all (length), and enough
of those that come after the one it was found by (position). Only blocks that pass are
counted word by word.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.words import ALPHANUMERIC, hash_word, hash_words, text_bytes
from txrisk.session import ship_package

#: Phrases that name a licence where their words stand one after the other.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices that name a licence where a block has nearly all of their words: the licence,
#: and the words that tell it from similar ones, which the block must have or must not have.
NOTICES = {
    "This work is licensed under the GNU General Public License, version": ("gpl", "general", "lesser affero"),
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation": ("gpl", "general", "lesser affero"),
    "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation": ("lgpl", "lesser", ""),
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation": ("agpl", "affero", ""),
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": ("mit", "", ""),
    "Licensed under the Apache License, Version 2.0": ("apache-2", "apache", ""),
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": ("bsd", "", ""),
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": ("isc", "", ""),
    "This Source Code Form is subject to the terms of the Mozilla Public License": ("mpl", "mozilla", ""),
    "Licensed under CC BY-NC 4.0": ("cc-by-nc", "nc", ""),
    "This work is licensed under a Creative Commons Attribution International License": ("cc-by", "attribution", "sharealike noncommercial noderivatives noderivs"),
    "This work is licensed under a Creative Commons Attribution-ShareAlike International License": ("cc-by-sa", "sharealike", "noncommercial"),
    "This work is licensed under a Creative Commons Attribution-NonCommercial International License": ("cc-by-nc", "noncommercial", "sharealike noderivatives noderivs"),
    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike International License": ("cc-by-nc-sa", "noncommercial sharealike", ""),
}
#: Share of a notice's words that a block must have.
CONTAINMENT = 0.9

_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@dataclass
class Template:
    """Words of a phrase or notice as numbers into the common vocabulary."""

    label: str
    sequence: np.ndarray
    exact: bool
    required: np.ndarray
    excluded: np.ndarray
    words: np.ndarray = field(init=False)
    need: int = field(init=False)

    def __post_init__(self):
        self.words = np.unique(self.sequence)
        self.need = len(self.words) if self.exact else int(np.ceil(CONTAINMENT * len(self.words) - 1e-9))

    def order(self, frequency: np.ndarray) -> None:
        """Sort the words by their frequency in the corpus, the rarest first."""
        self.words = self.words[np.lexsort((self.words, frequency[self.words]))]

    @property
    def prefix(self) -> np.ndarray:
        return self.words[: len(self.words) - self.need + 1]


def templates(phrases: dict[str, str], notices: dict[str, tuple[str, str, str]]) -> tuple[np.ndarray, list[Template]]:
    """The sorted hashes of all template words, and the templates."""
    rows = [(text, label, True, "", "") for text, label in phrases.items()] + [(text, label, False, *rest) for text, (label, *rest) in notices.items()]
    vocabulary = np.array(sorted({hash_word(w) for text, _, _, *rest in rows for w in _WORDS.findall(" ".join([text, *rest]).lower())}), np.uint64)

    def numbers(text: str) -> np.ndarray:
        return np.searchsorted(vocabulary, np.array([hash_word(w) for w in _WORDS.findall(text.lower())], np.uint64))

    return vocabulary, [Template(label, numbers(text), exact, numbers(required), numbers(excluded)) for text, label, exact, required, excluded in rows]


def numbered(words: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Each word's number in the vocabulary, or -1."""
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    return np.where(vocabulary[at] == words, at, -1)


def word_frequencies(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each template word occurs in all texts."""

    def count(batches):
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            found = numbered(hash_words(*text_bytes(batch.column(0)), ALPHANUMERIC)[0], vocabulary)
            total += np.bincount(found[found >= 0], minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary))), pa.array(total)], ["word", "n"])

    frequency = np.zeros(len(vocabulary), np.int64)
    for row in texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():  # a row for each template word
        frequency[row.word] = row.n
    return frequency


def matching_blocks(template: Template, found: np.ndarray, places: np.ndarray, first: np.ndarray, last: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(text, first word, last word + 1, shared words) of each block that has enough of the template's words.

    `places` are the words of the texts that are in the vocabulary, `found` their numbers,
    and `first` and `last` the words that each text begins and ends with. Blocks have twice the
    template's length and begin at every multiple of it, so each run of that length lies in one.
    """
    length = max(1, len(template.sequence))
    rank = np.full(found.max(initial=-1) + 1, -1)
    known = template.words < len(rank)
    rank[template.words[known]] = np.flatnonzero(known)
    ranks = rank[found]
    mine = ranks >= 0
    ranks, at = ranks[mine], places[mine]
    prefixed = at[ranks < len(template.prefix)]
    text = np.searchsorted(first, prefixed, "right") - 1
    block = (prefixed - first[text]) // length
    blocks = np.unique(np.stack([np.concatenate([text, text]), np.concatenate([block, np.maximum(block - 1, 0)])], axis=1), axis=0)
    start = first[blocks[:, 0]] + blocks[:, 1] * length
    end = np.minimum(start + 2 * length, last[blocks[:, 0]])
    low, high = np.searchsorted(at, start), np.searchsorted(at, end)
    matches = []
    for i in np.flatnonzero(high - low >= template.need):
        shared = ranks[low[i] : high[i]]
        if len(template.words) - shared.min() < template.need:
            continue
        if (n := len(np.unique(shared))) >= template.need:
            matches.append((int(blocks[i, 0]), int(start[i]), int(end[i]), n))
    return matches


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, tuple[str, str, str]] = NOTICES) -> DataFrame:
    """For each row of `docs` (doc_id, text) the licences that it names.

    Returns doc_id, n_words; n_base, first_word and last_word, the number and the outermost
    starts of all places of `phrases`; base_labels, theirs; labels, with those of `notices`;
    and score, the largest share of a template's words in any matching block (0 without).
    A null text counts as empty. Repeated rows are kept and other columns ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    vocabulary, all_templates = templates(phrases, notices)
    frequency = word_frequencies(texts, vocabulary)
    for template in all_templates:
        template.order(frequency)
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def scan(batches):
        for whole in batches:
            for at in range(0, len(whole), 1024):
                batch = whole.slice(at, 1024)
                words, edges = hash_words(*text_bytes(batch.column(1)), ALPHANUMERIC)
                first, last = edges[:-1], edges[1:]
                number = numbered(words, vocabulary)
                places = np.flatnonzero(number >= 0)
                found = number[places]
                n = len(batch)
                starts, base, labels, score = [set() for _ in range(n)], [set() for _ in range(n)], [set() for _ in range(n)], np.zeros(n)
                for template in all_templates:
                    for text, start, end, shared in matching_blocks(template, found, places, first, last):
                        if template.exact:
                            size = len(template.sequence)
                            here = [i for i in range(start, end - size + 1) if (number[i : i + size] == template.sequence).all()]
                            if not here:
                                continue
                            starts[text].update((i - int(first[text]), template.label, size) for i in here)
                            base[text].add(template.label)
                        elif not np.isin(template.required, number[start:end]).all() or np.isin(template.excluded, number[start:end]).any():
                            continue
                        labels[text].add(template.label)
                        score[text] = max(score[text], shared / len(template.words))
                columns = [
                    last - first, [len(s) for s in starts], [min(s)[0] if s else None for s in starts], [max(s)[0] if s else None for s in starts],
                    [",".join(sorted(s)) for s in base], [",".join(sorted(s)) for s in labels], score,
                ]
                types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names)

    return texts.mapInArrow(scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
