"""License notices in running text: fixed phrases, and an exact containment join with notice templates.

A block of text matches a template if it holds a given share of the template's
distinct words.  Template words are ordered from rare to frequent over the whole
corpus.  A matching block must hold one of a template's few rarest words, so
only blocks around those are looked at, and of these only the ones whose number
and position of words still allow a match are compared.

A notice may hold all words of a template for another license, as one for the
lesser public license does.  Of matches that lie on each other, those with the
fewest other words between their own are meant.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from textrate.llm.common import id_and
from textrate.llm.words import hash_words, kinds, text_slices

#: Phrases that name a license by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Notices as projects and sites print them.
TEMPLATES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "Released under the MIT License": "mit",
    "Licensed under the Apache License, Version 2.0": "apache-2",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "licensed under the GNU General Public License, version 3": "gpl-3",
    "licensed under the GNU General Public License, version 2": "gpl-2",
    "licensed under the GNU Lesser General Public License": "lgpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    "This is free and unencumbered software released into the public domain": "unlicense",
}
#: Share of a template's distinct words that a block must hold.
CONTAINMENT = 0.9

#: Words are runs of letters, digits and characters beyond ASCII.
_KINDS = kinds(bytes(c for c in range(128) if not chr(c).isalnum()))


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return hash_words(data, np.array([0, len(data)]), _KINDS).hashes


def _word_counts(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """How often each of the sorted hashes ``words`` occurs in the whole corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(words), np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                found = hash_words(data, offsets, _KINDS).hashes
                at = np.minimum(np.searchsorted(words, found), len(words) - 1)
                counts += np.bincount(at[words[at] == found], minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(words))), pa.array(counts)], ["word", "n"])

    found = docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    out = np.zeros(len(words), np.int64)
    for r in found.collect():  # one number per template word
        out[r["word"]] = r["n"]
    return out


class Template:
    """A notice's distinct words by number in order of rarity, and the prefix that a match must touch."""

    def __init__(self, label: str, words: np.ndarray, containment: float):
        self.label, self.words = label, np.sort(words)
        self.needed = ceil(containment * len(words) - 1e-9)
        self.prefix = self.words[: len(words) - self.needed + 1]


def _tightest(words: np.ndarray, wanted: np.ndarray) -> tuple[int, int]:
    """The shortest stretch of ``words`` (first place, place after the last) with all of ``wanted`` that occur."""
    last, best = {}, (0, len(words))
    places = np.flatnonzero(np.isin(words, wanted)).tolist()
    needed = len(set(words[places].tolist()))
    for at in places:
        last.pop(int(words[at]), None)
        last[int(words[at])] = at  # in order of their last places
        start = next(iter(last.values()))
        if len(last) == needed and at + 1 - start < best[1] - best[0]:
            best = (start, at + 1)
    return best


def _meant(matches: list[tuple[str, int, float, tuple[int, int]]]) -> list[tuple[str, int, float, tuple[int, int]]]:
    """``matches`` (label, words, score, stretch) but for those that lie on a denser one of another label."""
    density = lambda m: m[1] / (m[3][1] - m[3][0])
    beaten = lambda m, o: o[0] != m[0] and o[3][0] < m[3][1] and m[3][0] < o[3][1] and density(o) > density(m) + 1e-9
    return [m for m in matches if not any(beaten(m, other) for other in matches)]


def scan_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
    containment: float = CONTAINMENT, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """License phrases and notices in every row's whole text.

    Returns ``doc_id``, ``n_words``, ``phrases`` (label and first word of every
    place where a phrase stands) and ``notices`` (label, first word and share
    of every block that contains a template).  Blocks are stretches of twice
    the longest template's words, each half overlapping the next, so a notice
    lies in one as a whole.  A to Z count as lower case.  Null and empty texts
    have no words and no places; repeated rows get equal results.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    notices = [(label, np.unique(_hashes(t))) for t, label in templates.items()]
    vocabulary = np.unique(np.concatenate([w for _, w in notices])) if notices else np.zeros(0, np.uint64)
    half = max([len(_hashes(t)) for t in templates] or [1])
    counts = _word_counts(docs, vocabulary) if notices else np.zeros(0)
    order = np.lexsort((vocabulary, counts))
    rank = np.empty(len(order), np.int64)  # place of each word from rare to frequent
    rank[order] = np.arange(len(order))
    sets = [Template(label, rank[np.searchsorted(vocabulary, w)], containment) for label, w in notices]
    wanted = [(label, _hashes(p)) for p, label in phrases.items()]
    rare = np.unique(np.concatenate([s.prefix for s in sets])) if sets else np.zeros(0, np.int64)

    def notices_in(words: np.ndarray) -> list[dict]:
        """Matches in one text, of which ``words`` has the rank of template words and -1 for others."""
        out = []
        near = np.flatnonzero(np.isin(words, rare)) // half
        for block in np.unique(np.maximum(np.concatenate((near, near - 1)), 0)).tolist():
            start = block * half
            inside, matches = words[start : start + 2 * half], []
            held = np.unique(inside)
            held = held[held >= 0]
            for s in sets:
                if len(held) < s.needed:
                    continue
                touched = np.flatnonzero(np.isin(s.prefix, held))
                if not len(touched) or len(s.words) - touched[0] < s.needed:
                    continue
                # Rarer words than the first shared one can't be shared: only what comes after it counts.
                if len(held) - np.searchsorted(held, s.prefix[touched[0]]) < s.needed:
                    continue
                share = int(np.isin(s.words, held).sum())
                if share >= s.needed:
                    matches.append((s.label, share, share / len(s.words), _tightest(inside, s.words)))
            out += [{"label": label, "word": start, "score": score} for label, _, score, _ in _meant(matches)]
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, found, matches = [], [], []
            for _, data, offsets in text_slices(batch.column(1)):
                hashes, first = hash_words(data, offsets, _KINDS)
                places = {}
                for label, words in wanted:
                    at = np.flatnonzero(hashes[: max(0, len(hashes) - len(words) + 1)] == words[0])
                    for k, w in enumerate(words[1:], 1):
                        at = at[hashes[at + k] == w]
                    doc = np.searchsorted(first, at, "right") - 1
                    for d, p in zip(doc[at + len(words) <= first[doc + 1]], at[at + len(words) <= first[doc + 1]]):
                        places.setdefault(int(d), []).append({"label": label, "word": int(p - first[d])})
                ranks = np.full(len(hashes), -1)
                if len(vocabulary):
                    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                    known = vocabulary[at] == hashes
                    ranks[known] = rank[at[known]]
                likely = np.unique(np.searchsorted(first, np.flatnonzero(np.isin(ranks, rare)), "right") - 1)
                notices = {int(d): notices_in(ranks[first[d] : first[d + 1]]) for d in likely}
                n_words.append(np.diff(first))
                found += [places.get(d, []) for d in range(len(first) - 1)]
                matches += [notices.get(d, []) for d in range(len(first) - 1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(n_words or [np.zeros(0, int)]), pa.int64()), pa.array(found, place), pa.array(matches, match)],
                ["doc_id", "n_words", "phrases", "notices"],
            )

    place = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
    match = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("score", pa.float64())]))
    return docs.mapInArrow(
        run,
        id_and(
            docs,
            "n_words long, phrases array<struct<label: string, word: long>>, "
            "notices array<struct<label: string, word: long, score: double>>",
        ),
    )
