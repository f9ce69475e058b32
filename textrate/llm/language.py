"""Language identification by rank-order profiles of character n-grams.

A profile is the list of a text's most frequent letter n-grams (one to three
letters, words padded with a blank), most frequent first.  A document gets the
language whose profile has its n-grams at the nearest ranks: the sum of how far
each one is out of place.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from textrate.llm.common import id_and

#: Length of a profile, of a language or of a document.
PROFILE = 300
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str) -> np.ndarray:
    """Codes of all letter n-grams of a text: up to three code points of 21 bits, 0 for a word's edge."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.concatenate(([0], np.where(_letters()[codes], codes, 0), [0])).astype(np.uint64)
    codes = codes[np.concatenate(([True], (codes[1:] > 0) | (codes[:-1] > 0)))]
    shift = np.uint64(21)
    two = (codes[:-1] << shift) | codes[1:]
    three = ((two[:-1] << shift) | codes[2:])[codes[1:-1] > 0]
    return np.concatenate((codes[codes > 0], two, three))


def _ranked(codes: np.ndarray, size: int) -> np.ndarray:
    """The most frequent codes; of equally frequent ones the smaller first."""
    found, counts = np.unique(codes, return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:size]]


def language_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE) -> dict:
    """Profile of every language over all labelled ``docs``: language to its ranked n-gram codes.

    Rows without a text or a language teach nothing.  Counts are summed in
    tasks and by n-gram; only ``size`` codes per language reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang = defaultdict(list)
            for name, value in zip(batch.column(1).to_pylist(), batch.column(0)):
                by_lang[name].append(value.as_py())
            for name, texts in by_lang.items():
                held, size_held = [], 0
                while texts:
                    held.append(ngrams(texts.pop()))
                    size_held += len(held[-1])
                    if size_held > 4_000_000 or not texts:
                        found, counts = np.unique(np.concatenate(held), return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([name] * len(found)), pa.array(found.astype(np.int64)), pa.array(counts)],
                            ["lang", "gram", "n"],
                        )
                        held, size_held = [], 0

    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    totals = (
        labelled.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = totals.withColumn("at", F.row_number().over(best)).where(F.col("at") <= size)
    profiles = defaultdict(list)
    for r in sorted(ranked.select("lang", "at", "gram").collect()):
        profiles[r["lang"]].append(r["gram"])
    return {k: np.array(v, np.uint64) for k, v in profiles.items()}


def identify_language(docs: DataFrame, profiles: dict, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs``, judged by its whole text.

    ``score`` is 1 for a text ranked exactly like its language and 0 for one
    that shares no n-gram with it.  A null text, or one without a letter, is
    undetermined (``und``) with score 0, as is every text if there is no
    profile.  Of equally near languages the first in order of name wins.
    Repeated rows get equal results; other columns are ignored.
    """
    names = sorted(profiles)
    size = max((len(p) for p in profiles.values()), default=1)
    tables = []
    for name in names:
        order = np.argsort(profiles[name])
        tables.append((profiles[name][order], order))

    def judge(value: str | None) -> tuple[str, float]:
        codes = ngrams(value or "")
        own = _ranked(codes[codes > 0], size)
        if not len(own) or not names:
            return UNDETERMINED, 0.0
        ranks, far = np.arange(len(own)), []
        for grams, order in tables:
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            apart = np.minimum(np.abs(order[at] - ranks), size)
            far.append(np.where(grams[at] == own, apart, size).sum())
        best = int(np.argmin(far))
        return names[best], 1.0 - float(far[best]) / (size * len(own))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(v.as_py()) for v in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return docs.mapInArrow(run, id_and(docs, "lang_pred string, score double"))
