"""Remove word sequences that an earlier document already has.

Windows grow by doubling: where a short window is found in one document only, no longer
window around it can repeat, so only short windows found again are extended to twice
their length, up to the length that counts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.repeats import Search, covered, search_repeats, window_hashes
from quarry.sources.tables import read_table


def word_numbers(text: str) -> np.ndarray:
    """A fingerprint of each white-space separated word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, text.encode().split()), np.uint64)


def _owners(units: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Short-window fingerprints, and for each full window the short one with the smallest fingerprint.

    Equal windows choose the same short window, so looking these up finds every repeat
    while most short windows need not be sent.
    """
    half = (length + 1) // 2
    short = window_hashes(units, half)
    inside = length - half + 1
    if len(short) < inside:
        return short, np.zeros(0, np.int64)
    return short, np.lib.stride_tricks.sliding_window_view(short, inside).argmin(1) + np.arange(len(short) - inside + 1)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13) -> DataFrame:
    """Per row of ``docs`` its id, ``n_words``, ``n_removed`` and ``kept_sha256`` of the words that stay.

    A word goes if it lies in ``window`` consecutive words that also occur in a document
    with a smaller id. Windows are judged on the input. The kept words are joined by one
    space before they are hashed.

    Defined cases: null, empty and short texts lose nothing; a row without id neither
    loses words nor makes others lose them; rows that repeat an id do not count as earlier
    than each other; an empty table gives an empty result; further columns play no part.
    """

    def sample(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        short, owner = _owners(units, window)
        at = np.unique(owner)
        return at, short[at]

    def candidates(units: np.ndarray, shared: np.ndarray) -> np.ndarray:
        return np.isin(_owners(units, window)[1], shared)

    def result(text: str, starts: np.ndarray) -> tuple[int, int, str]:
        words = text.encode().split()
        gone = covered(starts, window, len(words))
        kept = b" ".join(w for w, g in zip(words, gone.tolist()) if not g)
        return len(words), int(gone.sum()), hashlib.sha256(kept).hexdigest()

    schema = "n_words long, n_removed long, kept_sha256 string"
    search = Search(word_numbers, sample, candidates, lambda units, at: window_hashes(units, window)[at], True, result, schema)
    return search_repeats(docs, search, id_col, text_col).withColumnRenamed("id", id_col)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the passages of earlier documents."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))
