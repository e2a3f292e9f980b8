"""Remove byte strings that occur more than once, by sorting suffixes bucket by bucket.

Only suffixes that tie for the whole length matter. A difference cover, a set of residues
of which some pair has every possible difference, marks a thin sample of suffixes. Any two
suffixes reach two sampled ones after the same short distance. The sampled ones are
compared first; suffixes whose samples are all unique cannot tie and are left out. The
others are dealt into buckets and each bucket is sorted by itself.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.repeats import MIX, Search, covered, search_repeats
from quarry.sources.tables import read_table


def difference_cover(period: int) -> np.ndarray:
    """Residues modulo ``period`` whose differences take every value, chosen greedily."""
    chosen, missing = [0], set(range(1, period))
    while missing:
        best = max(range(period), key=lambda c: len({(c - x) % period for x in chosen} & missing | {(x - c) % period for x in chosen} & missing))
        missing -= {(best - x) % period for x in chosen} | {(x - best) % period for x in chosen}
        chosen.append(best)
    return np.array(sorted(chosen))


# A random number for each pair of bytes, and an odd factor for the place of a pair in a text.
PAIRS = np.random.default_rng(7).integers(0, 2**64, 2**16, np.uint64)
FACTOR = 0xD1342543DE82EF95


@lru_cache(maxsize=2)
def _factors(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the factor, and of its inverse."""
    both = (FACTOR, pow(FACTOR, -1, 2**64))
    powers = [np.cumprod(np.r_[np.uint64(1), np.full(size - 1, f, np.uint64)], dtype=np.uint64) for f in both]
    return powers[0], powers[1]


def running_sums(text: str) -> np.ndarray:
    """Sums over the byte pairs before each byte, from which any string's fingerprint follows in one step."""
    data = np.frombuffer(text.encode(), np.uint8).astype(np.uint16)
    pairs = PAIRS[data[:-1] << np.uint16(8) | data[1:]]
    powers, _ = _factors(1 << max(16, len(data).bit_length()))
    return np.r_[np.uint64(0), np.cumsum(pairs * powers[: len(pairs)], dtype=np.uint64)]


def fingerprints(sums: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of the strings of ``length`` bytes at ``starts``."""
    _, inverse = _factors(1 << max(16, len(sums).bit_length()))
    hashes = (sums[starts + length - 1] - sums[starts]) * inverse[starts]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
    return hashes ^ (hashes >> np.uint64(29))


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Per row of ``docs`` its id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    A byte goes if it lies in a string of ``length`` bytes that also starts anywhere else,
    in the same text or another; all occurrences go. Strings are judged on the input and
    never cross texts. ``n_spans`` counts the runs removed, and the hash is of the bytes
    that stay, in order.

    Defined cases: a null text counts as empty; texts shorter than ``length`` lose
    nothing; repeated rows count as further occurrences; rows without id take part like
    any other; an empty table gives an empty result; further columns play no part.
    ``length`` is at least 3.
    """
    if length < 3:
        raise ValueError(f"strings of at least 3 bytes can be compared, not of {length}")
    period = max(2, 2 * length // 3)
    sampled = np.isin(np.arange(period), difference_cover(period))

    def sample(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(units) < length:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        short = length - period + 1
        at = np.flatnonzero(np.resize(sampled, len(units) - short + 1))
        return at, fingerprints(units, at, short)

    def candidates(units: np.ndarray, shared: np.ndarray) -> np.ndarray:
        # A window start is up to one period before a sampled suffix that ties.
        starts = covered(np.maximum(shared - period + 1, 0), period, len(units) + period)
        return starts[: len(units) - length + 1]

    def result(text: str, starts: np.ndarray) -> tuple[int, int, int, str]:
        data = np.frombuffer(text.encode(), np.uint8)
        gone = covered(starts, length, len(data))
        spans = int(np.count_nonzero(np.diff(np.r_[False, gone].astype(np.int8)) == 1))
        return len(data), int(gone.sum()), spans, hashlib.sha256(data[~gone].tobytes()).hexdigest()

    schema = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    search = Search(running_sums, sample, candidates, lambda units, at: fingerprints(units, at, length), False, result, schema)
    return search_repeats(docs, search, id_col, text_col).withColumnRenamed("id", id_col)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without byte strings that occur elsewhere."""
    return remove_repeated_bytes(read_table(spark, folder, "documents"))
