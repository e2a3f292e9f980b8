"""Count the tokens of whole documents with a SentencePiece model.

A huge document is cut into overlapping chunks that different tasks encode. Two chunks are
spliced in their overlap where both start a token at a space after a word: if no piece of
the model holds a space behind another character, no merge crosses that place, so what
stands before it cannot change what comes after. Where an overlap has no such place, the
document is cut anew into larger chunks with wider overlaps.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import broadcast_if_small
from quarry.session import cut_lineage
from quarry.sources.tables import read_table

SPACE = "▁"


@lru_cache(maxsize=2)
def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def spaces_open_tokens(model: bytes) -> bool:
    """True if no piece of the model holds a space behind another character."""
    sp = _processor(model)
    return not any(SPACE in sp.id_to_piece(i).lstrip(SPACE) for i in range(sp.get_piece_size()))


def _whole_counts(model: bytes):
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        sp = _processor(model)
        return pd.Series([len(sp.encode(t or "", num_threads=1)) for t in texts], dtype="int64")

    return count


def token_starts(sp: sentencepiece.SentencePieceProcessor, text: str) -> list[int]:
    """The character at which each token of ``text`` starts."""
    pieces = sp.encode(text, return_type="proto").pieces
    # The library gives byte offsets; only the first byte of a character counts as one.
    first = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
    character = np.r_[0, np.cumsum(first)]
    return character[[piece.begin for piece in pieces]].tolist()


def splice_points(text: str, starts: list[int], low: int, high: int) -> dict[int, int]:
    """Places in ``[low, high)`` where a space follows a word and a token starts: {place: tokens before it}."""
    return {
        at: n
        for n, at in enumerate(starts)
        if max(low, 1) <= at < high and text[at] == " " and text[at - 1] not in " \t\n\r" and (n == 0 or starts[n - 1] < at)
    }


def _encode_chunks(model: bytes, size: int, overlap: int):
    """Per chunk: its tokens, and the places where it could be spliced to its neighbours."""

    @F.pandas_udf("tokens long, head array<long>, head_tokens array<long>, tail array<long>, tail_tokens array<long>")
    def encode(texts: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        sp, out = _processor(model), []
        for text, number in zip(texts, numbers):
            starts = token_starts(sp, text)
            head = splice_points(text, starts, 0, overlap) if number else {}
            tail = splice_points(text, starts, size, size + overlap)
            shift = int(number) * size
            out.append((len(starts), [p + shift for p in head], [*head.values()], [p + shift for p in tail], [*tail.values()]))
        return pd.DataFrame(out, columns=["tokens", "head", "head_tokens", "tail", "tail_tokens"])

    return encode


def _splice(chunks: pd.DataFrame) -> pd.DataFrame:
    """The token count of one document, or null where two chunks share no splice point."""
    chunks = chunks.sort_values("number")
    total, skipped, before = 0, 0, None
    for chunk in chunks.itertuples():
        if before is not None:
            heads = dict(zip(chunk.head, chunk.head_tokens))
            at = next(((n, heads[p]) for p, n in zip(before.tail, before.tail_tokens) if p in heads), None)
            if at is None:
                total = None
                break
            total += at[0] - skipped
            skipped = at[1]
        before = chunk
    if total is not None:
        total += before.tokens - skipped
    return pd.DataFrame({"id": chunks["id"].iloc[:1], "text_hash": chunks["text_hash"].iloc[:1], "n_tokens": pd.array([total], "Int64")})


def count_tokens(
    docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", chunk_chars: int = 50_000, overlap: int = 500
) -> DataFrame:
    """Per row of ``docs`` its id, ``n_bytes`` (UTF-8) and ``n_tokens`` of its whole text.

    Counts equal those of encoding each text in one piece, without added special tokens.
    Texts longer than ``chunk_chars`` characters are encoded in chunks.

    Defined cases: a null text counts as empty and has no tokens; a long text without any
    space ends up in one chunk; rows that repeat an id are counted each for itself; an
    empty table gives an empty result; further columns play no part.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    size = F.octet_length("text").cast("long").alias("n_bytes")
    if not spaces_open_tokens(model):
        return rows.select(F.col("id").alias(id_col), size, _whole_counts(model)("text").alias("n_tokens"))
    short = rows.where(F.char_length("text") <= chunk_chars)
    short = short.select(F.col("id").alias(id_col), size, _whole_counts(model)("text").alias("n_tokens"))
    long = rows.where(F.char_length("text") > chunk_chars).withColumn("text_hash", F.xxhash64("text"))
    long = cut_lineage(long, "long-texts")
    open_rows, counted = long.dropDuplicates(["id", "text_hash"]), None
    while open_rows.head(1):
        numbers = F.sequence(F.lit(0), F.expr(f"cast((char_length(text) - 1) div {chunk_chars} as int)"))
        chunks = open_rows.select("id", "text_hash", "text", F.explode_outer(numbers).alias("number"))
        piece = F.substring("text", F.col("number") * chunk_chars + 1, F.lit(chunk_chars + overlap))
        # Chunks of one document go to different tasks.
        chunks = chunks.select("id", "text_hash", "number", piece.alias("piece")).repartition("id", "text_hash", "number")
        encoded = chunks.select("id", "text_hash", "number", _encode_chunks(model, chunk_chars, overlap)("piece", "number").alias("c"))
        encoded = encoded.select("id", "text_hash", "number", "c.*")
        kind = dict(encoded.dtypes)["id"]
        done = encoded.groupBy("id", "text_hash").applyInPandas(_splice, f"id {kind}, text_hash long, n_tokens long")
        done = cut_lineage(done, "spliced")
        found = done.where("n_tokens is not null")
        counted = found if counted is None else counted.unionByName(found)
        left = done.where("n_tokens is null").select("id", "text_hash")
        same = open_rows["id"].eqNullSafe(left["id"]) & (open_rows["text_hash"] == left["text_hash"])
        open_rows = open_rows.join(left, same, "left_semi")
        chunk_chars, overlap = 4 * chunk_chars, 8 * overlap
    if counted is None:
        return short
    narrow = long.select("id", "text_hash", size)
    same = narrow["id"].eqNullSafe(counted["id"]) & (narrow["text_hash"] == counted["text_hash"])
    joined = narrow.join(broadcast_if_small(counted), same)
    return short.unionByName(joined.select(narrow["id"].alias(id_col), "n_bytes", "n_tokens"))


def document_tokens(spark: SparkSession, folder: str, model_file: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR`` names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(read_table(spark, folder, "documents"), model_file)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
