"""Byte-level BPE encoding of whole texts to token ids, and decoding of ids to the exact bytes.

The merge ranks come from a local rank file (one base64 token and its rank per
line) that is read once and broadcast. A long text is encoded in pieces that
are cut only where the split pattern always ends a match, so the ids are those
of the whole text.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from draftwise.sources.tables import table_path

# Contractions, words, numbers and other signs, each with the blank before it; then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A single blank between a letter, digit or sign and a letter: every match ends before it.
SAFE_CUT = re.compile(r"(?<=[!-~])(?= [A-Za-z])")
PIECE = 100_000

# White space as the split pattern sees it, in runs so long that its look ahead would exhaust the matcher.
LONG_BLANKS = re.compile(r"[\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]{1000,}")


@functools.lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file's content, built once per Python worker."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=merges, special_tokens={})


@functools.lru_cache(maxsize=4)
def blank_encoding(coder: tiktoken.Encoding) -> tiktoken.Encoding:
    """The same ranks for text that is all white space, which is one match."""
    return tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=coder._mergeable_ranks, special_tokens={})


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """``text`` in pieces of about ``size`` characters, cut at safe boundaries only.

    Where none follows, as in one endless run of letters, the rest is one piece.
    """
    start = 0
    while len(text) - start > size:
        found = SAFE_CUT.search(text, start + size)
        if not found:
            break
        yield text[start:found.start()]
        start = found.start()
    yield text[start:]


def encode(coder: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """The ids of a whole text as unsigned 32-bit integers; null and empty texts have none.

    A very long run of white space is a match of its own, but for its last
    character if text follows, which that text may take.
    """
    text, start, found = text or "", 0, []
    for run in LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        found += [coder.encode_ordinary(piece) for piece in pieces(text[start:run.start()])]
        found.append(blank_encoding(coder).encode_ordinary(text[run.start():end]))
        start = end
    found += [coder.encode_ordinary(piece) for piece in pieces(text[start:])]
    return np.concatenate([np.array(ids, "<u4") for ids in found])


def decode(coder: tiktoken.Encoding, ids: np.ndarray, size: int = 1 << 20) -> Iterator[bytes]:
    """The bytes that the ids stand for, in chunks; a chunk may end inside a character."""
    for start in range(0, len(ids), size):
        yield coder.decode_bytes(ids[start:start + size].tolist())


def _ranks(spark: SparkSession, rank_file: str | None):
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, text_col: str = "text", ids_col: str = "ids", rank_file: str | None = None,
                 keep_text: bool = True, rows: int = 200) -> DataFrame:
    """``docs`` with ``ids_col`` (array of int) in place of any column of that name; null texts give an empty array.

    ``rank_file`` is a path on the driver and defaults to the 50k ranks in the
    folder ``TOKENIZER_DIR``. Results leave the worker every ``rows`` rows.
    """
    ranks = _ranks(docs.sparkSession, rank_file)
    kept = [c for c in docs.columns if c != ids_col and (keep_text or c != text_col)]
    schema = T.StructType([docs.schema[c] for c in kept]).add(ids_col, T.ArrayType(T.IntegerType()))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(ranks.value)
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                ids = [encode(coder, text.as_py()) for text in part.column(text_col)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).view("<i4")))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), lists], names=[*kept, ids_col])
    return docs.mapInArrow(encoded, schema)


def decode_ids(docs: DataFrame, ids_col: str = "ids", bytes_col: str = "decoded", rank_file: str | None = None) -> DataFrame:
    """``docs`` with ``bytes_col`` (binary), the raw bytes of each row's ids; null ids give no bytes."""
    ranks = _ranks(docs.sparkSession, rank_file)

    @F.pandas_udf("binary")
    def raw(rows: pd.Series) -> pd.Series:
        coder = encoding(ranks.value)
        return pd.Series([b"".join(decode(coder, np.asarray([] if ids is None else ids, "<u4"))) for ids in rows], dtype=object)
    return docs.withColumn(bytes_col, raw(ids_col))


def token_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rank_file: str | None = None) -> DataFrame:
    """Per document: number of tokens, and SHA-256 digests of its ids and of the bytes they decode to.

    Encodes and decodes in one pass, so neither ids nor bytes leave the worker.
    A null text counts as empty. Rows are kept as they are, repeated ones too.
    """
    ranks = _ranks(docs.sparkSession, rank_file)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        coder, rows = encoding(ranks.value), []
        for text in texts:
            ids, decoded = encode(coder, text), hashlib.sha256()
            for chunk in decode(coder, ids):
                decoded.update(chunk)
            rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), decoded.hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
    return docs.select(F.col(id_col).alias("doc_id"), digests(text_col).alias("found")).select("doc_id", "found.*")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    return token_digests(spark.read.parquet(table_path(data_dir, "documents")))
