"""Byte-level BPE encoding that encodes passages shared by several texts once.

A text is cut where a rolling hash of its last characters has a certain value.
Such cuts depend on the text around them alone, so a passage that occurs in
many documents is cut into the same chunks everywhere, and each chunk is
encoded once per task.

A cut can fall inside a word, where encoding the two sides separately gives
other tokens than encoding them together. The tokenizer never forms a token
across a place where a blank or line break follows another character, so the
chunks agree with the whole text between their first and last such places.
What lies between two agreeing stretches is encoded anew as one string. If a
chunk has no such place, the string grows until a chunk has one.
"""

from __future__ import annotations

import json
import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.batches import map_rows
from clickflow.llm.tables import read_table

VOCABULARY = "byte_bpe_50k.json"

#: How a byte-level tokenizer of this family splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Mean characters of a chunk, a power of two.
CHUNK = 512
#: Bytes of chunks and their ids that a task remembers before it starts afresh.
REMEMBERED = 64 << 20

#: More white space than the tokenizer's regular expression can take at once.
_LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{65536,}")

_SAFE = re.compile(r"(?<=\S)[ \n]")
#: Everything up to the last such place.
_LAST_SAFE = re.compile(r"(?s:.*)(?<=\S)(?=[ \n])")


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@cache
def load_encoding(vocabulary: str) -> tiktoken.Encoding:
    """The tokenizer of a ``tokenizers`` JSON file with a byte-level BPE model whose ids are in merge order."""
    with open(vocabulary, encoding="utf-8") as file:
        spec = json.load(file)
    # printable bytes stand for themselves in the file, the others for the code points from 256 on
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(vocabulary, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def chunk_ends(text: str) -> list[int]:
    """Ends of the content-defined chunks of ``text``."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    if len(codes) <= CHUNK // 4:
        return [len(codes)]
    rolling = codes
    for width, factor in ((1, 0x9E3779B1), (2, 0x85EBCA6B), (4, 0xC2B2AE35), (8, 0x27D4EB2F)):
        # after the last step, position i holds the hash of the 16 characters from i on
        rolling = rolling[:-width] * np.uint32(factor) + rolling[width:]
    cuts = np.flatnonzero((rolling * np.uint32(0x165667B1)) >> np.uint32(32 - CHUNK.bit_length() + 1) == 0) + 8
    return [*cuts.tolist(), len(codes)]


class Encoder:
    """Encodes texts to packed little-endian 32-bit ids and remembers their chunks."""

    def __init__(self, encoding: tiktoken.Encoding):
        self._encoding = encoding
        self._chunks: dict[str, tuple[int, int, bytes] | None] = {}
        self._held = 0

    def _plain(self, text: str) -> bytes:
        """The ids of ``text`` as a whole. Long white space is one piece, less its last character if a word follows."""
        ids, start = [], 0
        for blank in _LONG_BLANK.finditer(text) if len(text) >= 65536 else ():
            word_follows = blank.end() < len(text) and not text.startswith(tuple(self._encoding.special_tokens_set), blank.end())
            end = blank.end() - word_follows
            ids += [self._split(text[start : blank.start()]), np.array(self._encoding._encode_single_piece(text[blank.start() : end]), "<u4").tobytes()]
            start = end
        return b"".join([*ids, self._split(text[start:])])

    def _split(self, text: str) -> bytes:
        return self._encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes() if text else b""

    def _chunk(self, chunk: str) -> tuple[int, int, bytes] | None:
        """Where the chunk's encoding agrees with that of any text around it, and the ids of that stretch."""
        if chunk in self._chunks:
            return self._chunks[chunk]
        first = _SAFE.search(chunk)
        found = None
        if first:
            last = _LAST_SAFE.match(chunk).end()
            found = first.start(), last, self._plain(chunk[first.start() : last])
        self._held += 4 * len(chunk) + (len(found[2]) if found else 0)
        if self._held > REMEMBERED:
            self._chunks, self._held = {}, 0
        self._chunks[chunk] = found
        return found

    def __call__(self, text: str) -> bytes:
        ids, seam, start = [], [], 0
        for end in chunk_ends(text):
            chunk, start = text[start:end], end
            agreed = self._chunk(chunk)
            if agreed is None:
                seam.append(chunk)
                continue
            first, last, inner = agreed
            ids += [self._plain("".join([*seam, chunk[:first]])), inner]
            seam = [chunk[last:]]
        return b"".join([*ids, self._plain("".join(seam))])


def encode_texts(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, ``n_tokens``, ``ids``) for each row of ``docs``.

    ``ids`` packs the token ids as little-endian unsigned 32-bit integers, the form in which training
    shards are stored. They equal those of the ``tokenizers`` library without added special tokens;
    special tokens written out in a text become their own ids, as there. Null and empty texts have
    no tokens, and null ids are kept. ``vocabulary`` is a JSON file that all workers can read.
    """
    path = vocabulary or default_vocabulary()
    rows = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def encoder():
        encode = Encoder(load_encoding(path))
        return lambda text: (encode(text),)

    encoded = map_rows(rows, encoder, {"ids": ("binary", pa.binary())})
    return encoded.select(id_col, (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


def decode_ids(encoded: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id") -> DataFrame:
    """One row (id, ``ids``, ``text``) for each row of what :func:`encode_texts` returns, special tokens written out."""
    path = vocabulary or default_vocabulary()

    def decoder():
        encoding = load_encoding(path)
        return lambda ids: (ids, encoding.decode(np.frombuffer(ids, dtype="<u4").tolist()))

    rows = encoded.select(id_col, "ids")
    return map_rows(rows, decoder, {"ids": ("binary", pa.binary()), "text": ("string", pa.string())})


def encoding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the text that they decode to."""
    decoded = decode_ids(encode_texts(read_table(spark, folder, "documents")))
    return decoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
