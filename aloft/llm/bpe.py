"""Byte-level BPE with sentencepiece: a rank file becomes a model, texts become ids and back."""

from __future__ import annotations

import base64
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aloft.llm.text import id_and_text

#: How byte-level BPE splits a text before merging: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Each byte is one character of the model, U+0100 to U+01FF, so no piece has a space or a control character.
BYTE_CHARACTERS = {byte: chr(0x100 + byte) for byte in range(256)}
MAX_CACHED = 200_000
GROUP_BYTES = 2_000_000
GROUP_ROWS = 500
NORMAL, UNKNOWN = 1, 2
BPE = 2


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file (base64 and rank on each line), in the order of their ranks."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without a gap")
    return [token for _, token in ranked]


def piece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the ranks of ``tokens``.

    The score of a piece is its negative rank, so the merge of the lowest rank comes first.
    Text is not normalised. The unknown piece that every model needs stands behind the others;
    all 256 bytes have a piece, so it never occurs.
    """
    pieces = [("".join(BYTE_CHARACTERS[byte] for byte in token), -float(rank), NORMAL) for rank, token in enumerate(tokens)]
    pieces.append(("<unk>", 0.0, UNKNOWN))
    trainer = _field(3, BPE) + _field(40, len(tokens)) + b"".join(_field(number, -1) for number in (41, 42, 43))
    normalizer = _field(1, b"identity") + b"".join(_field(number, 0) for number in (3, 4, 5))
    body = (_field(1, _field(1, text.encode()) + _field(2, score) + _field(3, kind)) for text, score, kind in pieces)
    return b"".join(body) + _field(2, trainer) + _field(3, normalizer)


def _field(number: int, value: int | float | bytes) -> bytes:
    """One field of a protocol buffer message."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    return _varint(number << 3) + _varint(value)


def _varint(value: int) -> bytes:
    value, out = value % (1 << 64), bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


class Encoder:
    """Encodes texts with a model of :func:`piece_model`, remembering the ids of recent words.

    Before a space between two other signs the split pattern always cuts, so most texts can be
    cut at their spaces and only words not seen lately go through the pattern and the model.
    """

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}  # a word without its leading space: ids with that space, packed

    def __call__(self, texts: list[bytes]) -> list[np.ndarray]:
        lines = [text.decode("utf-8", "surrogateescape") for text in texts]
        parts = [line.split(" ") for line in lines]
        words = set().union(*(line[1:] for line in parts))
        if len(self.known) > MAX_CACHED:
            self.known = {}
        new = words.difference(self.known)
        # Where a space touches other white space, the cut depends on what stands around it.
        unsure = {word for word in new if not word or word[0].isspace() or word[-1].isspace()}
        new = list(new - unsure)
        self.known.update(zip(new, self._encode([" " + word for word in new])))
        whole = [line[0][-1:].isspace() or not unsure.isdisjoint(line[1:]) for line in parts]
        openings = self._encode([line if all_of_it else part[0] for line, part, all_of_it in zip(lines, parts, whole)])
        rest = (b"" if all_of_it else b"".join(map(self.known.__getitem__, part[1:])) for part, all_of_it in zip(parts, whole))
        return [np.frombuffer(opening + ids, np.int32) for opening, ids in zip(openings, rest)]

    def _encode(self, texts: list[str]) -> list[bytes]:
        words = [self.split(text) for text in texts]
        distinct = list(set().union(*words))
        as_bytes = (word.encode("utf-8", "surrogateescape").decode("latin-1") for word in distinct)
        ids = self.pieces.encode([word.translate(BYTE_CHARACTERS) for word in as_bytes], num_threads=1)
        packed = {word: array("i", row).tobytes() for word, row in zip(distinct, ids)}
        return [b"".join(map(packed.__getitem__, row)) for row in words]


def _groups(texts: pd.Series) -> Iterator[list[bytes]]:
    """Consecutive texts of about ``GROUP_BYTES`` together, at least one each."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= GROUP_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text, one row per row of ``docs``.

    A null or empty text has no ids. Strings that look like special tokens are ordinary text.
    Repeated rows and rows without an id are encoded like any other; an empty table gives no rows.
    """
    model = piece_model(tokens)

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(model)
        for batch in batches:
            for group in _groups(batch):
                yield pd.Series(encoder(group), dtype=object)

    return id_and_text(docs).select("doc_id", ids("content").alias("ids"))


def decode(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """``encoded`` (columns ``doc_id`` and ``ids``) with the bytes that the ids stand for as ``content``.

    A null list stands for no bytes; an id outside the vocabulary is an error.
    """
    @F.pandas_udf("binary")
    def content(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            for at in range(0, len(batch), GROUP_ROWS):
                rows = batch.iloc[at:at + GROUP_ROWS]
                yield pd.Series([b"" if ids is None else b"".join(map(tokens.__getitem__, ids.tolist())) for ids in rows], dtype=object)

    return encoded.select("doc_id", "ids", content("ids").alias("content"))
