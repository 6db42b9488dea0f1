"""Encode texts with a byte-level BPE vocabulary and decode the ids back to bytes.

The vocabulary writes every byte as one printable character. Texts are cut by
the split pattern first; each distinct piece of a batch is encoded once by the
``tokenizers`` library and its ids are reused wherever the piece occurs.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from recordmill.llm.common import text_chunks
from recordmill.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                      r"| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
CACHED_PIECES = 400_000


def byte_characters() -> list[str]:
    """The character that stands for each byte: printable Latin-1 as itself, the others from U+0100 on, in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class ByteBpe:
    """One vocabulary file, ready to encode and decode."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer, pre_tokenizers

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        spec["added_tokens"] = []  # strings of special tokens in a text are ordinary text
        self.model = Tokenizer.from_str(json.dumps(spec))
        self.model.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        to_byte = {c: b for b, c in enumerate(byte_characters())}
        vocabulary = spec["model"]["vocab"]
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            if all(c in to_byte for c in token):
                self.bytes[i] = bytes(to_byte[c] for c in token)
        self.pieces: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, as unsigned 32-bit integers."""
        split = [SPLIT.findall(t) for t in texts]
        if len(self.pieces) > CACHED_PIECES:
            self.pieces.clear()
        new = list({p for pieces in split for p in pieces if p not in self.pieces})
        for piece, coded in zip(new, self.model.encode_batch_fast(new, add_special_tokens=False)):
            self.pieces[piece] = np.array(coded.ids, "<u4").tobytes()
        return [np.frombuffer(b"".join(map(self.pieces.__getitem__, pieces)), "<u4") for pieces in split]

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        """The bytes of a token sequence; they need not be valid UTF-8 if a character is split."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))

    def decode(self, ids: np.ndarray) -> str:
        """The text of a token sequence, with U+FFFD for characters that are cut at its ends."""
        return self.decode_bytes(ids).decode("utf-8", errors="replace")

    def offsets(self, text: str, ids: np.ndarray) -> np.ndarray:
        """Start and end of each token in characters; tokens that share a split character both cover it."""
        ends = np.cumsum([len(self.bytes[i]) for i in ids.tolist()], dtype=np.int64)
        starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        raw = np.frombuffer(text.encode("utf-8"), np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1  # of each byte
        return np.stack([character[starts], character[ends - 1] + 1], axis=1) if len(ends) else np.empty((0, 2), int)


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> ByteBpe:
    """The vocabulary of a file, loaded once per Python process."""
    return ByteBpe(path)


def encode_texts(df: DataFrame, vocabulary: str, key: str = "doc_id", offsets: bool = True) -> DataFrame:
    """One row per text: key, ``ids``, ``lossless`` and, if asked for, the character ``starts`` and ``ends`` of the tokens.

    ``lossless`` tells whether the decoded ids give the text's bytes again.
    ``vocabulary`` is the path of a tokenizers JSON file that every executor can
    read. Null and empty texts have no tokens; null and repeated keys stay.
    """
    numbers = ArrayType(IntegerType())
    schema = df.select(key).schema.add("ids", numbers).add("lossless", "boolean")
    if offsets:
        schema = schema.add("starts", numbers).add("ends", numbers)

    def lists(arrays: list[np.ndarray]) -> pa.Array:
        edges = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate(arrays).astype(np.int32)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_vocabulary(vocabulary)
        for batch in text_chunks(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids = bpe.encode(texts)
            same = [bpe.decode_bytes(i) == t.encode("utf-8") for t, i in zip(texts, ids)]
            columns = [batch.column(key), lists(ids), pa.array(same, pa.bool_())]
            if offsets:
                places = [bpe.offsets(t, i) for t, i in zip(texts, ids)]
                columns += [lists([p[:, 0] for p in places]), lists([p[:, 1] for p in places])]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return df.select(key, F.col("text").cast("string")).mapInArrow(run, schema)


def round_trip(df: DataFrame, vocabulary: str, key: str = "doc_id") -> DataFrame:
    """Encode and decode every text; return the number of tokens and digests of the ids and of the decoded bytes.

    Null texts count as empty. ``ids_sha256`` covers the ids as little-endian
    unsigned 32-bit integers. Null and repeated keys stay; other columns are left out.
    """
    schema = df.select(key).schema.add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_vocabulary(vocabulary)
        for batch in text_chunks(batches):
            ids = bpe.encode([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array([len(i) for i in ids], pa.int64()),
                 pa.array([hashlib.sha256(i.tobytes()).hexdigest() for i in ids], pa.string()),
                 pa.array([hashlib.sha256(bpe.decode_bytes(i)).hexdigest() for i in ids], pa.string())], schema.names)

    return df.select(key, F.col("text").cast("string")).mapInArrow(run, schema)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, with the vocabulary in the folder TOKENIZER_DIR names."""
    return round_trip(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
