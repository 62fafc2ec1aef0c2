"""Byte-level BPE encoding and decoding of whole texts.

The tokenizer file (the JSON format of the ``tokenizers`` library) is read once
and broadcast. Texts are split into words by the byte-level pattern. The words of
a batch that are new to the worker are encoded together: their symbols lie in one
flat array, each round merges the lowest-ranked pair of every word, and pairs are
looked up by binary search over the sorted pair keys. Encoded words are kept in a
bounded cache, as most words of a corpus are repeats.

Token ids are packed as little-endian unsigned 32-bit integers in a binary column,
the layout training jobs read with ``numpy.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwatch.llm.common import map_arrow, pick, read

# The split pattern of byte-level BPE: contractions, then letters, digits and
# other marks with one leading space, then white space.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# The same for Latin-1 texts, with the classes spelled out: the standard library's
# engine lacks Unicode properties but runs twice as fast.
LETTERS, DIGITS, SPACES = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
LATIN_WORDS = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{DIGITS}]+| ?[^{SPACES}{LETTERS}{DIGITS}]+"
    rf"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)
# A worker needs about 20 MB for so many words, and several workers share an executor's memory.
CACHED_WORDS = 100_000
# Characters of text that are split into words at a time; the words take a dozen times as much memory.
SPLIT_CHARS = 1 << 18
NO_MERGE = np.iinfo(np.int64).max


def byte_alphabet() -> dict[str, int]:
    """The printable stand-in of each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in byte order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def words_of(text: str) -> list[str]:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return WORDS.findall(text)
    return LATIN_WORDS.findall(text)


def portions(texts: list[str]) -> Iterator[list[str]]:
    """The texts in order, in groups that end once they hold ``SPLIT_CHARS`` characters."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= SPLIT_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


@dataclass
class ByteBPE:
    """Lookup tables of one tokenizer, and the words encoded so far by this worker."""

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pair_ids: np.ndarray
    tokens: dict[int, bytes]
    special: dict[str, int]
    cache: dict[str, bytes] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> ByteBPE:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, pre = spec["model"], spec["pre_tokenizer"] or {}
        added = spec.get("added_tokens") or []
        if model["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError(f"{path} has added tokens that take in neighbouring text")
        alphabet, vocab = byte_alphabet(), model["vocab"]
        tokens = {i: bytes(alphabet[c] for c in text) for text, i in vocab.items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys)
        byte_ids = np.zeros(256, dtype=np.int64)
        for char, byte in alphabet.items():
            byte_ids[byte] = vocab[char]
        return cls(
            byte_ids=byte_ids, pair_keys=keys[order], pair_ranks=order.astype(np.int64),
            pair_ids=np.array([vocab[a + b] for a, b in merges], dtype=np.int64)[order],
            tokens=tokens | {t["id"]: t["content"].encode() for t in added},
            special={t["content"]: t["id"] for t in added},
        )

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of each pair; pairs that never merge get ``NO_MERGE``."""
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_MERGE), self.pair_ids[at]

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Encode non-empty words together; returns the packed ids of each."""
        done: list[bytes] = [b""] * len(words)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        symbol = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        rank = np.full(len(symbol), NO_MERGE)
        merged = np.zeros(len(symbol), dtype=np.int64)
        stale = np.arange(len(symbol) - 1)
        while len(symbol):
            # Pairs are kept at their left symbol; only those next to a merge are looked up again.
            stale = stale[word[stale] == word[stale + 1]]
            rank[stale], merged[stale] = self._lookup(symbol[stale], symbol[stale + 1])
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lengths = np.diff(np.r_[starts, len(word)])
            lowest = np.minimum.reduceat(rank, starts)
            over = lowest == NO_MERGE
            if over.any():
                packed = symbol.astype("<u4").tobytes()
                for i, start, length in zip(word[starts[over]].tolist(), starts[over].tolist(), lengths[over].tolist(), strict=True):
                    done[i] = packed[4 * start:4 * (start + length)]
                left = np.repeat(~over, lengths)
                word, symbol, rank, merged = word[left], symbol[left], rank[left], merged[left]
                lowest, lengths = lowest[~over], lengths[~over]
                if not len(symbol):
                    break
            chosen = np.flatnonzero(rank == np.repeat(lowest, lengths))
            # In a run such as "aaaa" neighbouring pairs overlap: every other one merges, from the left.
            first = np.r_[True, np.diff(chosen) != 1]
            place = np.arange(len(chosen))
            chosen = chosen[(place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 0]
            symbol[chosen] = merged[chosen]
            rank[chosen] = NO_MERGE
            keep = np.ones(len(symbol), dtype=bool)
            keep[chosen + 1] = False
            at = chosen - np.arange(len(chosen))
            word, symbol, rank, merged = word[keep], symbol[keep], rank[keep], merged[keep]
            touched = np.zeros(len(symbol) + 1, dtype=bool)
            touched[at] = touched[at - 1] = True
            rank[touched[:-1]] = NO_MERGE
            stale = np.flatnonzero(touched[:len(symbol) - 1])
        return done

    def split(self, text: str) -> list[str]:
        """Words of a text; special tokens stand alone."""
        if not any(s in text for s in self.special):
            return words_of(text)
        parts = regex.split("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")", text)
        return [w for part in parts for w in ([part] if part in self.special else words_of(part))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        return [ids for part in portions(texts) for ids in self._encode(part)]

    def _encode(self, texts: list[str]) -> list[bytes]:
        split = [self.split(text) for text in texts]
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        if not self.cache:
            self.cache.update({s: np.array([i], dtype="<u4").tobytes() for s, i in self.special.items()})
        new = list({w for words in split for w in words if w not in self.cache})
        if new:
            self.cache.update(zip(new, self.merge([w.encode() for w in new]), strict=True))
        return [b"".join(map(self.cache.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """Text of packed ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", "replace")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_texts(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Encode whole texts: the id column and ``token_ids``, one row per input row.

    A null text counts as empty and has no tokens. Repeated rows and null ids are
    kept as they are; other columns are not carried along.
    """
    shared = df.sparkSession.sparkContext.broadcast(ByteBPE.load(tokenizer or default_tokenizer()))

    def encode(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.encode(texts), pa.binary())], [id_col, "token_ids"])

    rows = pick(df, id_col, text_col)
    return map_arrow(rows, encode, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, token_ids binary")


def decode_texts(df: DataFrame, id_col: str = "doc_id", ids_col: str = "token_ids", tokenizer: str | None = None) -> DataFrame:
    """Decode packed token ids: the id column, ``token_ids`` and ``text``.

    Null ids decode to an empty text. An id outside the vocabulary fails the job.
    """
    shared = df.sparkSession.sparkContext.broadcast(ByteBPE.load(tokenizer or default_tokenizer()))

    def decode(batches):
        for batch in batches:
            texts = [shared.value.decode(ids or b"") for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [id_col, "token_ids", "text"])

    rows = pick(df, id_col, token_ids=ids_col)
    return map_arrow(rows, decode, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, token_ids binary, text string")


def round_trip_digests(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    decoded = decode_texts(encode_texts(documents, tokenizer=tokenizer), tokenizer=tokenizer)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def encode_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode it again and report counts and digests."""
    return round_trip_digests(read(spark, tables_dir, "documents"))
