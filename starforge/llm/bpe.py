"""Byte-level BPE encoding and decoding with reuse of content-defined chunks.

Texts are cut where a rolling hash says so, so a passage gives the same chunks
in every document. A chunk is encoded once for as long as a worker remembers
it. What a chunk's neighbours can influence, its first and last word, is left
open; each join is repaired by encoding the open end and the open start as one
string. The ids are those of the tokenizer over the whole text.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm import arrow_text

# Mean and least size of a chunk in bytes.
CHUNK_BYTES = 1024
LEAST_CHUNK_BYTES = 256

# Chunks that each half of a worker's memory holds at most.
CHUNKS_HELD = 12_000

# A single space between two other characters always starts a new token: no
# token holds a blank after another character, and no special token has one.
_WORD_START = re.compile(r"(?<=\S) (?=\S)")

# The split pattern of byte-level tokenizers, for texts cut where a run of blanks
# leaves its last one to what follows. Their own pattern looks ahead for that, which is slow.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
BLANKS = "\t\n\v\f\r \x85\xa0"
_BLANKS = re.compile(f"[{BLANKS}]{{2}}")
_LAST_BLANK = re.compile(f"(?<=[{BLANKS}])(?=[{BLANKS}][^{BLANKS}])")

# Texts that the quick encoder takes: up to this length, and without bytes
# that start a character from U+0280 on, on whose class libraries may differ.
QUICK_CHARS = 20_000
QUICK_BYTE = 0xC9


class Memory(dict):
    """A bounded memory: the recent half, and the half before it, which is dropped when the recent one is full."""

    def __init__(self, most: int):
        super().__init__()
        self.most, self.before = most, {}

    def __missing__(self, key):
        found = self.before.get(key)
        if found is not None:
            self.keep(key, found)
        return found

    def keep(self, key, value) -> None:
        if len(self) >= self.most:
            self.before = dict(self)
            self.clear()
        self[key] = value


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones as themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


def quick_encoder(definition: dict) -> tiktoken.Encoding | None:
    """An encoder of the same vocabulary that merges by id, if the ids follow the order of the merges."""
    vocabulary, letters = definition["model"]["vocab"], byte_letters()
    merged = [vocabulary.get("".join(m.split(" ") if isinstance(m, str) else m)) for m in definition["model"]["merges"]]
    if None in merged or merged != sorted(merged):
        return None
    special = {t["content"] for t in definition["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): n for token, n in vocabulary.items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class ChunkEncoder:
    """Encodes texts as the given byte-level tokenizer does, without its special-token template."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parsed = json.loads(definition)
        self.quick = quick_encoder(parsed)
        self.special = [t["content"] for t in parsed["added_tokens"]]
        self.chunks = Memory(CHUNKS_HELD)
        self.id_type = np.min_scalar_type(self.tokenizer.get_vocab_size())

    def _encode(self, text: str, plain: bool) -> np.ndarray:
        if plain and self.quick and len(text) <= QUICK_CHARS and not any(s in text for s in self.special):
            ids = self.quick.encode_ordinary
            found = [n for piece in _LAST_BLANK.split(text) for n in ids(piece)] if _BLANKS.search(text) else ids(text)
            return np.array(found, dtype=np.uint32)
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def _chunk(self, held: bytes, plain: bool) -> tuple[str, np.ndarray | None, str]:
        """Open start, ids of what no neighbour can change, and open end; no ids if all of it is open.

        Chunks are remembered by a 128-bit digest, their ids in as few bytes as the vocabulary allows.
        """
        key = hashlib.blake2b(held, digest_size=16).digest()
        known = self.chunks[key]
        if known is None:
            chunk = held.decode()
            first = _WORD_START.search(chunk)
            if first is None:
                known = chunk, None, ""
            else:
                last = chunk.rfind(" ")
                while not _WORD_START.match(chunk, last):
                    last = chunk.rfind(" ", 0, last)
                inner = self._encode(chunk[first.start():last], plain).astype(self.id_type)
                known = chunk[:first.start()], inner, chunk[last:]
            self.chunks.keep(key, known)
        return known

    def encode(self, text: np.ndarray) -> np.ndarray:
        """Ids of a text given as UTF-8 bytes."""
        if len(text) == 0:
            return np.empty(0, dtype=np.uint32)
        plain = bool(text.max() <= QUICK_BYTE)
        ids: list[np.ndarray] = []
        open_end: list[str] = []
        start = 0
        for cut in arrow_text.content_cuts(text, CHUNK_BYTES, LEAST_CHUNK_BYTES).tolist():
            while cut < len(text) and text[cut] & 0xC0 == 0x80:  # not inside a character
                cut += 1
            if cut <= start:
                continue
            first, inner, last = self._chunk(text[start:cut].tobytes(), plain)
            start = cut
            open_end.append(first)
            if inner is not None:
                ids += [self._encode("".join(open_end), plain), inner]
                open_end = [last]
        return np.concatenate([*ids, self._encode("".join(open_end), plain)])

    def encode_directly(self, text: np.ndarray) -> np.ndarray:
        """The ids that ``encode`` gives, without remembering chunks: less work where few passages come twice."""
        written, plain = text.tobytes().decode(), bool(len(text) == 0 or text.max() <= QUICK_BYTE)
        ids, start = [], 0
        while start < len(written):
            # Long texts are cut before a word.
            cut = _WORD_START.search(written, start + QUICK_CHARS // 2) if len(written) - start > QUICK_CHARS else None
            stop = len(written) if cut is None else cut.start()
            ids.append(self._encode(written[start:stop], plain))
            start = stop
        return np.concatenate(ids) if ids else np.empty(0, dtype=np.uint32)


@functools.lru_cache(maxsize=1)
def worker_encoder(definition: str) -> ChunkEncoder:
    """The encoder that all tasks of a Python worker share, with the chunks that it remembers."""
    return ChunkEncoder(definition)


def encode_documents(documents: DataFrame, definition: str, decode: bool = True) -> DataFrame:
    """Token ids of every text, and the text that the ids decode to.

    ``definition`` is the content of a ``tokenizer.json`` of the byte-level
    kind. Takes ``doc_id`` and ``text`` and ignores other columns; a null text
    counts as empty and has no ids. Returns ``doc_id``, ``ids`` and, unless
    ``decode`` is off, ``decoded``, one row per input row.
    """
    schema = "doc_id long, ids array<int>" + ", decoded string" * decode

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition)
        for batch in batches:
            for rows in by_size(batch):
                ids = [encoder.encode(text).astype(np.int32) for text in arrow_text.utf8_rows(rows.column(1))]
                columns = [rows.column(0), pa.array(ids, pa.list_(pa.int32()))]
                if decode:
                    columns.append(pa.array(encoder.tokenizer.decode_batch([i.tolist() for i in ids], skip_special_tokens=False), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"][:len(columns)])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def by_size(batch: pa.RecordBatch, most: int = 4_000_000) -> Iterable[pa.RecordBatch]:
    """Slices of a batch whose texts, in the second column, hold about ``most`` bytes or a single row."""
    start, held = 0, 0
    for i, text in enumerate(arrow_text.utf8_rows(batch.column(1))):
        if held and held + len(text) > most:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += len(text)
    if batch.num_rows > start:
        yield batch.slice(start)
