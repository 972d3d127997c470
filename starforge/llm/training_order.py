"""Writes token sequences in a shuffled training order as fixed-stride binary shards.

A keyed Feistel permutation gives every sequence a place of its own in a range
far larger than any table, so that the order is known before the sequences are
counted and they are moved only once. Slots number the places that are taken.
The order file says how many slots each shard holds, so training reads shards
from front to back and resumes anywhere from a slot number alone.
"""

from __future__ import annotations

import itertools
import json
import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm import arrow_text, bpe
from starforge.llm.components import store

ROUNDS = 4

# Bits of a place in the training order.
PLACE_BITS = 62

# Shard numbers that each part of the order has for itself.
SHARDS_PER_PART = 1_000_000


def slots(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """A permutation of 0 to ``total`` - 1, the same for the same key."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & low
        for k in range(ROUNDS):
            salt = np.uint64((key * ROUNDS + k + 1) * 0x9E3779B97F4A7C15 & (2**64 - 1))
            left, right = right, left ^ (arrow_text.mix(right + salt) & low)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def token_sequences(documents: DataFrame, definition: str, length: int, end: int) -> DataFrame:
    """Cuts each document's ids, closed by ``end``, into sequences of at most ``length`` tokens.

    Returns ``doc_id``, ``part``, ``n_tokens`` and ``tokens``, little-endian
    16-bit numbers. A null or empty text is one sequence that holds ``end``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = bpe.worker_encoder(definition)
        for batch in batches:
            for rows in bpe.by_size(batch):
                cut = [(key, k // length, ids[k:k + length]) for key, text in
                       zip(rows.column(0).to_pylist(), arrow_text.utf8_rows(rows.column(1)), strict=True)
                       for ids in [np.append(encoder.encode_directly(text), end).astype("<u2")] for k in range(0, len(ids), length)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c[0] for c in cut], pa.int64()), pa.array([c[1] for c in cut], pa.int32()),
                     pa.array([len(c[2]) for c in cut], pa.int32()), pa.array([c[2].tobytes() for c in cut], pa.binary())],
                    ["doc_id", "part", "n_tokens", "tokens"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, part int, n_tokens int, tokens binary")


def write_training_order(sequences: DataFrame, folder: str, key: int, length: int, end: int, per_shard: int) -> DataFrame:
    """Writes every sequence to its slot in ``folder`` and returns where it went.

    Each slot takes ``2 * length`` bytes, filled up with ``end``; a shard holds
    ``per_shard`` slots, or fewer where a part of the order ends. A shard is
    written under another name and then moved, and a repeated task writes the
    same bytes, so lost executors do no harm.
    Returns ``slot``, ``shard``, ``offset`` (in bytes), ``doc_id``, ``part``
    and ``n_tokens``. An empty table gives an empty result and no shard.
    """
    spark = sequences.sparkSession
    stride = 2 * length
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.pandas_udf(lambda rows: pd.Series(slots(rows.to_numpy(), 1 << PLACE_BITS, key)), "long")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        shard, held, out, name = TaskContext.get().partitionId() * SHARDS_PER_PART, 0, None, ""
        for batch in batches:
            filled = np.full((batch.num_rows, length), end, dtype="<u2")
            for i, tokens in enumerate(batch.column("tokens")):
                ids = np.frombuffer(tokens.as_buffer(), dtype="<u2")
                filled[i, :len(ids)] = ids
            start = 0
            while start < batch.num_rows:
                if held == per_shard:
                    out.close()
                    files.move(name, shard_path(root, shard))
                    shard, held, out = shard + 1, 0, None
                if out is None:
                    name = posixpath.join(root, f".{uuid.uuid4().hex}")
                    out = files.open_output_stream(name)
                n = min(per_shard - held, batch.num_rows - start)
                out.write(filled[start:start + n].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, shard)), pa.array(np.arange(held, held + n) * stride), *batch.slice(start, n).columns[:3]],
                    ["shard", "offset", "doc_id", "part", "n_tokens"])
                start, held = start + n, held + n
        if out is not None:
            out.close()
            files.move(name, shard_path(root, shard))

    placed = (sequences.select("doc_id", "part", "n_tokens", "tokens", F.monotonically_increasing_id().alias("row"))
              .withColumn("place", place("row")).drop("row"))
    # Each part of the order takes an equal range of places.
    part = F.shiftright(F.shiftright("place", PLACE_BITS - 31) * parts, 31).cast("int")
    written = store(placed.repartitionById(parts, part).sortWithinPartitions("place").drop("place")
                    .mapInArrow(write, "shard long, offset long, doc_id long, part int, n_tokens int"), spark, "slots")

    sizes = [(r.shard, r.n) for r in written.groupBy("shard").agg(F.count("*").alias("n")).orderBy("shard").collect()]
    before = list(itertools.accumulate((n for _, n in sizes), initial=0))
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root)
    with files.open_output_stream(posixpath.join(root, "order.json")) as out:
        out.write(json.dumps({"slots": before[-1], "length": length, "end": end, "key": key, "shards": sizes}).encode())
    first = spark.createDataFrame([(shard, n) for (shard, _), n in zip(sizes, before, strict=False)], "shard long, first long")
    return written.join(F.broadcast(first), "shard").select(
        (F.col("first") + (F.col("offset") / stride).cast("long")).alias("slot"), "shard", "offset", "doc_id", "part", "n_tokens")


def shard_path(root: str, shard: int) -> str:
    return posixpath.join(root, f"shard-{shard:012d}.bin")


def read_slots(folder: str, first: int, most: int) -> np.ndarray:
    """The tokens of up to ``most`` slots from ``first`` on, one row each, read sequentially."""
    files, root = fs.FileSystem.from_uri(folder)
    with files.open_input_stream(posixpath.join(root, "order.json")) as source:
        order = json.loads(source.read())
    stride, found, first_of_shard = 2 * order["length"], [], 0
    last = first + most
    for shard, size in order["shards"]:
        start, stop = max(first - first_of_shard, 0), min(last - first_of_shard, size)
        if start < stop:
            with files.open_input_file(shard_path(root, shard)) as source:
                source.seek(start * stride)
                found.append(np.frombuffer(source.read((stop - start) * stride), dtype="<u2").reshape(-1, order["length"]))
        first_of_shard += size
    return np.concatenate(found) if found else np.empty((0, order["length"]), dtype="<u2")
