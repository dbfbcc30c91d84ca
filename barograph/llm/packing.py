"""Packing documents into training sequences of a fixed length.

Sequences are filled by minimum bin slack: the longest piece left opens a
sequence, and a subset-sum search over the lengths still available finds the
fullest combination that fits beside it.  The search needs only how many pieces
of each length there are, a table bounded by the sequence length, and uses a
combination as often as its lengths allow.  Its work therefore doesn't grow
with the corpus, and Spark places the pieces by their rank among equal lengths.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barograph.llm.frames import map_batches, read_text_table, stage
from barograph.llm.tokens import encoder, vocabulary_path

SEQUENCE_LENGTH = 2048

_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])


def document_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Token ids of each document (doc_id, text) and ``end_id``, cut where longer than ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit integers.  A null text is empty.
    """

    def make():
        encode, end = encoder(vocabulary).encode, np.array([end_id], "<u4").tobytes()

        def cut(rows: dict) -> dict:
            out = {name: [] for name in _PIECES.names}
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                ids = encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    for name, value in zip(out, (doc_id, piece, at // 4, len(part) // 4, part)):
                        out[name].append(value)
            return out

        return cut

    return map_batches(docs.select("doc_id", "text"), make, _PIECES)


def fullest_combination(counts: dict[int, int], room: int) -> dict[int, int]:
    """The lengths, with their multiplicities, whose sum comes nearest to ``room`` without passing it.

    Bit ``s`` of a set says whether the sum ``s`` can be reached.  Longer pieces
    are offered first and kept where they suffice, which leaves short ones for later.
    """
    mask, reached = (1 << (room + 1)) - 1, 1
    history = []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        before, step = reached, reached
        for _ in range(min(counts[length], room // length)):
            step = (step << length) & mask
            if not step | reached != reached:
                break
            reached |= step
        history.append((length, before))
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, before in reversed(history):
        while not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + 1
            total -= length
    return chosen


def fill_sequences(counts: dict[int, int], capacity: int = SEQUENCE_LENGTH) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts`` pieces of each length, as runs (length, first rank, pieces, first sequence, offset).

    The pieces of a run go to consecutive sequences, one each, at the same offset.
    """
    left = {x: n for x, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    runs, sequence = [], 0
    while left:
        longest = max(left)
        rest = {x: n - (x == longest) for x, n in left.items() if n > (x == longest)}
        chosen = fullest_combination(rest, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(left[x] // n for x, n in chosen.items()), 0
        for length in sorted(chosen, reverse=True):
            for _ in range(chosen[length]):
                runs.append((length, used[length], times, sequence, offset))
                used[length] += times
                offset += length
            left[length] -= times * chosen[length]
            if not left[length]:
                del left[length]
        sequence += times
    return runs


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Give each piece (doc_id, piece, length from 1 to ``capacity``, other columns) a sequence_id and an offset.

    ``pieces`` is read several times and should be staged.  Ranks among equal
    lengths are counted in buckets, so a very common length is spread over tasks.
    Rows with equal doc_id and piece each get a place of their own.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = np.array(sorted(fill_sequences(counts, capacity)), np.int64).reshape(-1, 5)
    keys = (runs[:, 0] << 44) + runs[:, 1]

    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)).cast("int"))
    sizes = keyed.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    ranked = (
        keyed.withColumn("rank", F.row_number().over(within) - 1)
        .join(bases, ["length", "bucket"])
        .withColumn("rank", F.col("rank") + F.col("base"))
        .drop("bucket", "base")
    )

    def place(batches):
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            run = runs[np.searchsorted(keys, (length << 44) + rank, "right") - 1]
            kept = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(run[:, 3] + rank - run[:, 1]), pa.array(run[:, 4])], [*columns, "sequence_id", "offset"]
            )

    columns = pieces.columns
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence (sequence_id, ids) from packed pieces that carry their ids."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda x: x["ids"])
    return packed.groupBy("sequence_id").agg(F.aggregate(parts, F.lit(b""), lambda a, x: F.concat(a, x)).alias("ids"))


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_LENGTH, with_ids: bool = False) -> DataFrame:
    """Pack ``docs`` (doc_id, text), each ended by id 0, and report each piece's place and the crc32 of its ids.

    ``with_ids`` adds the token ids themselves, from which :func:`sequences` puts the sequences together.
    """
    cut = document_pieces(docs, vocabulary_path(vocabulary), end_id=0, capacity=capacity)
    pieces = stage(cut.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), *(["ids"] if with_ids else [])), "pieces")
    return pack_pieces(pieces, capacity)


def packed_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(read_text_table(spark, data_dir, "documents", "doc_id", "text"), vocabulary)
