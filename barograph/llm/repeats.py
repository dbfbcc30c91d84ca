"""Long byte strings that texts repeat, found with suffix arrays in parts.

A string of ``LENGTH`` bytes is filed under its anchor, the piece of
``ANCHOR`` bytes in it with the least hash.  Equal strings have equal anchors,
so suffixes that share that many bytes meet in one part, however far apart
they stand, and every part can be sorted alone.  Neighbouring strings
with the same anchor travel together as one block.  Equal blocks are counted
first, and only one of each goes into a suffix array.

Runs of words are found the same way, in texts written as one number per word.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from barograph.llm.contamination import joined_runs
from barograph.llm.frames import map_batches, read_text_table, stage
from barograph.llm.near_duplicates import _ODD, _mix

LENGTH = 400
ANCHOR = 48
PART_BYTES = 1_000_000
PART_BLOCKS = 4_000
WORD_BYTES = 4
_SEGMENT = 1 << 23

_BYTES = _mix(np.arange(1, 257, dtype=np.uint64))
_WEIGHTS = _mix(np.arange(1, ANCHOR // 8 + 1, dtype=np.uint64)) | np.uint64(1)


def anchored_blocks(raw: bytes, length: int = LENGTH) -> list[tuple[int, int, int]]:
    """Blocks (first start, last start, anchor) that hold every start of a string of ``length`` bytes in ``raw``."""
    out = []
    window = length - ANCHOR + 1
    for base in range(0, len(raw) - length + 1, _SEGMENT):
        part = raw[base : base + _SEGMENT + length - 1]
        n = len(part) - ANCHOR + 1
        words = np.ndarray(len(part) - 7, "<u8", part, strides=(1,)).copy()
        order = sum(words[8 * k : 8 * k + n] * w for k, w in enumerate(_WEIGHTS))
        order = (_mix(order) & np.uint64(2**64 - 2**24)) | np.arange(n, dtype=np.uint64)
        rows = np.full(-(-n // window) * window, 2**64 - 1, np.uint64)
        rows[:n] = order
        rows = rows.reshape(-1, window)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        starts = n - window + 1
        anchor = (np.minimum(behind[:starts], ahead[window - 1 : window - 1 + starts]) & np.uint64(2**24 - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        last = np.append(first[1:], starts) - 1
        out += zip((first + base).tolist(), (last + base).tolist(), (anchor[first] + base).tolist())
    return out


_BLOCK = pa.schema([(c, pa.int64()) for c in ("doc_id", "anchor", "block", "starts")] + [("places", pa.list_(pa.int64()))])


def _signed(x: int) -> int:
    return x - 2**64 if x >= 2**63 else x


def text_bytes(text: str | None) -> bytes:
    """The text in UTF-8; nothing for null."""
    return (text or "").encode()


def word_codes(text: str | None) -> bytes:
    """``WORD_BYTES`` hashed bytes for each word between white space."""
    words = text_bytes(text).split()
    return np.fromiter(map(xxhash.xxh32_intdigest, words), "<u4", len(words)).tobytes()


def list_blocks(docs: DataFrame, length: int = LENGTH, encode: Callable[[str | None], bytes] = text_bytes) -> DataFrame:
    """The distinct blocks of each text: hashes of their anchor and content, number of ``starts``, and ``places``.

    A text that repeats one line many times has one row for it.
    """

    def make():
        def split(rows: dict) -> dict:
            out = {name: [] for name in _BLOCK.names}
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                raw = encode(text)
                places: dict[tuple[int, int, int], list[int]] = {}
                for first, last, anchor in anchored_blocks(raw, length):
                    hashes = (xxhash.xxh3_64_intdigest(x) for x in (raw[anchor : anchor + ANCHOR], raw[first : last + length]))
                    places.setdefault((*map(_signed, hashes), last - first + 1), []).append(first)
                for block, found in places.items():
                    for name, value in zip(out, (doc_id, *block, found)):
                        out[name].append(value)
            return out

        return split

    return map_batches(docs.select("doc_id", "text"), make, _BLOCK)


def _prefix_length(a: bytes, b: bytes) -> int:
    """Length of the common prefix of two byte strings."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


def _candidate_suffixes(strings: list[bytes], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts (string, position) of substrings of ``least`` bytes that occur with different bytes before them.

    Substrings are compared by rolling hashes of the joined strings.  Where all
    occurrences follow the same byte, the repeat begins earlier and is found there.
    """
    sizes = np.array([len(s) for s in strings])
    base = np.cumsum(sizes) - sizes
    joined = np.frombuffer(b"".join(strings), np.uint8)
    n = len(joined)
    if n < least:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    power = np.multiply.accumulate(np.full(n, _ODD, np.uint64))
    inverse = np.multiply.accumulate(np.full(n, np.uint64(pow(int(_ODD), -1, 2**64)), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[joined] * power, dtype=np.uint64)])
    owner = np.repeat(np.arange(len(strings)), sizes)[: n - least + 1]
    start = np.arange(n - least + 1)
    inside = start + least <= (base + sizes)[owner]
    start, owner = start[inside], owner[inside]
    if not len(start):
        return start, owner
    value = _mix((sums[start + least] - sums[start]) * inverse[start])
    order = np.argsort(value)
    value, start, owner = value[order], start[order], owner[order]
    before = np.where(start > base[owner], joined[start - 1].astype(np.int64), 256)
    opens = np.append(True, value[1:] != value[:-1])
    group = np.cumsum(opens) - 1
    varied = ~opens & (np.append(True, before[1:] != before[:-1]) | (before == 256))
    kept = np.bincount(group, varied)[group] > 0
    return owner[kept], (start - base[owner])[kept]


def maximal_repeats(strings: list[bytes], least: int = LENGTH) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
    """Repeated substrings that can't be extended, as places (string, position) and groups (length, first, end).

    All occurrences of a group's substring begin at ``places[first:end]``.

    The suffixes that can begin such a repeat are sorted, with the common prefix
    of each two neighbours.  A stack scan over these visits the tree of
    common-prefix intervals.  An interval is a maximal repeat if the bytes
    before its suffixes differ, or one has none before it.
    """
    owner, position = _candidate_suffixes(strings, least)
    if not len(owner):
        return [], []
    suffixes = [strings[k][at:] for k, at in zip(owner.tolist(), position.tolist())]
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    common = np.array([_prefix_length(suffixes[a], suffixes[b]) for a, b in zip(order, order[1:])], np.int64)
    owner, position = owner[order], position[order]
    before = np.array([strings[k][at - 1] if at else 256 for k, at in zip(owner.tolist(), position.tolist())])
    varied = np.concatenate([[0], np.cumsum((before[1:] != before[:-1]) | (before[1:] == 256))])

    groups: list[tuple[int, int, int]] = []
    open_intervals: list[tuple[int, int]] = []
    for i, length in enumerate([*common.tolist(), 0]):
        length, first = length if length >= least else 0, i
        while open_intervals and open_intervals[-1][0] > length:
            size, first = open_intervals.pop()
            if varied[i] != varied[first]:
                groups.append((size, first, i + 1))
        if length and (not open_intervals or open_intervals[-1][0] < length):
            open_intervals.append((length, first))
    return list(zip(owner.tolist(), position.tolist())), groups


_COVER = pa.schema([("anchor", pa.int64()), ("block", pa.int64()), ("runs", pa.list_(pa.list_(pa.int64())))])


def _shared_parts(texts: DataFrame, least: int) -> DataFrame:
    """Runs [start, end) of each block (anchor, block, raw) that other blocks of its anchor share."""

    def compare(batches):
        group: list[tuple] = []
        size = 0

        def shared() -> pa.RecordBatch:
            places, groups = maximal_repeats([raw for _, _, raw in group], least)
            longest = np.zeros(len(places), np.int64)
            for length, first, end in sorted(groups):
                longest[first:end] = length
            covered: dict[int, list] = {}
            for (k, at), length in zip(places, longest.tolist()):
                if length:
                    covered.setdefault(k, []).append([at, at + length])
            rows = {"anchor": [], "block": [], "runs": []}
            for k, runs in covered.items():
                for name, value in zip(rows, (*group[k][:2], joined_runs(runs))):
                    rows[name].append(value)
            return pa.RecordBatch.from_pydict(rows, schema=_COVER)

        for batch in batches:
            for anchor, block, raw in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= PART_BYTES and group[-1][0] != anchor:
                    yield shared()
                    group, size = [], 0
                group.append((anchor, block, raw))
                size += len(raw)
        if group:
            yield shared()

    ordered = texts.select("anchor", "block", "raw").repartition("anchor").sortWithinPartitions("anchor", "block")
    return ordered.mapInArrow(compare, "anchor long, block long, runs array<array<long>>")


def _shared_strings(texts: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many blocks: their strings are counted one by one, by their content.

    The strings of a common passage are summed where they are read, and all
    others spread evenly, so no task gathers such an anchor.
    """
    schema = pa.schema([("anchor", pa.int64()), ("block", pa.int64()), ("at", pa.int64()), ("string", pa.binary())])

    def make():
        def split(rows: dict) -> dict:
            out = {name: [] for name in schema.names}
            for anchor, block, raw in zip(rows["anchor"], rows["block"], rows["raw"]):
                for at in range(len(raw) - length + 1):
                    for name, value in zip(out, (anchor, block, at, xxhash.xxh3_128_digest(raw[at : at + length]))):
                        out[name].append(value)
            return out

        return split

    strings = map_batches(texts.select("anchor", "block", "raw"), make, schema)
    repeated = strings.groupBy("string").agg(F.count("*").alias("n")).filter("n > 1").select("string")
    runs = F.collect_list(F.array(F.col("at"), F.col("at") + length)).alias("runs")
    return strings.join(repeated, "string", "left_semi").groupBy("anchor", "block").agg(runs)


def _block_texts(docs: DataFrame, wanted: DataFrame, length: int, encode: Callable[[str | None], bytes]) -> DataFrame:
    """The content ``raw`` of blocks (doc_id, at, starts, anchor, block, crowded)."""
    columns = ["at", "starts", "anchor", "block", "crowded"]
    lists = wanted.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("blocks"))
    schema = pa.schema([("anchor", pa.int64()), ("block", pa.int64()), ("crowded", pa.bool_()), ("raw", pa.binary())])

    def make():
        def cut(rows: dict) -> dict:
            out = {name: [] for name in schema.names}
            for text, blocks in zip(rows["text"], rows["blocks"]):
                raw = encode(text)
                for b in blocks:
                    for name in ("anchor", "block", "crowded"):
                        out[name].append(b[name])
                    out["raw"].append(raw[b["at"] : b["at"] + b["starts"] + length - 1])
            return out

        return cut

    return map_batches(docs.select("doc_id", "text").join(lists, "doc_id").drop("doc_id"), make, schema)


def repeated_runs(docs: DataFrame, length: int = LENGTH, encode: Callable[[str | None], bytes] = text_bytes) -> DataFrame:
    """Bytes of each text (doc_id, text), as ``encode`` writes it, inside strings of ``length`` bytes that start anywhere else too.

    Returns doc_id and ``runs``, not joined and in no order, for documents that have any.
    """
    blocks = stage(list_blocks(docs, length, encode), "blocks")
    distinct = blocks.groupBy("anchor", "block").agg(
        F.sum(F.size("places")).alias("n"), F.min(F.struct("doc_id", F.col("places")[0].alias("at"), "starts")).alias("first")
    )
    anchors = distinct.groupBy("anchor").agg(F.count("*").alias("contents"), F.sum("n").alias("uses")).filter("uses > 1")
    known = stage(distinct.join(anchors, "anchor").select("anchor", "block", "n", "contents", "first.*"), "repeated-blocks")

    wanted = known.filter("contents > 1").withColumn("crowded", F.col("contents") > PART_BLOCKS)
    texts = stage(_block_texts(docs, wanted, length, encode), "block-texts")
    parts = _shared_parts(texts.filter("not crowded"), length).unionByName(_shared_strings(texts.filter("crowded"), length))
    whole = known.filter("n > 1").select("anchor", "block", F.array(F.array(F.lit(0), F.col("starts") + length - 1)).alias("runs"))
    single = known.filter("n = 1").select("anchor", "block")
    covered = whole.unionByName(parts.join(single, ["anchor", "block"], "left_semi"))
    moved = F.transform("places", lambda at: F.transform("runs", lambda run: F.transform(run, lambda x: x + at)))
    placed = blocks.join(covered, ["anchor", "block"]).select("doc_id", F.flatten(moved).alias("runs"))
    return placed.groupBy("doc_id").agg(F.flatten(F.collect_list("runs")).alias("runs"))


_KEPT = pa.schema(
    [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("removed", pa.list_(pa.list_(pa.int64()))), ("kept", pa.binary()), ("kept_text", pa.string())]
)


def word_places(raw: bytes, runs: list[list[int]]) -> list[list[int]]:
    """Runs [start, end) of a text's ``word_codes`` as runs of its bytes, whole words only."""
    if not runs:
        return []
    words = [m.span() for m in re.finditer(rb"\S+", raw)]
    return [[words[-(-start // WORD_BYTES)][0], words[end // WORD_BYTES - 1][1]] for start, end in joined_runs(runs)]


def remove_repeats(docs: DataFrame, length: int = LENGTH, least_words: int | None = None) -> DataFrame:
    """Each document (doc_id unique, text) without the bytes it shares with other places in the corpus.

    These are strings of ``length`` bytes or more and, if ``least_words`` is given (12 at least),
    also runs of that many words, however short the words are.

    Returns doc_id, n_bytes of the whole text, the ``removed`` runs [start, end)
    and the ``kept`` bytes end to end, as they are and as text without characters
    cut in two, and the ``other`` columns of ``docs``.  Strings are judged on the input and
    overlaps count.  A null text is empty, but stays null as text.
    """
    other = F.struct(*[c for c in docs.columns if c != "text"]).alias("other")
    found = docs.select("doc_id", "text", other)
    schema = pa.schema([*_KEPT, *to_arrow_schema(found.select("other").schema)])

    def make():
        def cut(rows: dict) -> dict:
            out = {name: [] for name in _KEPT.names} | {"other": rows["other"]}
            for doc_id, text, runs, word_runs in zip(*(rows[c] for c in ("doc_id", "text", "runs", "word_runs"))):
                raw = text_bytes(text)
                removed = joined_runs((runs or []) + word_places(raw, word_runs))
                edges = [0, *(x for run in removed for x in run), len(raw)]
                parts = [raw[a:b] for a, b in zip(edges[::2], edges[1::2])]
                left = None if text is None else "".join(x.decode(errors="ignore") for x in parts)
                for name, value in zip(_KEPT.names, (doc_id, len(raw), removed, b"".join(parts), left)):
                    out[name].append(value)
            return out

        return cut

    found = found.join(repeated_runs(docs, length), "doc_id", "left")
    if least_words is None:
        found = found.withColumn("word_runs", F.lit(None).cast("array<array<long>>"))
    else:
        by_word = repeated_runs(docs, least_words * WORD_BYTES, word_codes).withColumnRenamed("runs", "word_runs")
        found = found.join(by_word, "doc_id", "left")
    return map_batches(found, make, schema)


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without repeated strings of 400 bytes: counts, a digest of the bytes kept, and the text they make."""
    cut = remove_repeats(read_text_table(spark, data_dir, "documents", "doc_id", "text"))
    lengths = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run[1] - run[0])
    return cut.select(
        "doc_id",
        "n_bytes",
        lengths.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "kept_text",
    )
