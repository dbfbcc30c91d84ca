"""Near-duplicate documents by SuperMinHash, exact verification and union-find.

A text is the set of its runs of five words.  SuperMinHash gives each run a
random order of the signature's slots and a rising sequence of values, and
stops when no value can still lower a slot, which is after one step for a long
text.  Texts that agree in all slots of some band form a family.  Within
a family, links are decided on the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.llm.components import connected_components
from barograph.llm.frames import map_batches, read_text_table, stage

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 85
BANDS, BAND_SLOTS = 25, 5
BLOCK_SHINGLES = 4_000_000

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; fewer words count as one run, no words as none."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    one = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    run = one[: len(one) - size + 1] + np.uint64(size)
    for k in range(1, size):
        run = _mix(run * _ODD + one[k : len(one) - size + 1 + k])
    return np.unique(_mix(run))


def signature(runs: np.ndarray, slots: int = BANDS * BAND_SLOTS) -> np.ndarray:
    """SuperMinHash of a non-empty set: two sets agree in a slot about as often as their similarity."""
    least = np.full(slots, np.inf)
    order = None
    for step in range(slots):
        draw = _mix(runs + np.uint64(int(_ODD) * (step + 1) % 2**64))
        value = step + (draw >> np.uint64(11)).astype(np.float64) * 2.0**-53
        pick = step + (_mix(draw) % np.uint64(slots - step)).astype(np.int64)
        if step == 0:
            slot, first = pick, pick
        else:
            if order is None:
                order = np.tile(np.arange(slots, dtype=np.int32), (len(runs), 1))
                rows = np.arange(len(runs))
                order[rows, first], order[:, 0] = 0, first
            slot = order[rows, pick]
            order[rows, pick], order[:, step] = order[:, step].copy(), slot
        np.minimum.at(least, slot, value)
        if least.max() <= step + 1:
            break
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One hash for each band of a signature."""
    parts = least.view(np.uint64).reshape(BANDS, BAND_SLOTS)
    key = np.arange(1, BANDS + 1, dtype=np.uint64) * _ODD
    for k in range(BAND_SLOTS):
        key = _mix(key ^ parts[:, k]) + np.uint64(k)
    return key.view(np.int64)


_SKETCH = pa.schema(
    [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("bands", pa.list_(pa.int64()))]
)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """Size, identity (set_a, set_b) and band keys of each document's set of runs."""

    def make():
        def sketch(rows: dict) -> dict:
            out = {name: [] for name in _SKETCH.names}
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                runs = shingles(text)
                a, b = (int(x.sum(dtype=np.uint64).astype(np.int64)) for x in (runs, _mix(runs ^ _ODD)))
                bands = band_keys(signature(runs)).tolist() if len(runs) else []
                for name, value in zip(out, (doc_id, len(runs), a, b, bands)):
                    out[name].append(value)
            return out

        return sketch

    return map_batches(docs.select("doc_id", "text"), make, _SKETCH)


def _families(sketches: DataFrame) -> DataFrame:
    """Texts (doc_id, family) that share a band with another, directly or through others."""
    keys = sketches.select("doc_id", F.explode("bands").alias("band"))
    hubs = keys.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).filter("hub < last")
    links = keys.join(hubs.select("band", "hub"), "band").filter("doc_id <> hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    return connected_components(links).select(F.col("id").alias("doc_id"), F.col("component").alias("family"))


def link_sets(sets: list[np.ndarray], side: np.ndarray | None = None, least: int = LEAST_SIMILARITY) -> list[tuple[int, int]]:
    """Links (i, j) that join all sets connected by a similarity of ``least`` percent, one fewer than joined sets.

    An inverted index counts what a set shares with all later ones at once.
    A set is passed over if too much of it occurs nowhere else, or if whatever
    it could be linked with is joined to it already: a partner must share one of
    its rarest runs.  With ``side``, only sets on different sides are compared.
    """
    sizes = np.array([len(s) for s in sets])
    values, token = np.unique(np.concatenate(sets), return_inverse=True)
    uses = np.bincount(token)
    ends = np.cumsum(sizes)
    open_ = np.array([100 * int((uses[token[e - n : e]] > 1).sum()) >= least * n for n, e in zip(sizes, ends)])
    owner = np.repeat(np.arange(len(sets)), sizes)
    live = open_[owner]
    order = np.argsort(token[live], kind="stable")
    posting = owner[live][order]
    starts = np.concatenate([[0], np.cumsum(np.bincount(token[live], minlength=len(values)))])
    root = np.arange(len(sets))
    links = []
    for i in np.flatnonzero(open_):
        own = token[ends[i] - sizes[i] : ends[i]]
        own = own[np.argsort(uses[own], kind="stable")]

        def holders(tokens: np.ndarray) -> np.ndarray:
            return np.concatenate([posting[starts[t] : starts[t + 1]] for t in tokens])

        near = holders(own[: len(own) - -(-least * len(own) // 100) + 1])
        if not ((near > i) & (root[near] != root[i])).any():
            continue
        shared = np.bincount(holders(own), minlength=len(sets))
        linked = 100 * shared >= least * (sizes + sizes[i] - shared)
        linked[: i + 1] = False
        if side is not None:
            linked &= side != side[i]
        for j in np.flatnonzero(linked):
            if root[j] != root[i]:
                links.append((int(i), int(j)))
                root[root == root[j]] = root[i]
    return links


def _links(docs: DataFrame, families: DataFrame, sizes: DataFrame, block_shingles: int, least: int) -> DataFrame:
    """Verified links (a, b) that connect each family's near duplicates.

    A family is cut into blocks of bounded size, and every pair of its blocks is
    one group, so a large family is spread over tasks and none is skipped.
    """
    totals = families.join(sizes, "doc_id").groupBy("family").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("blocks"))
    members = families.join(totals, "family").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    sets = map_batches(
        docs.select("doc_id", "text").join(members, "doc_id"),
        lambda: lambda rows: {**{c: rows[c] for c in ("doc_id", "family", "blocks", "block")}, "runs": [shingles(t).tobytes() for t in rows["text"]]},
        pa.schema([(c, pa.int64()) for c in ("doc_id", "family", "blocks", "block")] + [("runs", pa.binary())]),
    )
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    paired = sets.withColumn("other", other).select(
        "family", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "doc_id", "runs"
    )

    def link(batches):
        key, group = None, []

        def found() -> pa.RecordBatch:
            ids, blocks, runs = zip(*group)
            side = np.array(blocks) if key[1] != key[2] else None
            links = link_sets([np.frombuffer(r, np.uint64) for r in runs], side, least)
            return pa.RecordBatch.from_pydict({"a": [ids[i] for i, _ in links], "b": [ids[j] for _, j in links]}, schema=schema)

        for batch in batches:
            for family, one, two, block, doc_id, runs in zip(*(c.to_pylist() for c in batch.columns)):
                if key != (family, one, two):
                    if len(group) > 1:
                        yield found()
                    key, group = (family, one, two), []
                group.append((doc_id, block, runs))
        if len(group) > 1:
            yield found()

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    return paired.repartition("family", "one", "two").sortWithinPartitions("family", "one", "two", "doc_id").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, block_shingles: int = BLOCK_SHINGLES, least: int = LEAST_SIMILARITY) -> DataFrame:
    """Group near duplicates among ``docs`` (doc_id, text; doc_id unique), alike by ``least`` percent or more.

    Returns doc_id, n_shingles, component_id, the least doc_id that can be
    reached by links, and ``kept``, true for that one document.  Equal sets
    are linked by their identity and only one of them is compared further.  A
    document without words stands alone, and one without an id is kept.
    """
    sketches = stage(sketch_documents(docs), "sketches")
    identity = ["set_a", "set_b", "n_shingles"]
    sets = sketches.filter("n_shingles > 0").groupBy(*identity).agg(F.min("doc_id").alias("first_id"))
    firsts = sketches.join(sets.select(F.col("first_id").alias("doc_id")), "doc_id")
    families = stage(_families(firsts), "families")
    links = _links(docs, families, sketches.select("doc_id", "n_shingles"), block_shingles, least)
    components = connected_components(links).select(F.col("id").alias("first_id"), "component")
    component = F.coalesce("component", "first_id", "doc_id")
    return (
        sketches.drop("bands")
        .join(sets.join(components, "first_id", "left"), identity, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents."""
    return near_duplicates(read_text_table(spark, data_dir, "documents", "doc_id", "text"))
