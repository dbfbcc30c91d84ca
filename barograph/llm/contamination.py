"""Finding benchmark passages in documents with a Wu-Manber search over words.

A benchmark item contributes every run of 13 consecutive words (a shorter item
all its words) as a pattern.  A table of word pairs says how far the search may
skip ahead, pairs that end a pattern lead to a bucket of candidates, and each
candidate is compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.llm.frames import map_batches, read_text_table, stage

WINDOW_WORDS = 13
BLOCK_CHARS = 4_000_000

# Bytes of words: digits, letters (A-Z lower-cased) and everything beyond ASCII; others separate words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of letters and digits, as UTF-8; none for null."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class PassageSearch:
    """Patterns of benchmark items (item_id, text), searched in lists of words."""

    def __init__(self, items: list[tuple[int | None, str | None]], window: int = WINDOW_WORDS):
        self.items = [(item_id, w) for item_id, text in items if (w := words_of(text))]
        self.tables: dict[int, tuple[dict, dict]] = {}
        for k, (_, words) in enumerate(self.items):
            size = min(window, len(words))
            shifts, buckets = self.tables.setdefault(size, ({}, {}))
            for start in range(len(words) - size + 1):
                for end in range(start + min(2, size) - 1, start + size):
                    pair = self._pair(words, end, size)
                    shifts[pair] = min(shifts.get(pair, size), start + size - 1 - end)
                buckets.setdefault(self._pair(words, start + size - 1, size), []).append((k, start))

    @staticmethod
    def _pair(words: list[bytes], end: int, size: int) -> tuple:
        return (words[end - 1], words[end]) if size > 1 else (words[end],)

    def find(self, words: list[bytes]) -> tuple[list[list[int]], set]:
        """Covered runs [first word, end) of all occurrences, joined and in order, and the ids of the items found."""
        found, ids = [], set()
        for size, (shifts, buckets) in self.tables.items():
            end, n, skip = size - 1, len(words), max(1, size - 1)
            while end < n:
                pair = (words[end - 1], words[end]) if size > 1 else (words[end],)
                shift = shifts.get(pair, skip)
                if shift:
                    end += shift
                    continue
                here = words[end - size + 1 : end + 1]
                hits = [k for k, start in buckets[pair] if self.items[k][1][start : start + size] == here]
                if hits:
                    found.append([end - size + 1, end + 1])
                    ids.update(self.items[k][0] for k in hits)
                end += 1
        return joined_runs(found), ids - {None}


def joined_runs(runs: list[list[int]]) -> list[list[int]]:
    """Overlapping or touching runs [start, end) joined, in order."""
    out: list[list[int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple]]:
    """The items in blocks of about ``block_chars`` characters, streamed through the driver one block at a time."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"] or "")
        if size >= block_chars:
            yield block
            block, size = [], 0
    yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add to ``docs`` (text and other columns) what benchmark (item_id, text) passages it repeats.

    ``n_words``: words of the text; ``hit_runs``: runs [first word, end) inside
    occurrences; ``hit_items``: sorted ids of the items found.  A large benchmark
    is searched in blocks, each with a pass of its own over the staged documents.
    An item without id marks words but isn't listed; null texts have no words.
    """
    columns = [c for c in docs.columns if c not in ("n_words", "hit_runs", "hit_items")]
    state = docs.select(
        *columns,
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<array<long>>").alias("hit_runs"),
        F.array().cast("array<long>").alias("hit_items"),
    )
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = pa.schema([pa.field(f.name, f.type) for f in to_arrow_schema(state.schema)])
    for k, block in enumerate(_blocks(benchmark, block_chars)):

        def make(block=block):
            search = PassageSearch(block)

            def mark(rows: dict) -> dict:
                for i, text in enumerate(rows["text"]):
                    words = words_of(text)
                    runs, ids = search.find(words)
                    rows["n_words"][i] = len(words)
                    if runs:
                        rows["hit_runs"][i] = joined_runs(rows["hit_runs"][i] + runs)
                        rows["hit_items"][i] = sorted(ids.union(rows["hit_items"][i]))
                return rows

            return mark

        state = map_batches(stage(state, "passages") if k else state, make, schema)
    return state


def hit_words() -> F.Column:
    """Number of words inside ``hit_runs``."""
    return F.aggregate("hit_runs", F.lit(0).cast("long"), lambda n, run: n + run[1] - run[0])


def is_contaminated(n_hit: F.Column, n_words: F.Column) -> F.Column:
    """True where repeated passages make up a twentieth of a text's words or more."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document (doc_id, text): words, words hit, items found with a digest of their ids, and the verdict."""
    found = find_passages(docs.select("doc_id", "text"), benchmark).withColumn("n_hit", hit_words())
    ids = F.concat_ws(",", F.array_sort(F.col("hit_items").cast("array<string>")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return contamination_report(
        read_text_table(spark, data_dir, "documents", "doc_id", "text"),
        read_text_table(spark, data_dir, "benchmark", "item_id", "text"),
    )
