"""How document filters interact: what each removes, repeats or costs, in every order.

Each filter leaves a table of the rows that fail it.  A semi-join and an anti-join
with each table split the documents into those that fail the filter and those that
don't.  What reaches a filter depends on the set of filters before it, not on
their order, so one pass over the tables answers for all orders.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barograph.llm.frames import map_batches, read_text_table, stage
from barograph.session import new_run_dir, ship_barograph

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"


def text_failures(text: str) -> str:
    """Letters of the filters that a text alone decides.

    A: under 50 words.  B: under 65 % of the words are distinct.  C: over 5 % of the
    characters are capitals.  D: any of the symbols.
    """
    raw = text.encode()
    words = raw.split()
    fails = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * (len(raw) - len(raw.translate(None, CAPITALS))) > 5 * len(text),
        "D": len(raw.translate(None, SYMBOLS)) < len(raw),
    }
    return "".join(name for name, failed in fails.items() if failed)


_JUDGED = pa.schema([("doc_id", pa.int64()), ("part", pa.string()), ("digest", pa.binary()), ("fails", pa.string())])


def judge_documents(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text, source) as staged rows: row, doc_id, part, digest of the text, letters of failed filters.

    ``row`` is a number of its own for every row, so repeated or missing ids do no harm.
    """

    def make():
        def judge(rows: dict) -> dict:
            texts = [x or "" for x in rows["text"]]
            return {
                "doc_id": rows["doc_id"],
                "part": [x or "" for x in rows["source"]],
                "digest": [hashlib.sha256(x.encode()).digest() for x in texts],
                "fails": [text_failures(x) for x in texts],
            }

        return judge

    judged = map_batches(docs.select("doc_id", "text", "source"), make, _JUDGED)
    return stage(judged.withColumn("row", F.monotonically_increasing_id()), "judged")


def later_copies(judged: DataFrame) -> DataFrame:
    """Rows whose text a smaller doc_id has too; a row without an id comes after all others.

    Joins on the text and the id together, so many copies of one text don't meet in one task.
    """
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    same = judged["digest"].eqNullSafe(first["digest"]) & judged["doc_id"].eqNullSafe(first["doc_id"])
    return judged.join(first, same, "left_anti").select("row")


def store_failing_rows(failing: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write one table of failing rows per filter, and read them back."""
    spark = next(iter(failing.values())).sparkSession
    path = new_run_dir(spark, "failing")
    tables = [rows.select("row", F.lit(name).alias("filter")) for name, rows in failing.items()]
    together = tables[0]
    for table in tables[1:]:
        together = together.union(table)
    together.write.mode("overwrite").partitionBy("filter").parquet(path)
    stored = spark.read.schema("row long, filter string").parquet(path)
    return {name: stored.filter(F.col("filter") == name).select("row") for name in failing}


def failure_sets(rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``failed``, a bit for each table of ``failing`` that holds the row, in the tables' order."""
    rows = rows.withColumn("failed", F.lit(0))
    for bit, ids in enumerate(failing.values()):
        removed = rows.join(ids, "row", "left_semi").withColumn("failed", F.col("failed") + F.lit(1 << bit))
        survivors = rows.join(ids, "row", "left_anti")
        rows = stage(removed.unionByName(survivors), "failure-sets")
    return rows


def step_effects(names: str) -> tuple[list[tuple[str, int]], dict[str, np.ndarray]]:
    """All (order, step) pairs, and what each step does to a document by the set of filters that it fails.

    The arrays have a row for each set and a column for each pair.
    """
    sets = np.arange(1 << len(names))[:, None]
    orders = ["".join(p) for p in permutations(names)]
    pairs = [(order, step) for order in orders for step in range(1, len(names) + 1)]
    bits = {name: 1 << k for k, name in enumerate(names)}
    own = np.array([bits[order[step - 1]] for order, step in pairs])
    earlier = np.array([sum(bits[x] for x in order[: step - 1]) for order, step in pairs])
    fails, gone = (sets & own) > 0, (sets & earlier) > 0
    removed = (fails & ~gone).astype(np.int64)
    over_orders = {bit: removed[:, own == bit].sum(axis=1) for bit in bits.values()}
    return pairs, {
        "kept": (~fails & ~gone).astype(np.int64),
        "removed": removed,
        "redundant": (fails & gone).astype(np.int64),
        "unique_fails": (sets == own).astype(np.int64),
        "shapley": np.stack([over_orders[bit] for bit in own], axis=1),
    }


_EFFECTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
_AUDIT = pa.schema([("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32())] + [(c, pa.int64()) for c in _EFFECTS])


def audit_filters(rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """Effects of every step of every order of the filters, for each ``part``.

    ``rows`` holds row, part, good and toxic (booleans); ``failing`` names each filter by
    a letter and holds the rows that fail it.  For each part, order and step: documents
    kept after the step, removed by it, failing its filter but removed before (redundant),
    failing its filter only, good and toxic ones removed, and the filter's removals summed
    over all orders (its Shapley value times their number).  No rows give no parts.
    """
    names = "".join(failing)
    if len(names) != len(failing) or math.factorial(len(names)) > 1000:
        raise ValueError("name at most six filters, each by one letter")
    count = lambda flag: F.count(F.when(F.col(flag), 1))
    sets = failure_sets(rows, failing).groupBy("part", "failed").agg(F.count("*").alias("n"), count("good").alias("good"), count("toxic").alias("toxic"))
    parts = sets.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("sets"))
    ship_barograph(rows.sparkSession)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, effects = step_effects(names)
        orders, steps = zip(*pairs)
        for batch in batches:
            for part in batch.to_pylist():
                n, good, toxic = counts = np.zeros((3, 1 << len(names)), np.int64)
                for s in part["sets"]:
                    counts[:, s["failed"]] = s["n"], s["good"], s["toxic"]
                out = {name: n @ effect for name, effect in effects.items()}
                out |= {"good_lost": good @ effects["removed"], "toxic_lost": toxic @ effects["removed"]}
                out |= {"part": [part["part"]] * len(pairs), "filter_order": orders, "step": steps}
                yield pa.RecordBatch.from_pydict({c: out[c] for c in _AUDIT.names}, schema=_AUDIT)

    return parts.mapInArrow(weigh, from_arrow_schema(_AUDIT))


def audit_document_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The five text filters over ``docs`` (doc_id, text, source), with the losses that ``labels`` (doc_id, quality, toxic) show.

    The fifth filter, E, fails later copies of a text.  A null text counts as empty and a
    null source as the part ''.  A document labelled twice counts as good, or toxic, if any of its labels says so.
    """
    judged = judge_documents(docs)
    alone = {name: judged.filter(F.contains("fails", F.lit(name))) for name in "ABCD"}
    failing = store_failing_rows({**alone, "E": later_copies(judged)})
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit_filters(judged.join(known, "doc_id", "left").select("row", "part", "good", "toxic"), failing)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of the five filters over all documents."""
    docs = read_text_table(spark, data_dir, "documents", "doc_id", "text", "source")
    return audit_document_filters(docs, read_text_table(spark, data_dir, "labels", "doc_id", "quality", "toxic"))
