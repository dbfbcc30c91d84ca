"""Toxic passages by maximum-scoring segments.

Labelled documents give each word the log-odds of standing in a toxic text,
shrunk by a Dirichlet prior in proportion to the word's overall frequency.
The forms of a longer word also score together, as a stem, for languages where
most forms are rare; a form with a score of its own keeps it.  Words that speak for toxicity beyond chance score above zero, all others a
little below.  One scan over a text then finds every segment that no extension
improves.

Harmless texts hold such segments too, the more the longer they are.  Scores of their
segments have an exponential tail, so the best score of a text follows an
extreme-value distribution.  Its two parameters are fitted to clean labelled texts.
A segment counts if chance rarely gives one as good in a text of that length, and
labelled documents map what the counted segments say together to a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.llm.frames import map_batches, read_text_table, stage
from barograph.llm.labels import fit_logistic, labelled_documents

STEM_LENGTH = 5
PRIOR_TOKENS = 500.0
# One text with the most uses of a word reaches about 17 where an eighth of the texts are toxic, so more than one must speak.
LEAST_SURPRISE = 30.0
LEAST_ODDS = 1.5
MOST_REPEATS = 4
BACKGROUND = -0.2
THRESHOLD = 0.3
# A segment counts if a clean text of that length has fewer than this many as good, on average.
SIGNIFICANT = 0.05
MOST_EVIDENCE = 50.0

_WORD = re.compile(r"[^\W\d_]+")


def words(text: str | None) -> list[str]:
    """The words of a text in lower case; none for null."""
    return _WORD.findall((text or "").lower())


def stem(word: str) -> str:
    """What a longer word shares with its other forms, marked by a hyphen; shorter words stand for themselves."""
    return word[:STEM_LENGTH] + "-" if len(word) > STEM_LENGTH else word


def toxic_segments(scores: dict[str, float], tokens: list[str]) -> list[tuple[int, int, float]]:
    """All maximal segments (start, end, score) of ``tokens``; a token outside ``scores`` has the background score.

    The candidates keep the sum before and after them.  A new one joins back to
    the nearest candidate that begins lower, if that one also ends lower.
    """
    out: list[tuple[int, int, float, float]] = []
    total, at = 0.0, 0
    for i, token in enumerate(tokens):
        score = scores.get(token)
        if score is None:
            continue
        before = total + BACKGROUND * (i - at)
        total, at = before + score, i + 1
        start, low = i, before
        while True:
            k = len(out) - 1
            while k >= 0 and out[k][2] >= low:
                k -= 1
            if k < 0 or out[k][3] >= total:
                break
            start, low = out[k][0], out[k][2]
            del out[k:]
        out.append((start, i + 1, low, total))
    return [(start, end, high - low) for start, end, low, high in out]


def word_scores(labelled: DataFrame) -> dict[str, float]:
    """Scores of the words that mark toxic texts beyond chance, from documents (text, label).

    A text counts for at most ``MOST_REPEATS`` uses of a word, and equal texts count once.
    Chance is ruled out by a likelihood-ratio test of the word's share of uses in toxic texts.
    """
    schema = pa.schema([("word", pa.string()), ("label", pa.int32()), ("n", pa.int64())])

    def make():
        def count(rows: dict) -> dict:
            seen = []
            for text, label in zip(rows["text"], rows["label"]):
                uses = Counter(words(text))
                forms = Counter()
                for word, n in uses.items():
                    forms[stem(word)] += n
                seen += [(w, label, min(n, MOST_REPEATS)) for w, n in (uses | forms).items()]
            return {name: [x[k] for x in seen] for k, name in enumerate(schema.names)}

        return count

    toxic, clean = (F.sum(F.when(F.col("label") == x, F.col("n")).otherwise(0)) for x in (1, 0))
    distinct = labelled.groupBy(F.sha2("text", 256)).agg(F.max(F.struct("label", "text")).alias("one")).select("one.*")
    counts = map_batches(distinct.select("text", "label"), make, schema).groupBy("word").agg(toxic.alias("a"), clean.alias("b"))
    totals = counts.agg(F.sum("a"), F.sum("b")).first()
    n_a, n_b = (float(x or 0) for x in totals)
    if not n_a or not n_b:
        return {}
    prior = PRIOR_TOKENS * (F.col("a") + F.col("b")) / (n_a + n_b)
    a, b = F.col("a") + prior, F.col("b") + prior
    odds = F.log(a / (n_a + PRIOR_TOKENS - a)) - F.log(b / (n_b + PRIOR_TOKENS - b))
    share, n = n_a / (n_a + n_b), F.col("a") + F.col("b")
    surprise = sum(2 * F.col(c) * F.log(F.greatest(F.col(c), F.lit(0.5)) / (n * p)) for c, p in (("a", share), ("b", 1 - share)))
    marked = counts.filter(surprise >= LEAST_SURPRISE).select("word", odds.alias("odds")).filter(F.col("odds") >= LEAST_ODDS)
    return {r["word"]: r["odds"] for r in marked.collect()}


class Chance(NamedTuple):
    """How often clean texts have segments of a score: ``rate * exp(-decay * score)`` per word."""

    rate: float
    decay: float

    def expected(self, score: float, n_words: int) -> float:
        """Segments of at least this score in a clean text of ``n_words``, on average."""
        return self.rate * n_words * math.exp(-self.decay * score)


def fit_chance(clean: DataFrame) -> Chance:
    """The extreme-value parameters of clean texts from their segments (see :func:`find_segments`).

    Scores above the least possible one decay exponentially, by one over their mean excess.
    One made-up segment of usual excess keeps both parameters finite where clean texts have none.
    """
    scores = F.transform("segments", lambda s: s["score"] - LEAST_ODDS)
    excess = F.aggregate(scores, F.lit(0.0), lambda a, x: a + x)
    n, total, n_words = clean.agg(F.sum(F.size("segments")), F.sum(excess), F.sum("n_words")).first()
    n, total = (n or 0) + 1, (total or 0.0) + LEAST_ODDS
    decay = n / total
    return Chance(n / ((n_words or 0) + 1) * math.exp(decay * LEAST_ODDS), decay)


_FOUND = pa.schema(
    [("doc_id", pa.int64()), ("n_words", pa.int64())]
    + [("segments", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))]
)


def find_segments(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """Number of words and all scoring segments of each document (doc_id, text), in word positions; other columns must be whole numbers."""
    columns = [c for c in docs.columns if c not in ("doc_id", "text")]
    schema = pa.schema([*_FOUND, *(pa.field(c, pa.int32()) for c in columns)])

    def make():
        def scan(rows: dict) -> dict:
            texts = [[w if w in scores else stem(w) for w in words(text)] for text in rows["text"]]
            found = [[dict(zip(("start", "end", "score"), s)) for s in toxic_segments(scores, text)] for text in texts]
            return {**{c: rows[c] for c in ("doc_id", *columns)}, "n_words": [len(text) for text in texts], "segments": found}

        return scan

    return map_batches(docs.select("doc_id", "text", *columns), make, schema)


def weigh_segments(found: DataFrame, chance: Chance) -> DataFrame:
    """``found`` with its significant segments only, and ``evidence``, how unlikely they are together.

    The evidence is the sum of the negative logarithms of how many such segments chance
    gives; it is zero without significant ones.
    """
    surprise = lambda s: s["score"] * chance.decay - F.log(F.col("n_words") * chance.rate)
    kept = F.filter("segments", lambda s: surprise(s) > -math.log(SIGNIFICANT))
    evidence = F.aggregate("segments", F.lit(0.0), lambda a, s: a + surprise(s))
    return found.withColumn("segments", kept).withColumn("evidence", F.least(evidence, F.lit(MOST_EVIDENCE)))


def score_toxicity(docs: DataFrame, labels: DataFrame, where: Column | None = None) -> DataFrame:
    """Toxic segments and a probability ``score`` of each document (doc_id, text).

    Learns from ``labels`` (doc_id, toxic), only from rows that meet ``where``.
    Without labels of both kinds every score is the share of toxic labels.  Null and empty
    texts have no segments, and rows stay one to one, whatever their ids.
    """
    labelled = labelled_documents(docs.select("doc_id", "text"), labels, "toxic", where)
    labelled = stage(labelled.select("doc_id", "text", F.col("label").cast("int")), "toxicity-labels")
    # Texts that gave the words their scores say little about chance, so others measure it.
    for_words = F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0
    scores = word_scores(labelled.filter(for_words))
    known = stage(find_segments(labelled.filter(~for_words), scores), "toxicity-segments")
    chance = fit_chance(known.filter("label = 0"))
    table = weigh_segments(known, chance).groupBy(F.round("evidence", 1).alias("x"), "label").count().collect()
    x, y, n = (np.array([r[c] for r in table], float) for c in ("x", "label", "count"))
    slope, constant = fit_logistic(x[:, None], y, n) if len(x) else (0.0, -5.0)
    odds = F.col("evidence") * float(slope) + float(constant)
    return weigh_segments(find_segments(docs.select("doc_id", "text"), scores), chance).withColumn("score", 1 / (1 + F.exp(-odds)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents, with every fourth hash class of ids held out from learning."""
    docs = read_text_table(spark, data_dir, "documents", "doc_id", "text")
    labels = read_text_table(spark, data_dir, "labels", "doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = score_toxicity(docs, labels, ~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "segments"
    )
