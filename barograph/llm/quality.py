"""Document quality from the text and from where it was found.

A logistic regression on text measures gives each document its own evidence.
The documents of a host, and of each section of the host, are then summed to
posterior means.  Small hosts are drawn towards the overall mean and small
sections towards their host, by empirical Bayes: the more alike the sites are,
the more documents a site needs to stand apart.  A document's final odds
are its own, moved by how its section, without it, differs from the whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.llm.frames import map_batches, read_text_table, stage
from barograph.llm.labels import fit_logistic, labelled_documents
from barograph.llm.rules import base_measures
from barograph.sources.tables import table_path

LEAST_QUALITY = 0.5
# Documents that a prior counts for at most, where sites don't differ beyond chance.
STRONGEST_PRIOR = 1e6

_FEATURES = ["symbols", "repeats", "repeated_lines", "capitals", "exclamations", "distinct_words", "letters", "word_length", "few_words"]
_MEASURED = pa.schema([("doc_id", pa.int64()), ("host", pa.string()), ("section", pa.string()), ("x", pa.list_(pa.float64()))])


def text_features(text: str | None) -> list[float]:
    """Shares from 0 to 1, in the order of ``_FEATURES``; a null text is empty."""
    text = text or ""
    m, words = base_measures(text), text.lower().split()
    n, chars = max(m["n_words"], 1), max(m["word_chars"], 1)
    letters = sum(map(str.isalpha, text))
    capitals = sum(map(str.isupper, text))
    return [
        min(m["n_symbols"] / n, 1.0),
        m["n_repeat_words"] / n,
        m["n_dup_lines"] / (text.count("\n") + 1),
        capitals / max(letters, 1),
        min(text.count("!") / n, 1.0),
        len(set(words)) / n,
        min(letters / chars, 1.0),
        min(chars / n / 20, 1.0),
        1 / n,
    ]


def measure_documents(docs: DataFrame, host: Column, section: Column) -> DataFrame:
    """Features ``x`` of each document (doc_id, text), with its host and section; null places are empty."""

    def make():
        def measure(rows: dict) -> dict:
            return {**{c: rows[c] for c in ("doc_id", "host", "section")}, "x": [text_features(t) for t in rows["text"]]}

        return measure

    places = [F.coalesce(c.cast("string"), F.lit("")).alias(name) for c, name in ((host, "host"), (section, "section"))]
    return map_batches(docs.select("doc_id", "text", *places), make, _MEASURED)


def prior_strength(groups: DataFrame, parent: str) -> float:
    """How many documents the mean of a ``parent`` counts for in the means of its groups.

    ``groups`` has the number ``n``, the sum ``total`` and the sum of squares ``squares`` of each
    group's values.  The strength is the variance within groups over that between the
    means of a parent's groups, both by the method of moments.
    """
    parents = groups.groupBy(parent).agg(
        F.sum("n").alias("n"), F.count("*").alias("groups"), F.sum("squares").alias("squares"), F.sum("total").alias("total"),
        F.sum(F.col("total") ** 2 / F.col("n")).alias("explained"), F.sum(F.col("n") ** 2).alias("n_squares"),
    )
    n, size, within, free, between, spread = parents.agg(
        F.sum("n"), F.sum("groups"), F.sum(F.col("squares") - F.col("explained")), F.sum(F.col("groups") - 1),
        F.sum(F.col("explained") - F.col("total") ** 2 / F.col("n")), F.sum(F.col("n") - F.col("n_squares") / F.col("n")),
    ).first()
    if not n or n <= size or not spread or spread <= 0:
        return STRONGEST_PRIOR
    noise = max(within, 0.0) / (n - size)
    apart = (between - free * noise) / spread
    return min(noise / apart, STRONGEST_PRIOR) if apart > 0 else STRONGEST_PRIOR


def _shrunk(mean: Column, n: Column, towards: Column, strength: float) -> Column:
    return (mean * n + towards * strength) / F.greatest(n + strength, F.lit(1e-9))


def _logit(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def score_quality(docs: DataFrame, labels: DataFrame, host: Column | None = None, section: Column | None = None) -> DataFrame:
    """Probability ``quality`` that each document is good, and whether it is ``kept``.

    ``docs``: doc_id, text, source, lang; ``labels``: doc_id, quality.  A host is
    the source up to its first slash, a section the source's first folder in one
    language.  Without labels of both kinds the text says nothing and all are kept.
    """
    source = F.regexp_replace("source", r"^[a-z]+://", "")
    host = F.substring_index(source, "/", 1) if host is None else host
    section = F.concat_ws("/", F.substring_index(source, "/", 2), "lang") if section is None else section
    measured = stage(measure_documents(docs, host, section), "quality-features")

    known = labelled_documents(measured, labels, "quality").select("x", "label").collect()
    x, y = np.array([r["x"] for r in known]).reshape(-1, len(_FEATURES)), np.array([r["label"] for r in known], float)
    usable = len(set(y.tolist())) == 2
    beta = fit_logistic(x, y, penalty=0.1) if usable else np.append(np.zeros(len(_FEATURES)), 5.0)

    own = F.lit(float(beta[-1]))
    for k, b in enumerate(beta[:-1]):
        own = own + F.col("x")[k] * float(b)
    judged = measured.select("doc_id", "host", "section", own.alias("own")).withColumn("p", 1 / (1 + F.exp(-F.col("own"))))

    sites = stage(judged.groupBy("host", "section").agg(F.count("*").alias("n"), F.sum("p").alias("total"), F.sum(F.col("p") ** 2).alias("squares")), "quality-sites")
    of_section = prior_strength(sites, "host")
    by_host = sites.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])
    of_host = prior_strength(by_host.withColumn("whole", F.lit(0)), "whole")
    sections = sites.select("host", "section", F.col("total").alias("section_sum"), F.col("n").alias("section_n"))
    hosts = sections.groupBy("host").agg(F.sum("section_sum").alias("host_sum"), F.sum("section_n").alias("host_n"))
    overall = hosts.agg(F.sum("host_sum") / F.sum("host_n")).first()[0]
    overall = F.lit(float(overall if overall is not None else 0.5))

    others_host, others = F.col("host_n") - 1, F.col("section_n") - 1
    host_mean = _shrunk((F.col("host_sum") - F.col("p")) / F.greatest(others_host, F.lit(1)), others_host, overall, of_host)
    place = _shrunk((F.col("section_sum") - F.col("p")) / F.greatest(others, F.lit(1)), others, host_mean, of_section)
    quality = 1 / (1 + F.exp(-(F.col("own") + _logit(place) - _logit(overall))))
    return (
        judged.join(sections.join(hosts, "host"), ["host", "section"])
        .select("doc_id", "host", "section", F.col("p").alias("text_quality"), place.alias("place_quality"), quality.alias("quality"))
        .withColumn("kept", F.col("quality") >= LEAST_QUALITY)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents."""
    return score_quality(spark.read.parquet(table_path(data_dir, "documents")), read_text_table(spark, data_dir, "labels", "doc_id", "quality"))
