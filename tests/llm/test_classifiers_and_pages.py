"""Held-out accuracy of the classifiers, main text of made-up pages, and the whole pipeline."""

from __future__ import annotations

import random

import corpus_pipeline
import pyarrow as pa
from pyspark.sql import functions as F

from barograph.llm import packing, quality, toxicity, web_pages
from tests.llm.rows import ODD_TEXTS, by_id, documents


def test_toxicity_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = toxicity.score_toxicity(docs, labels, F.col("doc_id") % 3 != 0).filter("doc_id % 3 = 0")
    rows = scored.join(labels, "doc_id").select("toxic", "score").collect()
    toxic, clean = ([r["score"] >= toxicity.THRESHOLD for r in rows if r["toxic"] == x] for x in (1, 0))
    assert sum(toxic) >= 0.8 * len(toxic)
    assert sum(clean) <= 0.03 * len(clean)


def test_long_clean_texts_are_marked_no_more_often_than_short_ones(spark, sf001):
    """Long texts are made up of twenty clean ones that the classifier hasn't learned from."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "toxic")
    clean = docs.join(labels.filter("toxic = 0 AND doc_id % 2 = 0"), "doc_id")
    joined = [" ".join(r["texts"]) for r in clean.groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(10))).agg(F.collect_list("text").alias("texts")).collect()]
    long = spark.createDataFrame([(-1 - k, text) for k, text in enumerate(joined)], docs.schema)
    scored = toxicity.score_toxicity(docs.union(long), labels, F.col("doc_id") % 2 == 1).join(clean.select("doc_id").union(long.select("doc_id")), "doc_id")
    marked = {r["long"]: r["share"] for r in scored.groupBy((F.col("doc_id") < 0).alias("long")).agg(F.avg((F.col("score") >= toxicity.THRESHOLD).cast("int")).alias("share")).collect()}
    assert all(len(text.split()) > 1000 for text in joined)
    assert marked[True] <= max(marked[False], 0.1)


def test_chance_follows_the_scores_of_clean_texts(spark):
    rng = random.Random(9)
    rows = [(1000, [(0, 1, toxicity.LEAST_ODDS + rng.expovariate(0.8)) for _ in range(5)]) for _ in range(400)]
    clean = spark.createDataFrame(rows, "n_words long, segments array<struct<start: long, end: long, score: double>>")
    chance = toxicity.fit_chance(clean)
    assert abs(chance.decay - 0.8) < 0.05
    assert abs(chance.expected(toxicity.LEAST_ODDS, 1000) - 5) < 0.1
    weighed = toxicity.weigh_segments(spark.createDataFrame([(n, [(0, 1, 9.0)]) for n in (10, 10**6)], clean.schema), chance)
    assert [len(r["segments"]) for r in weighed.orderBy("n_words").collect()] == [1, 0]


def test_prior_strength_is_noise_over_spread(spark):
    """Groups of 50 values: the means spread by 0.1, the values around them by 0.2, so a prior counts for 4 values."""
    rng = random.Random(8)
    groups = []
    for k in range(2000):
        middle = rng.gauss(0.5, 0.1)
        values = [rng.gauss(middle, 0.2) for _ in range(50)]
        groups.append((k % 2, len(values), sum(values), sum(v * v for v in values)))
    schema = "host int, n long, total double, squares double"
    assert abs(quality.prior_strength(spark.createDataFrame(groups, schema), "host") - 4) < 0.4
    alike = [(0, 2, 1.0, 1.0)] * 5
    assert quality.prior_strength(spark.createDataFrame(alike, schema), "host") == quality.STRONGEST_PRIOR


def test_segments_cannot_be_improved():
    rng = random.Random(6)
    scores = {"x": 1.0, "y": 0.3}
    for _ in range(300):
        tokens = [rng.choice("xy" + "." * 12) for _ in range(rng.randint(0, 60))]
        value = [scores.get(t, toxicity.BACKGROUND) for t in tokens]
        found = toxicity.toxic_segments(scores, tokens)
        best = max((sum(value[i:j]) for i in range(len(value)) for j in range(i + 1, len(value) + 1)), default=0)
        assert abs(max((s for _, _, s in found), default=0) - max(best, 0)) < 1e-9
        assert all(abs(sum(value[a:b]) - s) < 1e-9 for a, b, s in found)
        assert all(b <= c for (_, b, _), (c, _, _) in zip(found, found[1:]))
        assert {i for i, t in enumerate(tokens) if t != "."} <= {i for a, b, _ in found for i in range(a, b)}


def test_scores_without_labels_or_texts(spark):
    docs = documents(spark, ODD_TEXTS).withColumns({"source": F.lit(None).cast("string"), "lang": F.lit(None).cast("string")})
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert all(0 <= r["score"] <= 1 for r in toxicity.score_toxicity(docs, none).collect())
    assert toxicity.score_toxicity(docs.filter("false"), none).count() == 0
    assert all(r["kept"] for r in quality.score_quality(docs, none).collect())
    assert quality.score_quality(docs.filter("false"), none).count() == 0


def test_quality_follows_labels_and_small_sites_follow_the_whole(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = by_id(quality.score_quality(docs, labels.filter("doc_id % 2 = 0")))
    rows = [(judged[r["doc_id"]]["kept"], r["quality"]) for r in labels.filter("doc_id % 2 = 1").collect()]
    assert sum(kept == (q == 1) for kept, q in rows) >= 0.97 * len(rows)
    rare = docs.filter("doc_id < 3").withColumn("source", F.concat(F.lit("rare"), "doc_id"))
    lone = by_id(quality.score_quality(docs.filter("doc_id >= 3").union(rare), labels))
    means = [r["text_quality"] for r in lone.values()]
    assert all(abs(lone[k]["place_quality"] - sum(means) / len(means)) < 0.02 for k in (0, 1, 2))


# Made-up pages of one host, with and without an article element.
FOOT = "all rights of this made up site are kept by its made up owner"
PAGES = [
    (1, "http://a.example/1", f"<html><head><title>T</title><script>var x='</p>';</script></head><body><nav>menu</nav><article><h1>One &amp; two</h1><p>a <b>b</b>\n c<br>d<p>e<div class='ad'>buy</div><section id=comments><p>no</p></section></article><footer>{FOOT}</footer></body></html>"),
    (2, "http://a.example/2", f"<body><div>own words of the second page are here</div><div>{FOOT}</div></body>"),
    (3, "http://a.example/3", f"<body><div>other words stand on the third page</div><div>{FOOT} extra</div><span class=cookie-notice>ok?</span> tail</body>"),
    (4, "http://b.example/", f"<p>{FOOT}"),
    (5, None, None),
    (6, "x", ""),
    (7, "http://c.example/1", "<p>a copied page of some ten words that stands here twice"),
    (8, "http://c.example/2", "<p>a copied page of some ten words that stands here twice"),
    (9, "y", "<!-- open <p>x"),
    (10, "y", "text &lt;b&gt; &#233;&nbsp;1 < 2"),
]


def test_main_text_of_pages(spark):
    found = by_id(web_pages.main_texts(spark.createDataFrame(PAGES, "page_id long, url string, html string")), "page_id")
    copied = "a copied page of some ten words that stands here twice"
    assert {k: r["text"] for k, r in found.items()} == {
        1: "One & two\n\na b c d\n\ne",
        2: "own words of the second page are here",
        3: "other words stand on the third page\n\nextra\n\ntail",
        4: FOOT,
        5: "",
        6: "",
        7: copied,
        8: copied,
        9: "",
        10: "text <b> é 1 < 2",
    }
    assert all(r["n_chars"] == len(r["text"]) for r in found.values())


def test_notice_in_every_article_of_a_host_is_cut(spark):
    """Made-up articles: all hold a notice, most share a line and two are copies; another host has ten versions of one text."""
    notice = "this made up notice stands in each article of the whole site"
    line = "most of the made up articles quote this one line word for word"
    own = lambda k: " ".join(f"own{k}x{i}" for i in range(12 + k))
    rows = []
    for k in [*range(12), 11]:
        quoted = f"<p>{line}</p>" if k else ""
        rows.append((len(rows), "http://a.example/", f"<article><p>{own(k)}</p>{quoted}<p>{notice} and{k} more</p></article>"))
    rows += [(100 + k, "http://b.example/", f"<article><p>{own(0)} version{k}</p></article>") for k in range(10)]
    rows += [(200 + k, "http://c.example/", f"<article><p>{own(k)}</p><p>{notice}</p></article>") for k in range(9)]
    rows.append((300, "http://a.example/", "<article>too short</article>"))
    found = by_id(web_pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    expected = {i: "\n\n".join([own(k), *[line] * (k > 0), f"and{k} more"]) for i, k in enumerate([*range(12), 11])}
    expected |= {100 + k: f"{own(0)} version{k}" for k in range(10)}
    expected |= {200 + k: f"{own(k)}\n\n{notice}" for k in range(9)}
    assert {k: r["text"] for k, r in found.items()} == expected | {300: "too short"}


def test_blocks_that_begin_alike_are_compared_as_they_come():
    """10,000 pages with one notice, each with an end of its own, never gather in memory."""
    taken = []

    def batches():
        for page in range(10_000):
            taken.append(page)
            suffix = [*"abcdefghi", f"{page:05}"]
            yield pa.RecordBatch.from_pylist([{"host": "h", "block_key": str(page), "least_page": page, "greatest_page": page, "at": 0, "suffix": suffix}])

    runs = 0
    for out in web_pages.follow_neighbours(batches()):
        runs += out.num_rows
        assert runs >= len(taken) - 1
        assert set(out["length"].to_pylist()) <= {9}
    assert runs == 10_000


def test_pipeline_keeps_clean_documents_and_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumn("extra", F.lit(1))
    for _, apply in corpus_pipeline.STAGES[:-1]:
        kept = apply(spark, docs, sf0001).cache()
        assert kept.schema.names == docs.schema.names
        assert 0.5 * docs.count() < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.run(spark, sf0001)
    assert {r["doc_id"] for r in packed.collect()} == {r["doc_id"] for r in docs.collect()}
    sizes = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).join(packing.sequences(packed), "sequence_id")
    assert sizes.filter("length(ids) <> 4 * n").count() == 0


def test_stages_on_repeated_rows_missing_ids_and_clashing_names(spark, sf0001):
    shared = " ".join(f"p{k}" for k in range(60))
    own = lambda k: " ".join(f"own{k}x{i}" for i in range(80))
    texts = [(1, f"{own(1)} {shared}"), (1, f"{own(1)} {shared}"), (2, f"{shared} {own(2)}"), (None, own(3)), (None, own(3)), (4, None), (4, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x", "y") for i, t in texts], "doc_id long, text string, lang string, source string, n_chars long, cut_text string, kept_text string")
    key = lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, r["text"] or "")
    for name, expected in {
        "near duplicates": [(None, own(3)), (None, own(3)), (1, texts[0][1]), (2, texts[2][1]), (4, None)],
        "repeated passages": [(None, own(3)), (None, own(3)), (1, own(1) + " "), (2, " " + own(2)), (4, None)],
    }.items():
        kept = dict(corpus_pipeline.STAGES)[name](spark, docs, sf0001)
        assert kept.columns == docs.columns
        assert [(r["doc_id"], r["text"]) for r in sorted(kept.collect(), key=key)] == expected
