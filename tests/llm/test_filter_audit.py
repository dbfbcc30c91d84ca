"""The filter audit against a plain walk over every order."""

from __future__ import annotations

import random
from itertools import permutations

from pyspark.sql import functions as F

from barograph.llm import filter_audit
from tests.llm.rows import ODD_TEXTS

EFFECTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def plain_failures(rows):
    """For each row, the letters of the filters that it fails."""
    out = []
    for doc_id, text, _ in rows:
        t = text or ""
        words = [w for w in t.replace("\n", " ").replace("\t", " ").replace("\r", " ").replace("\x0b", " ").replace("\x0c", " ").split(" ") if w]
        fails = "A" * (len(words) < 50) + "B" * (100 * len(set(words)) < 65 * len(words))
        fails += "C" * (100 * sum("A" <= c <= "Z" for c in t) > 5 * len(t)) + "D" * any(c in "#$%&*|" for c in t)
        others = [i for i, x, _ in rows if (x or "") == t and i is not None]
        fails += "E" * (min(others) < doc_id if doc_id is not None else bool(others))
        out.append(set(fails))
    return out


def walk_orders(rows, labels):
    fails = plain_failures(rows)
    parts = [source or "" for _, _, source in rows]
    out, shapley = {}, {}
    for order in map("".join, permutations("ABCDE")):
        left = set(range(len(rows)))
        for step, letter in enumerate(order, 1):
            removed = {i for i in left if letter in fails[i]}
            before, left = left, left - removed
            for part in set(parts):
                own = {i for i in range(len(rows)) if parts[i] == part}
                gone = removed & own
                shapley[part, letter] = shapley.get((part, letter), 0) + len(gone)
                out[part, order, step] = [
                    len(left & own),
                    len(gone),
                    sum(letter in fails[i] for i in own - before),
                    sum(fails[i] == {letter} for i in own),
                    sum(labels.get(rows[i][0], (0, 0))[0] == 1 for i in gone),
                    sum(labels.get(rows[i][0], (0, 0))[1] == 1 for i in gone),
                ]
    return {key: (*counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in out.items()}


def test_audit_equals_walking_every_order(spark):
    rng = random.Random(11)
    words = ["Alpha", "beta", "gamma", "#tag", "été"] + [f"w{k}" for k in range(80)]
    texts = ODD_TEXTS + [" ".join(rng.choices(words, weights=[1, 1, 1, 0.05, 1] + [2] * 80, k=rng.choice([10, 60, 70]))) for _ in range(60)]
    texts += texts[12:20] * 3
    rows = [(k, text, rng.choice([None, "", "a", "b"])) for k, text in enumerate(texts)]
    rows += [(None, "no id", "a"), (None, "no id", "a"), (None, texts[15], "b"), (7, "another text of a repeated id", "b")]
    labels = {k: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for k in range(0, len(texts), 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({"row": F.lit(1), "fails": F.lit("x")})
    marked = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_document_filters(docs.repartition(3), marked).collect()
    expected = walk_orders(rows, labels)
    assert len(found) == len(expected) == 600 * 3
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in EFFECTS) for r in found} == expected


def test_no_documents_give_no_parts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit.audit_document_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
