"""Near duplicates, components and repeated strings against comparing everything."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from barograph.llm import components, near_duplicates, repeats
from tests.llm.rows import ODD_TEXTS, by_id, documents


def least_reachable(nodes, links):
    """The least node each node can reach."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(200, 260)] + [(3, 3)]
    links += [(rng.randint(1000, 1200), rng.randint(1000, 1200)) for _ in range(90)]
    expected = least_reachable({n for link in links for n in link}, links)
    found = by_id(components.connected_components(spark.createDataFrame(links, "a long, b long")), "id")
    assert {k: r["component"] for k, r in found.items()} == {k: v for k, v in expected.items() if k != 3}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def edited(rng, words, n):
    out = list(words)
    for _ in range(n):
        out[rng.randrange(len(out))] = f"w{rng.randrange(10**6)}"
    return " ".join(out)


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    """Texts made up around one original with many copies, besides given ones."""
    rng = random.Random(8)
    original = [f"v{rng.randrange(5000)}" for _ in range(150)]
    copies = [edited(rng, original, rng.randint(0, 6)) for _ in range(120)]
    passage = " ".join(f"p{k}" for k in range(120))
    shared = [f"{edited(rng, original[:40], 40)} {passage} {edited(rng, original[:40], 40)}" for _ in range(20)]
    given = [r["text"] for r in spark.read.parquet(f"{odd_dir}/documents.parquet").orderBy("doc_id").limit(300).collect()]
    return ODD_TEXTS + copies + shared + ["a b c d", "A b  c d", "a b c d e"] + given


@pytest.mark.parametrize("block_shingles", [4_000_000, 3_000])
def test_near_duplicates_equal_comparing_all_pairs(spark, texts, block_shingles):
    word, sets = re.compile(r"[^\x20\x09-\x0D]+"), {}
    for doc_id, text in enumerate(texts, 1):
        words = word.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        size = min(5, len(words))
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()
    links = []
    for a, x in sets.items():
        for b, y in sets.items():
            if a < b and x and y and 100 * len(x & y) >= 85 * len(x | y):
                links.append((a, b))
    expected = least_reachable(sets, links)
    found = by_id(near_duplicates.near_duplicates(documents(spark, texts), block_shingles))
    assert {k: (r["n_shingles"], r["component_id"], r["kept"]) for k, r in found.items()} == {
        k: (len(s), expected[k], expected[k] == k) for k, s in sets.items()
    }


def test_pipeline_keeps_one_of_documents_that_are_four_fifths_alike(spark):
    """Of 104 words, the last 10 or 13 differ: 90 of 110 runs are shared (82 %), or 87 of 113 (77 %)."""
    words = [f"w{k}" for k in range(104)]
    texts = [" ".join(words), " ".join(words[:94] + [f"a{k}" for k in range(10)]), " ".join(words[:91] + [f"b{k}" for k in range(13)])]
    pairs = [documents(spark, [texts[0], other]) for other in texts[1:]]
    assert [sorted(by_id(corpus_pipeline.keep_one_of_near_duplicates(spark, docs, ""))) for docs in pairs] == [[1], [1, 2]]
    assert all(r["kept"] for r in near_duplicates.near_duplicates(pairs[0]).collect())


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    a = near_duplicates._mix(rng.integers(0, 2**62, 300).astype(np.uint64))
    b = np.concatenate([a[:240], near_duplicates._mix(rng.integers(0, 2**62, 60).astype(np.uint64))])
    agree = [
        (near_duplicates.signature(near_duplicates._mix(a + np.uint64(k))) == near_duplicates.signature(near_duplicates._mix(b + np.uint64(k)))).mean()
        for k in range(60)
    ]
    assert abs(np.mean(agree) - 240 / 360) < 0.02


def repeated_bytes(raws, length):
    seen = Counter(r[i : i + length] for r in raws for i in range(len(r) - length + 1))
    covered = []
    for r in raws:
        own = np.zeros(len(r), bool)
        for i in range(len(r) - length + 1):
            if seen[r[i : i + length]] > 1:
                own[i : i + length] = True
        covered.append(own)
    return covered


def test_maximal_repeats_cover_what_repeats_and_cannot_grow():
    rng = random.Random(2)
    for _ in range(200):
        strings = [bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 40))) for _ in range(rng.randint(1, 5))]
        places, groups = repeats.maximal_repeats(strings, 6)
        covered = [np.zeros(len(s), bool) for s in strings]
        for length, first, end in groups:
            k, at = places[first]
            found = strings[k][at : at + length]
            everywhere = [(j, i) for j, s in enumerate(strings) for i in range(len(s)) if s.startswith(found, i)]
            assert sorted(places[first:end]) == everywhere and len(everywhere) > 1
            assert len({strings[j][i - 1] if i else -j - 1 for j, i in everywhere}) > 1
            assert len({strings[j][i + length] if i + length < len(strings[j]) else -j - 1 for j, i in everywhere}) > 1
            for k, at in everywhere:
                covered[k][at : at + length] = True
        assert all((a == b).all() for a, b in zip(covered, repeated_bytes(strings, 6)))


@pytest.mark.parametrize("part_blocks", [4_000, 3])
def test_removed_bytes_equal_comparing_all_strings(spark, texts, part_blocks, monkeypatch):
    monkeypatch.setattr(repeats, "PART_BLOCKS", part_blocks)
    raws = [(t or "").encode() for t in texts]
    found = by_id(repeats.remove_repeats(documents(spark, texts)))
    for doc_id, (raw, gone) in enumerate(zip(raws, repeated_bytes(raws, repeats.LENGTH)), 1):
        kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
        r = found[doc_id]
        assert (r["n_bytes"], hashlib.sha256(bytes(r["kept"])).digest()) == (len(raw), hashlib.sha256(kept).digest())
        assert sum(b - a for a, b in r["removed"]) == gone.sum()


def test_pipeline_cuts_every_shared_passage_of_51_words(spark):
    """The words are short, so the passage is far below 400 bytes; 50 shared words stay, a long string without spaces goes."""
    passage, shorter, string = (" ".join(f"p{k}" for k in range(51)), " ".join(f"s{k}" for k in range(50)), "".join(f"x{k}" for k in range(150)))
    texts = [f"start{k} {part} {k}end" for k, part in enumerate([passage, shorter, string] * 2)]
    found = by_id(corpus_pipeline.cut_repeated_passages(spark, documents(spark, texts), ""))
    left = [found[k]["text"].replace(" ", "") for k in range(1, 7)]
    assert left == [(text if k % 3 == 1 else f"start{k}{k}end").replace(" ", "") for k, text in enumerate(texts)]


def test_no_documents(spark):
    none = documents(spark, ["x"]).filter("false")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
