"""Quality rules applied as a short-circuit cascade.

Every text gets a few base measures.  The rules beyond them run one after
another, and a text leaves at the first rule it breaks.  Their order comes from
a sample: rules that reject much for little time go first.  The order changes
the cost, never the verdict.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barograph.llm.frames import BATCH_ROWS, map_batches, read_text_table

SAMPLE_ROWS = 1000
WINDOW_WORDS = 5
WHITE_SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"


def _pair_ids(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Equal numbers for equal pairs."""
    return np.unique(a.astype(np.int64) * (int(b.max(initial=0)) + 1) + b, return_inverse=True)[1]


def repeated_window_words(words: list[bytes]) -> int:
    """Words inside runs of five words that the text holds twice or more, the first included."""
    n = len(words)
    if n <= WINDOW_WORDS:
        return 0
    ids: dict[bytes, int] = {}
    one = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, n)
    if len(ids) == n:
        return 0
    two = _pair_ids(one[:-1], one[1:])
    five = _pair_ids(_pair_ids(two[:-2], two[2:])[:-1], one[4:])
    repeated = np.bincount(five)[five] > 1
    covered = np.zeros(n, bool)
    for k in range(WINDOW_WORDS):
        covered[k : k + len(five)] |= repeated
    return int(covered.sum())


def base_measures(text: str | None) -> dict[str, int]:
    """Counts of words (runs of anything but white space), their characters, symbols, repeated lines and repeated words."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [x for x in text.split("\n") if x.strip(WHITE_SPACE.decode())]
    return {
        "n_words": len(words),
        "word_chars": len(text) - (len(raw) - len(raw.translate(None, WHITE_SPACE))),
        "n_symbols": len(raw) - len(raw.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_window_words(words),
    }


def fails_base(m: dict[str, int]) -> bool:
    """Under ten words, or over a fifth of them in repeated runs."""
    return m["n_words"] < 10 or 100 * m["n_repeat_words"] > 20 * m["n_words"]


def many_symbols(text: str, m: dict[str, int]) -> bool:
    """More than one symbol for ten words."""
    return 10 * m["n_symbols"] > m["n_words"]


def odd_word_length(text: str, m: dict[str, int]) -> bool:
    """Words of under 2 or over 20 characters on average."""
    return not 2 * m["n_words"] <= m["word_chars"] <= 20 * m["n_words"]


def many_repeated_lines(text: str, m: dict[str, int]) -> bool:
    """Over 30 % of the lines repeat an earlier one."""
    return 10 * m["n_dup_lines"] > 3 * (text.count("\n") + 1)


def mostly_capitals(text: str, m: dict[str, int]) -> bool:
    """Over 30 % of the letters are capitals."""
    changed = sum(a != b for a, b in zip(text, text.lower()))
    return 10 * changed > 3 * sum(map(str.isalpha, text))


def few_letters(text: str, m: dict[str, int]) -> bool:
    """Under half of the characters in words are letters."""
    return 2 * sum(map(str.isalpha, text)) < m["word_chars"]


def many_exclamations(text: str, m: dict[str, int]) -> bool:
    """More than one exclamation mark for five words."""
    return 5 * text.count("!") > m["n_words"]


Rule = Callable[[str, dict[str, int]], bool]
RULES: tuple[Rule, ...] = (many_symbols, odd_word_length, many_repeated_lines, mostly_capitals, few_letters, many_exclamations)

_TRIALS = pa.schema([("rule", pa.string()), ("rejected", pa.int64()), ("seconds", pa.float64())])


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by the texts they reject for each second they take, on a sample of about ``sample_rows`` texts.

    The texts are judged where they lie.  Spark reads partitions only until enough trials have come in.
    """

    def make():
        def time_rules(rows: dict) -> dict:
            texts = [(x or "", base_measures(x)) for x in rows["text"]]
            out = {"rule": [], "rejected": [], "seconds": []}
            for rule in rules:
                start = time.perf_counter()
                out["rejected"].append(sum(rule(x, m) for x, m in texts if m["n_words"]))
                out["seconds"].append(time.perf_counter() - start)
                out["rule"].append(rule.__name__)
            return out

        return time_rules

    trials = map_batches(docs.select("text").sample(0.2, seed=7), make, _TRIALS)
    rejected, seconds = Counter(), Counter()
    for r in trials.limit(-(-sample_rows // BATCH_ROWS) * len(rules)).collect():
        rejected[r["rule"]] += r["rejected"]
        seconds[r["rule"]] += r["seconds"]
    return sorted(rules, key=lambda rule: -rejected[rule.__name__] / max(seconds[rule.__name__], 1e-9))


_MEASURED = pa.schema(
    [("doc_id", pa.int64())]
    + [(c, pa.int64()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [("base_failed", pa.bool_()), ("kept", pa.bool_()), ("broken_rule", pa.string())]
)


def apply_rules(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Measure each document (doc_id, text), and keep it if it passes the base rule and the cascade.

    ``broken_rule`` names the first rule broken, null if none.  A null text has no words and fails the base rule.
    """
    ordered = rules if rules is not None else order_rules(docs)

    def make():
        def judge(rows: dict) -> dict:
            out = {name: [] for name in _MEASURED.names}
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                m = base_measures(text)
                failed = fails_base(m)
                broken = "fails_base" if failed else next((r.__name__ for r in ordered if r(text, m)), None)
                row = {"doc_id": doc_id, **m, "base_failed": failed, "kept": broken is None, "broken_rule": broken}
                for name, value in row.items():
                    out[name].append(value)
            return out

        return judge

    return map_batches(docs.select("doc_id", "text"), make, _MEASURED)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules applied to all documents."""
    return apply_rules(read_text_table(spark, data_dir, "documents", "doc_id", "text"))
