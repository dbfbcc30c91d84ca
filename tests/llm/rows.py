"""Small tables that the tests make up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string"

# Made up for the tests: null, empty, blank, one word, repeats, controls, combining marks and non-Latin scripts.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "word",
    "word",
    "The cat sat. The cat sat on the mat, didn't it?! 1234 été ÉTÉ é J̌\n\nThe cat sat.",
    "<|endoftext|> a<|ENDOFTEXT|>b <|im_end|>\n<|im_start|>assistant ok",
    "你好世界 İstanbul ΣΣ  non breaking\x1f control \U0001f600\U0001f600",
    "a,b;c 'tis we'll !!' x..' ½ Ⅻ " * 30,
    "long text of many words " * 3000,
]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Rows (doc_id, text) numbered from 1, spread over three partitions."""
    return spark.createDataFrame(list(enumerate(texts, 1)), DOCUMENTS).repartition(3)


def by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collected rows by their key, which must not repeat."""
    rows = df.collect()
    out = {r[key]: r for r in rows}
    assert len(out) == len(rows)
    return out
