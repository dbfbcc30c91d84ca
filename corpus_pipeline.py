"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept,
and the folder with the other tables.  All but the last return rows with the
columns they got.  ``run`` writes what each stage returns as Parquet under the shared
folder and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.llm.contamination import contamination_report
from barograph.llm.frames import first_of_each_id, read_text_table, stage
from barograph.llm.near_duplicates import near_duplicates
from barograph.llm.packing import pack_documents
from barograph.llm.quality import score_quality
from barograph.llm.repeats import remove_repeats
from barograph.sources.tables import table_path

ALIKE_PERCENT = 80
PASSAGE_WORDS = 51


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.  A repeated id goes if any of its rows is rejected; rows without one stay."""
    judged = score_quality(docs, read_text_table(spark, data_dir, "labels", "doc_id", "quality"))
    return docs.join(judged.filter("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near duplicates, alike by four fifths or more.

    Of rows with one doc_id the first stays; rows without an id all stay.
    """
    docs = first_of_each_id(docs)
    others = near_duplicates(docs.filter("doc_id IS NOT NULL"), least=ALIKE_PERCENT).filter("not kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of over 50 words, or long strings, that stand elsewhere too; a character cut in two goes whole.

    Of rows with one doc_id the first stays; texts without an id are compared but stay as they are.
    """
    cut = remove_repeats(first_of_each_id(docs), least_words=PASSAGE_WORDS)
    length = F.when(F.size("removed") > 0, F.char_length("kept_text").cast("long"))
    columns = {c: F.col("other")[c] for c in docs.columns if c != "text"} | {"text": F.col("kept_text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.coalesce(length, columns["n_chars"])
    return cut.select(*[columns[c].alias(c) for c in docs.columns])


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that benchmark passages don't contaminate."""
    found = contamination_report(docs, read_text_table(spark, data_dir, "benchmark", "item_id", "text"))
    return docs.join(found.filter("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids and their places in training sequences."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated_documents),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
