"""From raw documents to packed training sequences.

Each stage takes the session, the documents that its predecessor kept and the
folder of the other tables, and returns the documents it keeps with the same
columns. The last stage returns the packed pieces.

    from corpus_pipeline import run
    run(spark, "/data/tables")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import exact_dedup, packing, quality, repeated_text, shingle_join
from tidewater.llm.tables import written
from tidewater.session import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that resampling towards good texts rejects."""
    examples = quality.good_documents(read_table(spark, tables_dir, "labels"))
    return docs.join(quality.resample(docs, examples).where("sampled").select("doc_id"), "doc_id", "left_semi")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with equal text."""
    return docs.join(exact_dedup.exact_groups(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 per cent of its five-word shingles."""
    first = shingle_join.linked_groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut strings of 200 bytes or more that occur in more than one place."""
    kept = repeated_text.without_repeats(docs).select(
        "doc_id", repeated_text.whole_characters("kept").alias("text"))
    size = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return docs.drop("text").join(kept, "doc_id").withColumn("n_chars", size).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs, packing.default_vocabulary())


STAGES = [
    ("quality", keep_good_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to what the last one wrote."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
