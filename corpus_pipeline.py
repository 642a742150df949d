"""From raw documents to a tokenized training corpus, in five stages.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame, which is
written and read back before the next stage starts. All stages but the last
return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearpanel.llm import bpe, contamination, near_duplicates, repeats, toxicity
from yearpanel.llm.storage import saved, shared_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages that earlier documents already have."""
    return repeats.without_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that hold passages of the benchmark."""
    return contamination.without_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each remaining text, and the text they decode to."""
    tokens = bpe.encode_texts(docs, bpe.load_vocabulary(), keep=["doc_id"])
    return tokens.select("doc_id", "tokens.ids", "tokens.text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark contamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs, folder = spark.read.parquet(f"{source_dir}/documents.parquet"), shared_folder(spark)
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, source_dir), folder)
    return docs
