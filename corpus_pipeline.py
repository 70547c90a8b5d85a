"""From raw documents to token ids: the stages of the training-text pipeline.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again before the next one starts. ``docs`` needs
doc_id and text; other columns pass through, whatever their names. Repeated
rows count as copies of each other, and an empty table gives an empty one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewise.llm.benchmark_search import contaminated, mark_benchmark_words
from hirewise.llm.byte_pair_encoding import round_trip
from hirewise.llm.quality import score_quality
from hirewise.llm.repeated_passages import remove_repeated_passages
from hirewise.llm.simhash_dedup import one_of_each_group
from hirewise.operators.lineage import cut_lineage


def packed(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all other columns in ``_others``, so that no result takes the place of one."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select("doc_id", "text", F.struct(*others).alias("_others"))


def unpacked(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*("text" if c == "text" else F.col("_others").getField(c).alias(c) for c in columns))


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; a null or empty text is not kept."""
    return unpacked(score_quality(packed(docs)).where("keep"), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate component; texts without words are copies of each other."""
    return unpacked(one_of_each_group(packed(docs)), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that occur elsewhere; untouched texts keep their white space, and null stays null."""
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    cut = unpacked(remove_repeated_passages(packed(docs)).withColumn("text", text), docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat little or nothing of the benchmark; one without words repeats nothing."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return unpacked(mark_benchmark_words(packed(docs), benchmark).where(~contaminated()), docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with ``ids``, their token ids, ``n_tokens``, and as ``text`` what the ids decode to.

    A null or empty text has no ids and decodes to the empty text. Columns of those names are replaced.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    others = [c for c in docs.columns if c not in ("ids", "n_tokens", "text")]
    return round_trip(packed(docs), ranks, keep_text=False, keep_codec=False).select(
        *(F.col("_others").getField(c).alias(c) for c in others),
        "ids", F.size("ids").alias("n_tokens"), F.decode("decoded", "UTF-8").alias("text"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicate removal", drop_near_copies),
    ("repeated-passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
