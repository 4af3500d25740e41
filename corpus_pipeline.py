"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the previous stage's full output. All but the
last return the columns of `docs`. A stage that edits text recomputes `n_chars` and drops any
document its edits leave blank. Text that is already null or blank passes through every stage and
is packed as is, and empty input gives empty output. The third stage deduplicates identical rows.

    spark-submit corpus_pipeline.py <folder of tables> <output folder>
"""

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldlane.llm.corpus import read_documents, read_labels
from coldlane.llm.line_templates import drop_recurring_lines
from coldlane.llm.near_duplicates import drop_near_duplicates
from coldlane.llm.packing import split_into_pieces, pack_pieces
from coldlane.llm.repeats import remove_repeats
from coldlane.llm.toxicity import drop_toxic, fit_toxicity
from coldlane.session import build_session, work_folder


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting the rest in a struct to avoid clashes with operator columns."""
    return docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )


def _unpack_extra_columns(
    edited: DataFrame, docs: DataFrame, is_changed: Column
) -> DataFrame:
    has_words = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    # Filter with a generator: a plain filter would be pushed down and evaluate the edit again.
    filtered = edited.select(
        "others", F.explode(F.when(~is_changed | has_words, F.array("text")))
    )
    updated_columns = {"text": F.col("col"), "n_chars": F.length("col").cast("long")}
    return filtered.select(
        *(
            updated_columns.get(name, filtered.others[name]).alias(name)
            for name in docs.columns
        )
    )


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop all documents it flags."""
    return drop_toxic(docs, fit_toxicity(docs, read_labels(spark, sf_dir)))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lines of each recurring template from all but the first document that has it."""
    edited = drop_recurring_lines(_pack_extra_columns(docs), keep_first=True)
    return _unpack_extra_columns(edited, docs, F.size("dropped_lines") > 0)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 100 bytes or more, keeping the first occurrence."""
    return _unpack_extra_columns(
        remove_repeats(_pack_extra_columns(docs)), docs, F.size("spans") > 0
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the pieces, with their `ids`, into 2,048-token sequences."""
    return pack_pieces(split_into_pieces(docs)).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_per_group),
    ("suffix_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, writing each stage's output to the shared work folder."""
    docs = read_documents(spark, sf_dir)
    staging_dir = work_folder(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(build_session(), tables).write.parquet(output)
