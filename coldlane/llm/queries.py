"""Named queries that each apply one operator to the full `documents` table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldlane.llm.bpe import decode_ids, encode_texts
from coldlane.llm.corpus import read_documents, read_labels
from coldlane.llm.licenses import scan_licenses
from coldlane.llm.line_templates import drop_recurring_lines
from coldlane.llm.near_duplicates import near_duplicate_groups
from coldlane.llm.packing import split_into_pieces, pack_pieces
from coldlane.llm.quality import COUNT_COLUMNS, evaluate_quality
from coldlane.llm.repeats import remove_repeats
from coldlane.llm.shingles import SimilarityConfig
from coldlane.llm.token_store import read_token_store, write_token_store
from coldlane.llm.toxicity import fit_toxicity, score_toxicity
from coldlane.session import work_folder


def _ids_crc32() -> Column:
    return F.crc32("ids").alias("ids_crc32")


def template_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines whose template recurs across the corpus."""
    cleaned = drop_recurring_lines(read_documents(spark, data_dir))
    n_dropped = F.size("dropped_lines").cast("long").alias("n_dropped")
    return cleaned.select("doc_id", "n_lines", n_dropped, "text")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 100+ bytes; report each document's counts and output hash."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licenses and match positions for the four base families."""
    base_detections = F.col("base_detections")
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections["start"]).cast("long").alias("first_word"),
        F.array_max(base_detections["start"]).cast("long").alias("last_word"),
        F.array_join(
            F.sort_array(F.array_distinct(base_detections["label"])), ","
        ).alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 85% Jaccard similarity of five-word shingles."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(min_percent=85)
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts and whether it passes its language and source thresholds."""
    evaluated = evaluate_quality(read_documents(spark, data_dir))
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", failed_rules
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% `held_out` labels."""
    documents = read_documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = fit_toxicity(documents, read_labels(spark, data_dir).where(~is_held_out))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    decoded = decode_ids(encode_texts(read_documents(spark, data_dir)))
    decimal_ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(decimal_ids, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    pieces = split_into_pieces(read_documents(spark, data_dir))
    return pack_pieces(
        pieces.select("doc_id", "start", "length", _ids_crc32(), "doc_tokens")
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a grammar-compressed token store and read back each document's offset and checksum."""
    store_path = work_folder(spark)
    write_token_store(read_documents(spark, data_dir), store_path)
    return read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", _ids_crc32()
    )
