"""Toxicity scoring for a corpus, using a model fitted on a bounded sample of labelled documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldlane.llm.frames import (
    DOCUMENT_KEY,
    Batches,
    doc_id,
    document_key,
    limit_arrow_batch_size,
    release_memory_after,
    checkpoint_and_cleanup,
    sanitized_text,
)
from coldlane.llm.string_kernel import KernelMachine
from coldlane.llm.toxicity_model import NUM_LANDMARKS, Scorer, ToxicityModel, fit_model

THRESHOLD = 0.5

# Per-class limits on the size of the training sample.
MAX_TEXTS = 4000
MAX_BYTES = 6_000_000

_SAMPLE_ORDER = ["text_hash", "doc_order"]
_MODEL_SCHEMA = (
    "features array<long>, weights array<double>, bias double, slopes array<double>"
)


def training_sample(
    documents: DataFrame,
    labels: DataFrame,
    max_texts: int = MAX_TEXTS,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Return a stratified sample with `DOCUMENT_KEY`, `text`, `toxic` and `class_size`.

    Whole texts are taken from each class in hash order, up to `max_texts` or `max_bytes`.
    `class_size` is the size of the class before sampling. Null labels, null ids and empty texts
    are excluded, and a document with conflicting labels is treated as toxic.
    """
    doc_labels = labels.where(F.isnotnull("toxic") & F.isnotnull("doc_id")).groupBy(
        doc_id()
    )
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    texts = documents.select(*document_key(), doc_id(), sanitized_text())
    sizes = texts.select(
        *DOCUMENT_KEY, "doc_id", F.octet_length("text").alias("bytes")
    ).distinct()
    labelled = checkpoint_and_cleanup(
        sizes.where(F.col("bytes").between(1, max_bytes)).join(doc_labels, "doc_id")
    )
    toxic, clean = (
        labelled.where(condition).orderBy(*_SAMPLE_ORDER)
        for condition in ("toxic", "NOT toxic")
    )
    candidates = toxic.limit(max_texts).union(clean.limit(max_texts))
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy("toxic").orderBy(*_SAMPLE_ORDER)
    )
    sample = candidates.withColumn("so_far", cumulative_bytes).where(
        F.col("so_far") <= max_bytes
    )
    sampled_texts = texts.join(
        F.broadcast(sample.select(*DOCUMENT_KEY, "toxic")), DOCUMENT_KEY
    ).dropDuplicates(DOCUMENT_KEY)
    sizes = labelled.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    return sampled_texts.withColumn(
        "class_size", F.when(F.col("toxic"), sizes[0]).otherwise(sizes[1])
    )


def _fit_sample(batches: Batches, landmarks: int) -> Batches:
    """Fit a model and yield its parameters as one row, or nothing if no model can be fitted."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    toxic, clean = (
        [row for row in rows if row["toxic"] == label] for label in (True, False)
    )
    if not (toxic and clean):
        return
    clean_weight = (clean[0]["class_size"] / len(clean)) / (
        toxic[0]["class_size"] / len(toxic)
    )
    model = fit_model(
        ((row["text"], row["toxic"]) for row in rows), clean_weight, landmarks
    )
    if model.machine:
        params = model.machine._asdict() | {"slopes": model.slopes}
        yield pa.record_batch(
            {name: [value.tolist()] for name, value in params.items()}
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_texts: int = MAX_TEXTS,
    max_bytes: int = MAX_BYTES,
    landmarks: int = NUM_LANDMARKS,
) -> ToxicityModel:
    """Fit a model on the sentences of the documents labelled in `labels` (`doc_id`, `toxic`).

    Training runs in a single task on the bounded `training_sample`. Only the model parameters
    are collected to the driver.
    """
    sample = training_sample(documents, labels, max_texts, max_bytes)
    sorted_sample = sample.repartition(1).sortWithinPartitions(*_SAMPLE_ORDER)
    model_rows = sorted_sample.mapInArrow(
        lambda batches: release_memory_after(_fit_sample(batches, landmarks)),
        _MODEL_SCHEMA,
    ).collect()
    if not model_rows:
        return ToxicityModel()
    *svm_params, coefficients = map(np.array, model_rows[0])
    return ToxicityModel(KernelMachine(*svm_params), coefficients)


def _score(documents: DataFrame, model: ToxicityModel) -> Column:
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return release_memory_after(map(pa.array, map(Scorer(model), batches)))

    limit_arrow_batch_size(documents.sparkSession)
    return F.arrow_udf(score_batches, "double")(sanitized_text())


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 and a `predicted` label, without a shuffle.

    The score depends only on the full text, so duplicates get the same score. Null, empty and
    blank texts score 0. Other columns are preserved.
    """
    scored = documents.withColumn("score", _score(documents, model))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return documents.where(_score(documents, model) < THRESHOLD)
