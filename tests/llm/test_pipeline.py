"""Test the pipeline end to end on a corpus with one injected test case per stage.

The insult used here is a made-up nonsense word.
"""

import numpy as np
import pytest
from pyspark import TaskContext

import corpus_pipeline
from coldlane.llm.corpus import read_documents
from tests.compare import records, tuples
from tests.llm.corpora import (
    create_documents_df,
    edited,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

PASSAGE = generate_text(1000, 60)
TOXIC_DOC_IDS = range(100, 130)


def make_test_texts() -> dict[int, str]:
    texts = {doc_id: generate_text(doc_id, 120) for doc_id in range(20, 130)}
    for doc_id in TOXIC_DOC_IDS:
        texts[doc_id] += " gloopwit. Gloopwit!"
    for doc_id in range(20, 40):
        texts[
            doc_id
        ] += f"\nPage {doc_id} of our site was written by {generate_text(-doc_id, 1)} for you"
    texts[41], texts[42] = texts[40], edited(texts[40], 0, 1)
    texts[50], texts[51] = f"{texts[50]} <{PASSAGE}>", f"{texts[51]} ({PASSAGE})"
    texts[52] = PASSAGE
    return texts


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return each stage's saved output from a run where every corpus read task fails once."""

    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("stopped by the test")

    work_dir = tmp_path_factory.mktemp("planted")
    documents_df = with_conflicting_columns(
        create_documents_df(spark, [*make_test_texts().items(), *edge_case_rows()])
    )
    documents_df.write.parquet(f"{work_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(60, 120)]
    spark.createDataFrame(labels, ["doc_id", "toxic"]).write.parquet(
        f"{work_dir}/labels.parquet"
    )
    source_df = read_documents(spark, work_dir)
    flaky_df = source_df.mapInArrow(fail_at_end_of_first_attempt, source_df.schema)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "read_documents", lambda *_: flaky_df)
        patch.setattr(corpus_pipeline, "work_folder", lambda _: work_dir)
        corpus_pipeline.run(spark, str(work_dir))
    return {
        name: spark.read.parquet(f"{work_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES
    }


def planted(df) -> dict[int, str]:
    return dict(tuples(df.where("doc_id BETWEEN 20 AND 130"), "doc_id", "text"))


def test_each_stage_changes_only_targeted_documents(stages):
    expected = {
        doc_id: text
        for doc_id, text in make_test_texts().items()
        if doc_id not in TOXIC_DOC_IDS
    }
    assert planted(stages["toxicity"]) == expected
    expected |= {doc_id: generate_text(doc_id, 120) for doc_id in range(21, 40)}
    assert planted(stages["line_dedup"]) == expected
    del expected[41], expected[42]
    assert planted(stages["near_dedup"]) == expected
    del expected[52]
    assert planted(stages["suffix_dedup"]) == expected | {
        51: f"{generate_text(51, 120)} ()"
    }


def test_all_stages_except_last_preserve_input_schema(spark, stages):
    expected = with_conflicting_columns(create_documents_df(spark, [])).dtypes
    for stage_df in list(stages.values())[:-1]:
        assert stage_df.dtypes == expected
        assert set(tuples(stage_df, "spans", "others")) == {("own spans", "own others")}
    assert (
        stages["suffix_dedup"].where("n_chars IS DISTINCT FROM length(text)").isEmpty()
    )


def test_preserves_null_and_blank_texts_and_deduplicates_rows(stages):
    retained_ids = [doc_id for (doc_id,) in tuples(stages["suffix_dedup"], "doc_id")]
    assert [retained_ids.count(doc_id) for doc_id in (1, 2, 3, 6, 7, None)] == [
        1,
        1,
        1,
        1,
        2,
        2,
    ]


def test_packed_ids_decode_to_last_text_stage_output(stages, tokenizer):
    pieces = records(stages["packing"].where("doc_id BETWEEN 20 AND 130"))
    ids_by_doc = {
        piece["doc_id"]: np.frombuffer(piece["ids"], "<u4").tolist() for piece in pieces
    }
    texts = {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()}
    assert texts == planted(stages["suffix_dedup"])


def test_empty_corpus_produces_no_pieces(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
