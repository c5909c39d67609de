"""End-to-end corpus pipeline tests: each stage consumes the previous stage's output. Toxic examples are synthetic."""

import pytest

import corpus_pipeline
from farerank.operators.frames import create_local_dataframe
from farerank.sources.storage import materialise
from tests.llm.support import (
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

QUESTION = generate_text("question", 25)
FOOTER = "\nSubscribe to our newsletter today"


def write_input_tables(spark, data_dir, docs, labels, benchmark_items):
    rows = [
        (doc_id, text, None, None, None if text is None else len(text))
        for doc_id, text in docs
    ]
    create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA).coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_dataframe(spark, labels, "doc_id bigint, toxic int").coalesce(
        1
    ).write.parquet(f"{data_dir}/labels.parquet")
    create_local_dataframe(
        spark, benchmark_items, "item_id bigint, text string"
    ).coalesce(1).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    clean_docs = [(i, generate_text(i, 60) + FOOTER) for i in range(100, 160)]
    toxic_docs = [(i, f"{generate_text(i, 60)} idiot") for i in range(200, 212)]
    injected_docs = [
        (300, f"{generate_text(300, 60)} 1d10t"),
        (301, generate_text(101, 60)),
        (302, f"{generate_text(302, 40)} {QUESTION}"),
    ]
    labels = [(i, 0) for i, _ in clean_docs] + [(i, 1) for i, _ in toxic_docs]
    docs = [*make_edge_case_rows(), *clean_docs, *toxic_docs, *injected_docs]
    data_dir = write_input_tables(
        spark, tmp_path_factory.mktemp("corpus"), docs, labels, [(1, QUESTION)]
    )
    stage_outputs = {
        "input": with_conflicting_columns(
            spark.read.parquet(f"{data_dir}/documents.parquet"), "score", "n_lines"
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = materialise(
            stage(spark, list(stage_outputs.values())[-1], data_dir), name
        )
    return stage_outputs


def ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_each_stage_removes_only_expected_documents(results):
    ids_by_stage = [ids(df) for df in results.values()]
    removed_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert removed_ids == [{*range(200, 212), 300}, set(), {2, 3, 301}, {302}, set()]


def test_all_stages_except_last_preserve_input_schema(results):
    assert all(
        df.dtypes == results["input"].dtypes for df in list(results.values())[:-1]
    )
    assert (
        results["decontamination"]
        .filter("score <> 'kept' OR n_lines <> 'kept'")
        .isEmpty()
    )


def test_line_dedup_keeps_first_occurrence_and_updates_n_chars(results):
    assert ids(results["line_dedup"].filter("text LIKE '%newsletter%'")) == {100}
    assert results["line_dedup"].filter("NOT n_chars <=> length(text)").isEmpty()


def test_last_stage_encodes_all_remaining_rows(results):
    assert (
        results["sentencepiece"].filter("round_trips").count()
        == results["decontamination"].count()
    )


def test_detects_benchmark_item_after_line_dedup_removes_one_of_its_lines(
    spark, tmp_path
):
    item = f"{generate_text('opening', 31)}\nThe.\n{generate_text('closing', 8)}"
    docs = [
        *((i, f"{generate_text(i, 30)}\nThe.") for i in range(12)),
        (12, f"{generate_text(12, 30)}\n{item}\n{generate_text(13, 30)}"),
    ]
    data_dir = write_input_tables(spark, tmp_path, docs, [], [(1, item)])
    stages = dict(corpus_pipeline.STAGES)
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    cleaned_df = materialise(stages["line_dedup"](spark, input_df, data_dir), "cleaned")
    assert "The." not in cleaned_df.filter("doc_id = 12").first().text
    assert ids(stages["decontamination"](spark, cleaned_df, data_dir)) == set(range(12))


def test_handles_empty_inputs(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [], [], []))
    assert (
        result.columns == ["doc_id", "n_tokens", "ids", "round_trips"]
        and result.isEmpty()
    )
