"""Tests for the pipeline on a corpus with one injected case per stage. The credential is fake."""

import shutil

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    digest,
    make_df,
    generate_text,
)
from tests.support import Stop, assert_rows_equal
from wearwatch.errors import UsageError
from wearwatch.llm.__main__ import main
from wearwatch.sources import scratch

LEAKED_TEXT = generate_text("benchmark", 20)
INJECTED_DOCS = {
    100: "too short",
    101: generate_text(101).upper().replace(" ", "!! "),
    102: generate_text(0),
    103: generate_text(0) + " more",
    104: f"{generate_text(104)} {LEAKED_TEXT}",
    105: f"{generate_text(105)} password=madeUpValue1",
    106: None,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("corpus")
    texts = {
        n: generate_text(n).upper().replace(" ", "!! ") if n % 2 else generate_text(n)
        for n in range(60)
    } | INJECTED_DOCS
    rows = [
        (doc_id, text, "xx", "test", len(text or "")) for doc_id, text in texts.items()
    ]
    tables = {
        "documents": make_df(
            spark,
            rows,
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        "labels": make_df(
            spark, [(n, 1 - n % 2) for n in range(10, 60)], "doc_id long, quality int"
        ),
        "benchmark": make_df(spark, [(1, LEAKED_TEXT)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_applies_all_stages_despite_repeated_executor_loss(
    spark, folder, lose_executors, monkeypatch
):
    original_file_count = scratch.fitting_file_count

    def count_files_then_lose_executors(df) -> int:
        count = original_file_count(df)
        lose_executors()
        return count

    monkeypatch.setattr(scratch, "fitting_file_count", count_files_then_lose_executors)
    result = corpus_pipeline.run(spark, folder)
    expected_texts = {n: generate_text(n) for n in range(0, 60, 2)} | {
        105: f"{generate_text(105)} [SECRET]"
    }
    expected = [
        (doc_id, text, len(text), digest([text]), True)
        for doc_id, text in expected_texts.items()
    ]
    select_exprs = [
        "doc_id",
        "text",
        "n_chars",
        "decoded_sha256",
        "n_tokens = size(token_ids)",
    ]
    assert_rows_equal(result.selectExpr(*select_exprs), expected)


def test_interrupted_run_resumes_unless_input_changed(
    spark, folder, tmp_path, monkeypatch
):
    input_dir = str(shutil.copytree(folder, tmp_path / "data"))
    work_dir = str(tmp_path / "work")
    executed = []
    failing = {2}

    def make_filter_stage(index: int):
        def stage_fn(_spark, docs, _folder):
            executed.append(index)
            if index in failing:
                raise Stop
            return docs.where(f"doc_id != {index}")

        return f"without_{index}", stage_fn

    def run_and_get_executed_stages(output: str) -> list[int]:
        executed.clear()
        result = corpus_pipeline.run(spark, input_dir, str(tmp_path / output), work_dir)
        assert_rows_equal(
            result.select("doc_id"),
            [(doc_id,) for doc_id in [*range(4, 60), *INJECTED_DOCS]],
        )
        return executed

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_filter_stage(index) for index in range(4)]
    )
    with pytest.raises(Stop):
        run_and_get_executed_stages("first")
    failing.clear()
    assert run_and_get_executed_stages("first") == [2, 3]
    with pytest.raises(UsageError, match="exists already"):
        run_and_get_executed_stages("first")
    assert executed == []
    make_df(spark, [(2, generate_text(2))], "item_id long, text string").write.parquet(
        f"{input_dir}/benchmark.parquet", "append"
    )
    assert run_and_get_executed_stages("second") == [0, 1, 2, 3]


# The first stage drops the seven texts under 50 words and the uppercase one; the second drops a duplicate row.
@pytest.mark.parametrize(
    ("stage", "dropped"),
    list(zip(corpus_pipeline.STAGES, [8, 1, 0, 0, 0], strict=True)),
)
def test_stage_handles_edge_cases_and_empty_input(
    spark, folder, odd_docs, no_docs, stage, dropped
):
    _, stage_fn = stage
    result = stage_fn(spark, odd_docs, folder)
    passthrough_cols = [
        f"`{name}`" for name in CONFLICTING_COLUMNS if name != "token_ids"
    ]
    assert_rows_equal(
        result.select(*passthrough_cols),
        [("mine",) * len(passthrough_cols)] * (len(EDGE_CASE_ROWS) - dropped),
    )
    assert result.dtypes == odd_docs.dtypes or stage == corpus_pipeline.STAGES[-1]
    assert stage_fn(spark, no_docs, folder).collect() == []


def test_cli_writes_query_result(spark, folder, out):
    main(["secrets", f"--data={folder}", f"--output={out}"])
    assert_rows_equal(
        spark.read.parquet(out).where("n_assign > 0").select("doc_id"), [(105,)]
    )
