"""End-to-end pipeline: build the matrix, train the decision tree and score the requests."""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.jobs.matrix import DEFAULT_OPTIONS, MatrixOptions, build_matrix
from wearwatch.jobs.scoring import answer_requests
from wearwatch.jobs.training import train_and_evaluate
from wearwatch.sources.commits import CommitLog
from wearwatch.sources.matrix_csv import MatrixCsv
from wearwatch.sources.outputs import UNVERSIONED_PREFIX, read_table
from wearwatch.sources.tables import FleetSources, Source


def run_all(
    spark: SparkSession,
    sources: FleetSources,
    requests: Source,
    output: str,
    options: MatrixOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Run the three pipeline stages in order and return the scored requests.

    Stages share data only through their outputs under ``output``: ``matrix``, then ``model`` and ``report``,
    then ``answers``. Completed stages are recorded in ``progress``. After an interrupted run, the next call resumes
    at the first incomplete stage; after a complete run, it starts from the beginning.
    """
    matrix_path, model_path, answers_path = (
        f"{output}/{name}" for name in ("matrix", "model", "answers")
    )
    means_path = f"{matrix_path}/daily_means"
    stages = {
        "matrix": lambda: build_matrix(spark, sources, matrix_path, options),
        "model": lambda: train_and_evaluate(
            spark, MatrixCsv(f"{matrix_path}/csv"), model_path, f"{output}/report"
        ),
        "answers": lambda: answer_requests(
            spark, requests, sources, model_path, answers_path, daily_means=means_path
        ),
    }
    progress_log = CommitLog(
        spark, f"{output.removeprefix(UNVERSIONED_PREFIX)}/progress"
    )
    remaining_stages = progress_log.entry.get("remaining") or list(stages)
    for position, stage in enumerate(remaining_stages, start=1):
        stages[stage]()
        progress_log.commit([], finished=stage, remaining=remaining_stages[position:])
    return read_table(spark, answers_path)
