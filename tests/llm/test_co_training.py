"""Tests for co-training, using a corpus with complementary views and held-out labels."""

from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_ROWS, make_df, generate_text
from tests.support import assert_rows_equal
from wearwatch.llm import queries
from wearwatch.llm.co_training import CoTrainingConfig, classify_quality

PAGES_SCHEMA = "doc_id long, url string, title string"


def test_views_learn_unlabelled_patterns_from_each_other(spark):
    # Only the first two types are labelled. The others are synthetic spam sharing just one view with the labelled spam.
    doc_types = [
        ("library", str),
        ("farm", str.upper),
        ("new farm", str.upper),
        ("farm", str.title),
    ]
    rows = [
        (n, doc_types[n % 4][1](generate_text(n)), doc_types[n % 4][0])
        for n in range(1200)
    ]
    docs = make_df(spark, rows, "doc_id long, text string, source string")
    labels = make_df(
        spark,
        [(n, 1 - n % 4) for n in range(400) if n % 4 < 2],
        "doc_id long, quality int",
    )

    def compute_mean_scores(exchanges: int):
        result = classify_quality(
            docs,
            labels,
            fields=["source"],
            schedule=CoTrainingConfig(exchanges=exchanges),
        ).toPandas()
        return result.groupby(result.doc_id % 4).mean()

    baseline = compute_mean_scores(0)
    co_trained = compute_mean_scores(2)
    assert baseline.metadata_score[2] > 0.3 and co_trained.metadata_score[2] < 0.05
    assert baseline.content_score[3] > 0.3 and co_trained.content_score[3] < 0.05
    assert co_trained.kept.tolist() == [1, 0, 0, 0]


def test_query_beats_majority_class_baseline_on_held_out_labels(
    spark, sample_dir, sample_texts
):
    scored_df = queries.quality_classifier(spark, sample_dir)
    assert scored_df.count() == len(sample_texts)
    held_out = (
        scored_df.where("held_out")
        .join(queries.read(spark, sample_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert (held_out.kept == held_out.quality).mean() > max(
        0.9, held_out.quality.mean() + 0.05
    )
    assert held_out.kept[held_out.quality == 1].mean() > 0.97


def test_uses_url_host_as_metadata_feature(spark):
    docs = make_df(spark, [(n, generate_text(0)) for n in range(200)])
    hosts = ["bets.example", "news.example"]
    pages = make_df(
        spark,
        [(n, f"https://{hosts[n % 2]}/{n}", "Title") for n in range(200)],
        PAGES_SCHEMA,
    )
    labels = make_df(
        spark, [(n, n % 2) for n in range(100)], "doc_id long, quality int"
    )
    result = classify_quality(
        docs, labels, pages, fields=[], schedule=CoTrainingConfig(exchanges=1)
    )
    assert_rows_equal(
        result.select("doc_id", "kept"), [(n, n % 2 == 1) for n in range(200)]
    )


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs, odd_labels):
    edge_case_pages = [
        (None, None, None),
        (1, None, None),
        (6, "not a url", ""),
        (6, "http://a.example", "A"),
    ]
    pages = make_df(spark, edge_case_pages, PAGES_SCHEMA)
    result = classify_quality(
        odd_docs.withColumn("source", lit(None)), odd_labels, pages, fields=["source"]
    )
    assert_rows_equal(
        result, [(doc_id, 0.5, 0.5, 0.5, True) for doc_id, _ in EDGE_CASE_ROWS]
    )
    assert classify_quality(no_docs, odd_labels, pages, fields=[]).collect() == []
