"""Tests for toxicity features on handwritten texts and for scores on held-out labels. The insults are synthetic."""

import random
import zlib

import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_df, make_docs, generate_text
from tests.support import assert_rows_equal
from wearwatch.llm import queries
from wearwatch.llm.blocks import TextBlock
from wearwatch.llm.toxicity import fit_toxicity_model, score_toxicity
from wearwatch.llm.toxicity_features import FEATURES, extract_features


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus where every fifth document has a few inflections of an insult that is in no word list."""
    rng, texts = random.Random(1), []
    for doc_id in range(400):
        words = generate_text(doc_id).split()
        for _ in range(3 if doc_id % 5 == 0 else 0):
            words[rng.randrange(len(words))] = "grok" + generate_text(rng.random(), 1)
        texts.append(" ".join(words))
    return make_docs(spark, texts)


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = make_df(
        spark, [(n, int(n % 5 == 0)) for n in range(300)], "doc_id long, toxic int"
    )
    return fit_toxicity_model(corpus, labels, trees=5)


def test_extracts_expected_features():
    texts = ["You 1d10t!!", "STOP sooo loud", "you", "«Grokish» one two toi", ""]
    rows = [
        dict(zip(FEATURES, row, strict=True))
        for row in extract_features(TextBlock(pa.array(texts)), {"grok": 9.0})
    ]
    expected = [
        {"insult_density": 0.5, "second_person_proximity": 1, "exclamation_rate": 1},
        {
            "capital_rate": 1 / 3,
            "shouted_word_rate": 1 / 3,
            "stretch_rate": 1 / 3,
            "abuse_count": 0,
        },
        {"second_person_density": 1, "second_person_proximity": 0},
        {
            "learnt_density_8": 0.25,
            "learnt_density_16": 0,
            "strongest_evidence": 9,
            "second_person_proximity": 1 / 3,
        },
        dict.fromkeys(FEATURES, 0),
    ]
    for row, expected_features in zip(rows, expected, strict=True):
        assert {name: row[name] for name in expected_features} == pytest.approx(
            expected_features
        )


def test_learns_unknown_insult_from_stem(corpus, model):
    assert "grok" in model.lexicon
    held_out_df = score_toxicity(corpus.where("doc_id >= 300"), model).selectExpr(
        "doc_id", "toxicity >= 0.5"
    )
    assert_rows_equal(held_out_df, [(n, n % 5 == 0) for n in range(300, 400)])


def test_toxicity_query_is_accurate_and_calibrated_on_held_out_labels(
    spark, sample_dir
):
    scored_pdf = (
        queries.toxicity(spark, sample_dir)
        .join(queries.read(spark, sample_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert scored_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored_pdf.doc_id
    ]
    assert (scored_pdf.predicted == (scored_pdf.score >= 0.5)).all()
    test_pdf = scored_pdf[scored_pdf.held_out]
    assert (test_pdf.predicted == test_pdf.toxic).mean() > 0.95 and (
        (test_pdf.score - test_pdf.toxic) ** 2
    ).mean() < 0.04


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, odd_labels, model):
    scored_df = score_toxicity(odd_docs, model)
    assert scored_df.columns == odd_docs.columns
    rows = scored_df.select("doc_id", "text", "toxicity", "features").collect()
    assert_rows_equal((row[:2] for row in rows), EDGE_CASE_ROWS)
    assert all(0 <= row.toxicity < 0.5 and row.features == "mine" for row in rows)
    assert len({row.toxicity for row in rows if not row.text}) == 1
    assert score_toxicity(no_docs, model).collect() == []
    for docs in (odd_docs, no_docs):
        untrained_scores_df = score_toxicity(docs, fit_toxicity_model(docs, odd_labels))
        assert untrained_scores_df.where("toxicity = 0").count() == docs.count()
