import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from revtide.llm.queries import read_table, toxicity_scores
from revtide.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    generate_text,
)
from tests.support import make_df

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_held_out_recall_and_false_positive_rate(spark, sample_data):
    source_dir = str(sample_data / "sf0.1")
    scores_df = toxicity_scores(spark, source_dir).filter("held_out")
    labeled_scores = scores_df.join(
        read_table(spark, source_dir, "labels"), "doc_id"
    ).toArrow()
    toxic, predicted = (
        labeled_scores[name].to_numpy() == 1 for name in ("toxic", "predicted")
    )
    assert predicted[toxic].mean() > 0.85 and predicted[~toxic].mean() < 0.005


def test_scores_ignore_held_out_labels_and_extra_columns(
    spark, sample_source, tmp_path
):
    baseline_df = toxicity_scores(spark, sample_source)
    labels_df = read_table(spark, sample_source, "labels").join(
        baseline_df.select("doc_id", "held_out"), "doc_id"
    )
    flipped_labels_df = labels_df.withColumn(
        "toxic", F.expr("IF(held_out, 1 - toxic, toxic)")
    )
    docs_df = read_table(spark, sample_source, "documents").select("doc_id", "text")
    pq.write_table(flipped_labels_df.toArrow(), tmp_path / "labels.parquet")
    pq.write_table(docs_df.toArrow(), tmp_path / "documents.parquet")
    assert collect_column_by_id(
        toxicity_scores(spark, str(tmp_path)), "score"
    ) == collect_column_by_id(baseline_df, "score")


def test_detects_unseen_word_variants_and_handles_edge_cases(spark):
    # "Zorblax" is an insult made up for this test.
    texts = [
        generate_text(60, n) + " zorblax" * 2 * (n % 5 == 0) for n in range(200)
    ] + EDGE_CASE_TEXTS
    labels = [(n, int(n < 200 and n % 5 == 0)) for n in range(len(texts))]
    labels += [(None, 1), (1, None), (0, 0), (2, 0), (999, 1)]
    docs_df = documents(spark, texts)
    model = train_toxicity(docs_df.union(docs_df), make_df(spark, LABEL_SCHEMA, labels))
    test_texts = [
        f"{generate_text(40, 777)} ZORBLAXES! (Zorblaxy)",
        generate_text(40, 777),
        generate_text(90_000),
        *EDGE_CASE_TEXTS,
    ]
    scored = (
        score_toxicity(documents(spark, test_texts), model).toArrow().sort_by("doc_id")
    )
    assert scored["predicted"].to_pylist() == [1] + [0] * (len(test_texts) - 1)
    assert np.all(np.abs(scored["score"].to_numpy() - 0.5) <= 0.5)


@pytest.mark.parametrize("labels, score", [([], 0.25), ([(0, 0), (1, 0)], 0.125)])
def test_scores_equal_prior_without_positive_labels(spark, labels, score):
    docs_df = documents(spark, ["some words", None])
    model = train_toxicity(docs_df, make_df(spark, LABEL_SCHEMA, labels))
    assert collect_column_by_id(
        score_toxicity(docs_df, model), "score"
    ) == pytest.approx([score, score])
