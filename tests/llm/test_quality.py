from zlib import crc32

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpus import create_documents_df, collect_sorted_tuples
from tests.support import sample_data_dir
from tillwise.llm import quality
from tillwise.llm.jobs import quality_scores
from tillwise.llm.pu_learning import PuLearner


def test_learns_class_prior_and_decision_boundary_without_negative_labels(spark):
    rng = np.random.default_rng(1)
    is_positive = rng.random(6000) < 0.6
    features = rng.normal(size=(6000, 2)) + 4 * is_positive[:, None] * [1, 0]
    is_trusted = is_positive & (rng.random(6000) < 0.3)
    train_df = spark.createDataFrame(
        pd.DataFrame(np.column_stack([is_trusted, features]))
    ).coalesce(2)
    learner = PuLearner(
        train_df, lambda batch: np.column_stack([np.ones(len(batch)), batch]), width=3
    )

    prior = learner.estimate_prior()
    weights = learner.fit(prior)
    assert prior == pytest.approx(0.6, abs=0.04)
    assert np.mean((learner.expand(features) @ weights > 0) == is_positive) > 0.96

    def compute_risk(coefs):
        margins = learner.expand(features) @ coefs
        loss_as_positive, loss_as_negative = (
            np.logaddexp(0, sign * margins[is_trusted]).mean() for sign in (-1, 1)
        )
        negative_risk = max(
            0, np.logaddexp(0, margins).mean() - prior * loss_as_negative
        )
        return (
            prior * loss_as_positive
            + negative_risk
            + coefs**2 @ [0.01, 1, 1] / (2 * is_trusted.sum())
        )

    assert all(
        compute_risk(weights) <= compute_risk(weights + delta) + 1e-4
        for delta in rng.normal(0, 0.1, (50, 3))
    )


def test_held_out_accuracy(spark):
    data_dir = sample_data_dir("sf0.1")
    scored = quality_scores(spark, data_dir).toPandas()
    assert list(scored.held_out) == [
        crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scored.doc_id
    ]
    assert scored.score.between(0, 1).all()
    assert (scored.predicted == (scored.score >= 0.7)).all()
    holdout = scored[scored.held_out].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    assert (
        (holdout.predicted == holdout.quality).groupby(holdout.quality).mean() > 0.97
    ).all()


def test_held_out_labels_and_metadata_do_not_affect_scores(
    spark, sample_shop, tmp_path
):
    labels = pd.read_parquet(f"{sample_shop}/labels.parquet")
    is_held_out = [crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels.doc_id]
    labels.assign(quality=labels.quality ^ np.array(is_held_out, int)).to_parquet(
        tmp_path / "labels.parquet"
    )
    docs = pd.read_parquet(f"{sample_shop}/documents.parquet")
    docs.assign(lang="xx", source="other").to_parquet(tmp_path / "documents.parquet")
    assert collect_sorted_tuples(
        quality_scores(spark, str(tmp_path))
    ) == collect_sorted_tuples(quality_scores(spark, sample_shop))


def test_classifier_handles_edge_case_rows(spark, sample_shop):
    labelled = pd.read_parquet(f"{sample_shop}/documents.parquet").merge(
        pd.read_parquet(f"{sample_shop}/labels.parquet")
    )
    high_quality_texts = list(labelled.text[labelled.quality == 1])
    prose = sorted(high_quality_texts, key=len)[len(high_quality_texts) // 2]
    long_text = "spam " * 600_000
    spam_rows = [(-id_, f"SPAM{id_}!! " * (20 * id_)) for id_ in range(1, 25)]
    edge_case_rows = [
        (900, None),
        (901, ""),
        (902, " \n"),
        (903, long_text),
        (904, prose),
        (904, prose),
        (None, prose),
    ]
    docs = create_documents_df(
        spark, [*enumerate(high_quality_texts), *spam_rows, *edge_case_rows]
    )
    model = quality.train_quality_model(
        quality.measure(docs), docs.where("doc_id BETWEEN 0 AND 899 OR doc_id IS NULL")
    )

    accepted_df = model.accepted(create_documents_df(spark, edge_case_rows + spam_rows))
    assert accepted_df.columns == docs.columns
    assert collect_sorted_tuples(accepted_df.select("doc_id")) == [
        (904,),
        (904,),
        (None,),
    ]


def test_accepts_all_non_blank_texts_without_trusted_rows(spark):
    empty_df = create_documents_df(spark, [])
    docs = create_documents_df(spark, [(1, "any text"), (2, None)])
    for corpus, expected in ((docs, [(1,)]), (empty_df, [])):
        model = quality.train_quality_model(quality.measure(corpus), empty_df)
        assert (
            collect_sorted_tuples(model.accepted(corpus).select("doc_id")) == expected
        )
