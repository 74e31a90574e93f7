from collections import Counter
from hashlib import sha256

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.corpus import table
from tests.support import sample_data_dir
from tillwise.runtime.staging import stage

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Fake credential for testing.
SECRET = "password=not-a-real-one"


def collect_stage_outputs(spark, docs, data_dir):
    outputs = []
    for name, transform in corpus_pipeline.STAGES:
        docs = stage(transform(spark, docs, data_dir), name)
        outputs.append(docs.toPandas())
    return outputs


def test_each_stage_transforms_previous_stage_output(spark):
    data_dir = sample_data_dir("sf0.01")
    corpus, labels = (
        pd.read_parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    high_quality_texts = (
        corpus.merge(labels)
        .query("quality == 1 and lang == 'en' and n_chars > 2000")
        .text
    )
    prose, other_prose = (
        " ".join(text.split(" ")[::-1]) for text in high_quality_texts.unique()[:2]
    )
    injected_rows = [
        (5000, f"{prose} {SECRET}", None, None, None),
        (5000, f"{prose} {SECRET}", None, None, None),
        (5001, f"Nearly {prose}", "en", "src1", 0),
        (5002, None, "en", "src1", 0),
        (5003, "", "en", "src1", 0),
        (5004, "BUY!! " * 400_000, "en", "src1", 0),
        (None, other_prose, "en", "src1", 0),
    ]
    docs = table(spark, [*corpus.itertuples(index=False), *injected_rows], SCHEMA)
    filtered, deduped, masked, mixed, encoded = collect_stage_outputs(
        spark, docs, data_dir
    )

    assert all(
        list(output.columns) == docs.columns
        for output in (filtered, deduped, masked, mixed)
    )
    retention_rate = labels.doc_id.isin(filtered.doc_id).groupby(labels.quality).mean()
    assert retention_rate[1] > 0.95 and retention_rate[0] < 0.05
    assert sorted(filtered.doc_id[filtered.doc_id >= 5000]) == [5000, 5000, 5001]

    assert (
        deduped.doc_id.is_unique
        and deduped.text.is_unique
        and deduped.doc_id.notna().all()
    )
    assert list(deduped.doc_id[deduped.doc_id >= 5000]) == [5000]

    assert sorted(masked.doc_id) == sorted(deduped.doc_id)
    assert masked.text[masked.doc_id == 5000].item().endswith(" [REDACTED]")
    assert (masked.n_chars == masked.text.str.len()).all()

    words_in, words_out = (
        output.text.str.split().str.len().sum() for output in (masked, mixed)
    )
    assert words_out == pytest.approx(1.5 * words_in, rel=0.02)
    assert (
        set(mixed.text) <= set(masked.text) and mixed.doc_id.value_counts().max() == 2
    )

    digests = (sha256(text.encode()).hexdigest() for text in mixed.text)
    assert Counter(zip(encoded.doc_id, encoded.decoded_sha256)) == Counter(
        zip(mixed.doc_id, digests)
    )


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("jaccard_join", [1, 2, 3]),
        ("secret_scan", [1, 2, 3, 3, None]),
        ("source_mix", [3, 3, 3, 3]),
        ("bpe_encoding", [1, 2, 3, 3, None]),
    ],
)
def test_downstream_stages_handle_edge_case_rows(spark, sample_shop, name, ids):
    long_row = (3, "very long " * 250_000, None, None, None)
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        long_row,
        long_row,
        (None, " ", "en", "a", 1),
    ]
    if name == "source_mix":
        rows += [
            (4 + id_, "filler " * 1000, "en", source, 0)
            for id_, source in enumerate("b" + "c" * 2000)
        ]
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, table(spark, rows, SCHEMA), sample_shop
    )
    assert Counter(
        row.doc_id for row in result_df.where("doc_id < 4 OR doc_id IS NULL").collect()
    ) == Counter(ids)


def test_pipeline_handles_empty_corpus(spark, sample_shop, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{sample_shop}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.collect() == [] and "token_ids" in result_df.columns
