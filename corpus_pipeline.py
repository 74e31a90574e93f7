"""Build a tokenised training mix from raw documents: filter, deduplicate, redact, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and
preserves the input columns, except the last, which returns token ids. ``sf_dir`` is the directory
containing the ``documents`` and ``labels`` tables. Extra columns pass through regardless of name,
``lang``, ``source`` and ``n_chars`` may be null, texts are never truncated, and empty input
produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, length, octet_length, row_number, sha2, size

from tillwise.llm import bpe, quality
from tillwise.llm.jaccard import JaccardJoin
from tillwise.llm.jobs import SOURCE_WEIGHTS, trusted_documents
from tillwise.llm.mixing import ParetoMix, assign_source_weights
from tillwise.llm.secret_ledger import SecretLedger
from tillwise.llm.tables import doc_id, read_corpus_table, row_struct
from tillwise.runtime.session import build_session
from tillwise.runtime.staging import release, stage, tidy


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including null and empty texts.

    Classification uses only the text, so duplicate rows and null ids get no special handling.
    """
    features_df = stage(quality.measure(docs), "measures")
    model = quality.train_quality_model(features_df, trusted_documents(spark, sf_dir))
    release(features_df)
    return model.accepted(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates.

    Texts with no words never match and are kept. Rows with a null id are dropped. Rows that share
    an id are deduplicated to the one with the longest text.
    """
    components_df = JaccardJoin().components(docs)
    canonical_ids_df = stage(
        components_df.where(col("doc_id") == col("component_id")).select("doc_id"),
        "leaders",
    )
    longest_first = Window.partitionBy("doc_id").orderBy(
        octet_length("row.text").desc(), "row.text"
    )
    canonical_df = docs.select(doc_id(), row_struct()).join(canonical_ids_df, "doc_id")
    ranked_df = canonical_df.withColumn("version", row_number().over(longest_first))
    return ranked_df.where("version = 1").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all secrets and recompute ``n_chars``. All rows are kept and null texts stay null.

    If ``spark.tillwise.ledger`` is set to a directory, later runs scan only new texts.
    """
    masked_df = SecretLedger(
        spark, spark.conf.get("spark.tillwise.ledger", None)
    ).redact(docs)
    return masked_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights.

    Null is treated as a separate source, texts with no words are dropped, and duplicate rows share
    the same sampling decision.
    """
    return ParetoMix().mix(docs, assign_source_weights(docs, SOURCE_WEIGHTS))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count and SHA-256 digest of the decoded text."""
    encoded_df = bpe.round_trip(
        docs, bpe.Vocabulary.load(), keep=["doc_id", "lang", "source"]
    )
    summary_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "decoded_sha256": sha2("decoded", 256),
    }
    return encoded_df.withColumns(summary_columns).drop("decoded")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_documents),
]


@tidy
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each output as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        previous_df = docs
        docs = stage(transform(spark, docs, sf_dir), name)
        release(previous_df)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit("usage: corpus_pipeline.py DATA_DIR OUTPUT_DIR")
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
