"""Predefined corpus jobs, each applying one operator to a full table in ``data_dir``.

They report counts and SHA-256 digests, so that runs can be compared without storing the texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tillwise.llm import bpe, quality
from tillwise.llm.hilbert_search import HilbertSearch
from tillwise.llm.jaccard import JaccardJoin
from tillwise.llm.mixing import ParetoMix, assign_source_weights
from tillwise.llm.pii import train_detector
from tillwise.llm.pii_examples import generate_synthetic_examples
from tillwise.llm.repeats import remove_repeats
from tillwise.llm.secret_ledger import GENERIC_RULES, SecretLedger
from tillwise.llm.tables import read_corpus_table
from tillwise.llm.threshold_search import ThresholdSearch
from tillwise.runtime.staging import stage, tidy

SOURCE_WEIGHTS = (5, 2, 1)


@tidy
def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count (5-grams, threshold 0.75)."""
    return JaccardJoin().groups(read_corpus_table(spark, data_dir, "documents"))


@tidy
def hilbert_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 20
) -> DataFrame:
    """Return each query's approximate top 20 matches, with the window size and sampled recall."""
    result = HilbertSearch(k=20).search(
        *_load_vectors_and_queries(spark, data_dir, query_every)
    )
    return result.matches.withColumns(
        {
            "window_rows": lit(result.window),
            "sampled_recall": lit(result.sampled_recall),
        }
    )


@tidy
def threshold_top_k(
    spark: SparkSession, data_dir: str, query_every: int = 50
) -> DataFrame:
    """Return each query's exact top five matches by integer inner product."""
    return ThresholdSearch(k=5).search(
        *_load_vectors_and_queries(spark, data_dir, query_every)
    )


@tidy
def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    token_ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return bpe.round_trip(docs, bpe.Vocabulary.load(tokenizer_file)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


@tidy
def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of those marked ``certain``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    findings = train_detector(generate_synthetic_examples(docs)).find(docs)
    return _build_span_report(
        findings,
        F.filter("spans", lambda span: span.certain),
        ["email", "ip", "card", "phone"],
    )


@tidy
def secret_findings(
    spark: SparkSession, data_dir: str, ledger_folder: str | None = None
) -> DataFrame:
    """Report all secret spans per document, with counts and a digest of generic rule matches."""
    findings = SecretLedger(spark, ledger_folder).scan(
        read_corpus_table(spark, data_dir, "documents")
    )
    kinds = [rule.kind for rule in GENERIC_RULES]
    return _build_span_report(
        findings, F.filter("spans", lambda span: span.kind.isin(kinds)), kinds
    )


@tidy
def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages; report per-document word counts and a cleaned-text digest."""
    cleaned = remove_repeats(read_corpus_table(spark, data_dir, "documents"))
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


@tidy
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 25% of the labels."""
    features = stage(
        quality.measure(read_corpus_table(spark, data_dir, "documents")), "measures"
    )
    model = quality.train_quality_model(features, trusted_documents(spark, data_dir))
    score = model.score_measures(col("measures"))
    scored = features.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality.ACCEPT_THRESHOLD).cast("int")
    )


@tidy
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a mix of 150% of the corpus, at most two copies."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = ParetoMix().plan(docs, assign_source_weights(docs, SOURCE_WEIGHTS))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled high quality, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.where((col("quality") == 1) & ~_is_held_out()).select("doc_id")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def _load_vectors_and_queries(
    spark: SparkSession, data_dir: str, query_every: int
) -> tuple[DataFrame, DataFrame]:
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return embeddings, embeddings.where(col("vec_id") % query_every == 0)


def _build_span_report(
    findings: DataFrame, base_spans: Column, kinds: list[str]
) -> DataFrame:
    def format_spans(spans_col: str) -> Column:
        return array_join(
            transform(
                spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("base", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return findings.withColumn("base", base_spans).select(
        "doc_id",
        *map(count_spans, kinds),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
