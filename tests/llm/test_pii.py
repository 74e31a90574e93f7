"""All PII in this file is synthetic test data."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import create_documents_df, collect_sorted_tuples
from tillwise.llm.boosting import BoostedTrees
from tillwise.llm.jobs import personal_data
from tillwise.llm.pii import train_detector
from tillwise.llm.pii_examples import generate_synthetic_examples
from tillwise.llm.tables import read_corpus_table


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_luhn_valid(digits):
    return (
        sum(
            n if index % 2 == 0 else 2 * n - 9 * (n > 4)
            for index, n in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


FORMAT_VALIDATORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def well_formed(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in FORMAT_VALIDATORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def detect_spans(detector, texts, only_certain=False):
    rows = detector.spans(pa.array(texts)).to_pylist()
    return [
        [
            (s["kind"], s["start"], s["end"])
            for s in spans
            if s["certain"] or not only_certain
        ]
        for spans in rows
    ]


@pytest.fixture(scope="module")
def corpus(spark, sample_shop):
    return read_corpus_table(spark, sample_shop, "documents")


@pytest.fixture(scope="module")
def detector(corpus):
    return train_detector(generate_synthetic_examples(corpus))


def test_well_formed_spans_match_reference_patterns(detector):
    rng = Random(1)
    parts = [
        *"@.. -+_(é🙂a10",
        "255",
        "256",
        "007",
        "x@y.z",
        "1.2.3",
        "4111 1111 1111 1111",
        "+44 20 7946",
    ]
    texts = ["".join(rng.choices(parts, k=12)) for _ in range(4000)]
    assert detect_spans(detector, texts, only_certain=True) == list(
        map(well_formed, texts)
    )


@pytest.mark.parametrize(
    ("text", "kind", "value"),
    [
        ("Write to jane at example dot org today", "email", "jane at example dot org"),
        (
            "or j.doe [at] example [dot] com, thanks",
            "email",
            "j.doe [at] example [dot] com",
        ),
        ("Ring us on (202) 555-0143 after six", "phone", "(202) 555-0143"),
        ("her mobile is 2025550143 now", "phone", "2025550143"),
        ("paid with 3782 822463 10005 last week", "card", "3782 822463 10005"),
        ("mistyped as 4111111111111112 again", "card", "4111111111111112"),
        ("SSN: 900-12-3456.", "national_id", "900-12-3456"),
        (
            "to DE89 3704 0044 0532 0130 00 please",
            "iban",
            "DE89 3704 0044 0532 0130 00",
        ),
        ("seen on 2001:db8::8a2e:370:7334 twice", "ip", "2001:db8::8a2e:370:7334"),
    ],
)
def test_boosted_trees_detect_pii_missed_by_patterns(detector, text, kind, value):
    assert [
        (detected_kind, text[start:end])
        for detected_kind, start, end in detect_spans(detector, [text])[0]
    ] == [(kind, value)]


def test_no_false_positives_on_values_resembling_pii(detector):
    texts = [
        "order 2025550143 was shipped on 2024-03-15 12:30:45",
        "tracking no. 4111111111111112",
        "ISBN 978-0-306-40615-7, version 10.0.19045.123",
        "a population of 12 500 000 in 1990-2020",
        "we met at noon.Then pi was 3.1415926",
    ]
    assert detect_spans(detector, texts) == [[]] * len(texts)


def test_precision_and_recall_on_held_out_synthetic_examples(detector, corpus):
    examples = generate_synthetic_examples(corpus, count=2000, seed=7).collect()
    expected = {
        (index, *span)
        for index, example in enumerate(examples)
        for span in example.spans
    }
    detected = detect_spans(detector, [example.text for example in examples])
    detected = {
        (index, *span) for index, spans in enumerate(detected) for span in spans
    }
    assert len(detected & expected) >= 0.95 * max(len(detected), len(expected))


def test_boosting_learns_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 10, (9000, 3)).astype(float)
    true_probabilities = np.where(
        (features[:, 0] > 3) != (features[:, 1] > 6), 0.9, 0.1
    )
    labels = rng.random(9000) < true_probabilities
    model = BoostedTrees.fit(
        features[:6000], labels[:6000], trees=20, depth=2
    ).calibrated(features[6000:], labels[6000:])
    assert np.abs(model.chances(features) - true_probabilities).mean() < 0.03


def test_find_and_redact_handle_edge_case_rows(spark, detector):
    long_text = "a" * 500_000 + " " + "7" * 500_000 + ".1.1.1 é x@y.org"
    docs = create_documents_df(
        spark,
        [(1, None), (2, ""), (None, "🙂 10.0.0.1"), (3, long_text), (3, long_text)],
    )
    email_span = ("email", len(long_text) - 7, len(long_text), True, 1.0)
    assert collect_sorted_tuples(detector.find(docs)) == [
        (1, []),
        (2, []),
        (3, [email_span]),
        (3, [email_span]),
        (None, [("ip", 2, 10, True, 1.0)]),
    ]

    masked_df = detector.redact(docs)
    assert masked_df.columns == docs.columns
    assert [
        text and text[-12:]
        for _, text in collect_sorted_tuples(masked_df.select("doc_id", "text"))
    ] == [None, "", "é [REDACTED]", "é [REDACTED]", "🙂 [REDACTED]"]


def test_detector_trains_on_empty_corpus(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        train_detector(generate_synthetic_examples(empty_df, count=300))
        .find(empty_df)
        .collect()
        == []
    )


def test_job_reports_well_formed_spans_and_does_not_flag_clean_documents(
    spark, sample_shop
):
    rows_by_id = {
        row.doc_id: row for row in personal_data(spark, sample_shop).collect()
    }
    for doc in pq.read_table(f"{sample_shop}/documents.parquet").to_pylist():
        spans, row = well_formed(doc["text"]), rows_by_id[doc["doc_id"]]
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in FORMAT_VALIDATORS
        ]
        assert row.base_sha256 == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert set(formatted_spans) <= set(row.spans.split(","))
        assert row.spans == "" or re.search("[0-9@]", doc["text"])
