"""All credentials in this file are fake test values."""

import re
from hashlib import sha256
from random import Random

import pyarrow.parquet as pq

from tests.llm.corpus import create_documents_df, table, collect_sorted_tuples
from tillwise.llm.jobs import secret_findings
from tillwise.llm.secret_ledger import FORMAT_RULES, GENERIC_RULES, Rule, SecretLedger

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_scan_matches_brute_force_on_random_and_edge_case_rows(spark):
    rng = Random(1)
    fragments = [
        *"=: \"'é🙂\nx",
        "token",
        "ToKen",
        "toKen",
        "API_key",
        "secret=",
        "AKIA",
        "A1B2C3D4",
        "0123456789ab",
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=10))) for doc_id in range(3000)]
    rows += [
        (-1, None),
        (-2, ""),
        (None, "token=abcdef"),
        (-3, "secret=token: abcdefg"),
        (-3, "token=abcdef"),
    ]
    rows += [(-4, "filler " * 400_000 + "passwd: 'hunter22'")] * 2
    actual = (
        SecretLedger(spark, rules=GENERIC_RULES)
        .scan(create_documents_df(spark, rows))
        .collect()
    )
    actual = [(doc_id, list(map(tuple, spans))) for doc_id, spans in actual]
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, brute_force(text)) for doc_id, text in rows), key=repr
    )


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    history = [
        ("a.cfg", 1, "token=abcdef pin 1234"),
        ("a.cfg", 2, "clean"),
        ("copy.cfg", 1, "token=abcdef pin 1234"),
    ]

    def scan(versions, *rules):
        ledger = SecretLedger(spark, str(tmp_path), rules)
        findings_df = ledger.scan(
            table(spark, versions, "path string, revision int, text string"),
            ["path", "revision"],
        )
        kinds_by_version = {
            (path, revision): [span.kind for span in spans]
            for path, revision, spans in findings_df.collect()
        }
        return [kinds_by_version[version[:2]] for version in versions], sum(
            len(row.rules) for row in ledger.entries().collect()
        )

    assign_rule = GENERIC_RULES[0]
    pin_rule = Rule("pin", "pin [0-9]{4}")
    both_kinds = ["assign", "pin"]
    assert scan(history, assign_rule) == ([["assign"], [], ["assign"]], 2)
    assert scan(history, assign_rule) == ([["assign"], [], ["assign"]], 2)
    history += [("b.cfg", 1, "pin 0000"), ("a.cfg", 3, history[0][2])]
    assert scan(history, assign_rule, pin_rule) == (
        [both_kinds, [], both_kinds, ["pin"], both_kinds],
        6,
    )
    assert scan(history, Rule("pin", "pin 0+")) == ([[], [], [], ["pin"], []], 9)


def test_format_rules_detect_known_credential_formats():
    secrets = {
        "private_key": f"-----BEGIN PRIVATE KEY-----\n{'Q' * 64}\nQQ==\n-----END PRIVATE KEY-----",
        "github": "ghp_" + "x" * 36,
        "slack": "xoxb-" + "0" * 12,
        "stripe": "sk_live_" + "x" * 24,
        "google": "AIza" + "x" * 35,
        "jwt": ".".join(["eyJ" + "x" * 9] * 3),
        "bearer": "Bearer " + "x" * 40,
        "url_login": "://nobody:nothing@",
    }
    for kind, secret in secrets.items():
        findings = [
            (rule.kind, span)
            for rule in FORMAT_RULES
            for span in rule.find(f"see {secret} here")
        ]
        assert findings == [(kind, (4, 4 + len(secret)))]


def test_redact_merges_overlapping_spans_and_preserves_rows(spark):
    raw_text = f"é token={'ab' * 12} and AKIA{'X' * 16}."
    docs_df = create_documents_df(
        spark,
        [
            (1, raw_text),
            (1, raw_text),
            (1, "clean"),
            (2, None),
            (3, ""),
            (None, raw_text),
        ],
    )
    redacted_df = SecretLedger(spark).redact(docs_df)
    expected = "é [REDACTED] and [REDACTED]."
    assert redacted_df.columns == docs_df.columns
    assert collect_sorted_tuples(redacted_df.select("doc_id", "text")) == [
        (1, "clean"),
        (1, expected),
        (1, expected),
        (2, None),
        (3, ""),
        (None, expected),
    ]


def test_scan_returns_no_rows_for_empty_input(spark):
    assert SecretLedger(spark).scan(create_documents_df(spark, [])).collect() == []


def test_secret_findings_counts_and_hashes_generic_rule_matches(spark, sample_shop):
    def build_expected_row(doc):
        spans = brute_force(doc["text"])
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS)
        return (
            doc["doc_id"],
            *counts,
            sha256(serialised_spans.encode()).hexdigest(),
            serialised_spans,
        )

    docs = pq.read_table(f"{sample_shop}/documents.parquet").to_pylist()
    assert collect_sorted_tuples(secret_findings(spark, sample_shop)) == sorted(
        map(build_expected_row, docs), key=repr
    )
