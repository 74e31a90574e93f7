"""Incremental secret scanning backed by a ledger of previously scanned content.

Each file version is identified by the SHA-256 of its text (``blob``), and each rule by a hash of
its definition. The ledger records which rule versions have scanned which blobs and the offsets of
any findings; it never stores the secrets themselves. A run deduplicates texts by blob, scans only
the (blob, rule) pairs missing from the ledger, and joins the findings back to every path.
"""

import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    inline,
    lit,
    make_valid_utf8,
    sha2,
    size,
    struct,
    transform,
    unhex,
    xxhash64,
)

from tillwise.llm.batches import RaggedArray, map_slices
from tillwise.llm.spans import find_matching_rows, redact_spans
from tillwise.llm.tables import row_struct, sanitized_text
from tillwise.runtime import files
from tillwise.runtime.skew import salted_join
from tillwise.runtime.staging import (
    eager_shuffle_cleanup,
    release,
    scratch_folder,
    stage,
)

_SCAN_SCHEMA = "findings array<struct<rule: long, start: int, end: int>>"
_LEDGER_SCHEMA = f"blob binary, rules array<long>, {_SCAN_SCHEMA}"
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct({"rule": pa.int64(), "start": pa.int32(), "end": pa.int32()})
)
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

# Above this many findings, use a shuffle join instead of broadcasting them.
_MAX_BROADCAST_SPANS = 200_000


@dataclass(frozen=True)
class Rule:
    """A regex rule that detects one kind of secret.

    Reports each leftmost, non-overlapping match whose ``group`` has at least ``min_length``
    characters. The span covers the whole match. The pattern must be compatible with both RE2 and
    Python's ASCII mode.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """Hash of the rule definition, so editing a rule triggers a rescan for that rule only."""
        return int.from_bytes(
            sha256(repr(astuple(self)).encode()).digest()[:8], signed=True
        )

    def find(self, text: str) -> list[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        ]


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of common credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[ \r\n]+[A-Za-z0-9+/=]{16,})*"
        r"(?:[A-Za-z0-9+/= \r\n]{0,64}-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("github", r"\b(?:gh[oprsu]_[A-Za-z0-9]{36,}|github_pat_\w{40,})"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
    Rule("jwt", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"\bBearer [\w.~+/=-]{32,}"),
    Rule("url_login", r"://[\w.%+-]+:[\w.%+!$*~=-]{3,}@"),
)

RULES = GENERIC_RULES + FORMAT_RULES


class SecretLedger:
    """An append-only scan ledger stored in ``folder``, or in a session-scoped folder by default.

    Each row is a completed scan of one blob. An interrupted or concurrent run can therefore only
    defer a blob to the next run or write a duplicate row, and neither affects the results.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        rules: Sequence[Rule] = RULES,
    ):
        self.spark, self.rules = spark, tuple(rules)
        self.folder = folder or scratch_folder(spark, "ledger")
        files.make_folder(spark, self.folder)

    def entries(self) -> DataFrame:
        """Read the ledger: ``blob``, the versions of the ``rules`` run on it, and ``findings``."""
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.folder)

    def scan(self, df: DataFrame, key_cols: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return ``key_cols`` (e.g. path and revision) and the secret ``spans`` for every row.

        Spans are sorted by start offset, then by rule order, and may overlap. Texts are scanned
        in full; a null text has no spans. Null keys and duplicate rows are preserved.
        """
        paths_df = stage(
            df.select(
                struct(*key_cols).alias("row"), *_content_address_columns(key_cols)
            ),
            "paths",
        )
        self._record_unseen(df, key_cols, paths_df)
        joined_df = salted_join(paths_df, self._findings(), "blob", "place", "left")
        return joined_df.select(
            "row.*", coalesce("spans", array().cast(_SPANS_SCHEMA)).alias("spans")
        )

    def redact(self, df: DataFrame, key_cols: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return ``df`` with every secret in ``text`` masked. Null texts stay null."""
        paths_df = stage(
            df.select(*_content_address_columns(key_cols)).distinct(), "paths"
        )
        self._record_unseen(df, key_cols, paths_df)
        findings_df = stage(
            salted_join(paths_df, self._findings(), "blob", "place"), "findings"
        )
        release(paths_df)
        if findings_df.select(explode("spans")).count() <= _MAX_BROADCAST_SPANS:
            findings_df = broadcast(findings_df)

        joined_df = df.select(row_struct(), *_content_address_columns(key_cols)).join(
            findings_df, ["blob", "place"], "left"
        )
        redacted_text = redact_spans(
            make_valid_utf8(col("row.text").cast("string")), col("spans")
        )
        return joined_df.select(
            col("row").withField("text", redacted_text).alias("row")
        ).select("row.*")

    def _record_unseen(
        self, df: DataFrame, key_cols: Sequence[str], paths_df: DataFrame
    ) -> None:
        """Scan one copy of each blob with its pending rules and append the results to the ledger."""
        rules = self.rules
        scanned_df = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_set("rules")).alias("seen"))
        )
        blobs_df = (
            paths_df.groupBy("blob")
            .agg(F.min("place").alias("place"))
            .join(scanned_df, "blob", "left")
        )
        pending_rules = array_except(self._versions(), coalesce("seen", array()))
        pending_df = blobs_df.select(
            "blob", "place", pending_rules.alias("rules")
        ).where(size("rules") > 0)
        pending_df = stage(pending_df, "unseen")
        if not pending_df.isEmpty():
            texts_df = df.select(
                *_content_address_columns(key_cols), sanitized_text()
            ).join(pending_df, ["blob", "place"])
            input_cols = ["text", "rules"]
            scans_df = map_slices(
                texts_df,
                ["blob", "rules"],
                input_cols,
                lambda *arrays: _scan(rules, *arrays),
                _SCAN_SCHEMA,
            )
            with eager_shuffle_cleanup(self.spark):
                scans_df.write.mode("append").parquet(self.folder)
        release(pending_df)

    def _findings(self) -> DataFrame:
        """Return ``blob`` and ``spans`` for each blob with findings from the current rules."""
        findings_df = self.entries().select("blob", inline("findings"))
        indexed_df = findings_df.withColumn(
            "order", array_position(self._versions(), col("rule"))
        )
        sorted_spans = array_sort(collect_set(struct("start", "order", "end")))
        kinds = lit([rule.kind for rule in self.rules])

        def label_span(span: Column) -> Column:
            return struct(kinds[span["order"] - 1], span["start"], span["end"])

        spans = transform(sorted_spans, label_span).cast(_SPANS_SCHEMA)
        return (
            indexed_df.where(col("order") > 0).groupBy("blob").agg(spans.alias("spans"))
        )

    def _versions(self) -> Column:
        return lit([rule.version for rule in self.rules]).cast("array<long>")


def _content_address_columns(key_cols: Sequence[str]) -> list[Column]:
    """Return the content hash (``blob``) and a key hash (``place``) to distinguish duplicates."""
    return [
        unhex(sha2(sanitized_text(), 256)).alias("blob"),
        xxhash64(*key_cols).alias("place"),
    ]


def _scan(
    rules: Sequence[Rule], texts: pa.Array, rule_versions: pa.Array
) -> list[pa.Array]:
    pending_versions = RaggedArray.of_lists(rule_versions)
    findings = [[] for _ in range(len(texts))]
    for rule in rules:
        version = rule.version
        rows = np.flatnonzero(
            pending_versions.count(pending_versions.values == version)
        )
        for row in rows[find_matching_rows(texts.take(rows), rule.pattern)]:
            findings[row] += [
                (version, *span) for span in rule.find(texts[row].as_py())
            ]
    return [pa.array(findings, _FINDINGS_ARROW_TYPE)]
