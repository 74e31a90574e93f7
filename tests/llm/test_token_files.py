import numpy as np
import pytest

from tests.llm.corpus import table
from tillwise.llm.token_files import TokenFormat, count_tokens, write_tokens

EOS_TOKEN_ID = 0xC450
# In "straddling", the EOS byte sequence spans the boundary between the last two token IDs.
FILES = {
    "plain": [1, 2, 3, EOS_TOKEN_ID, 4, EOS_TOKEN_ID],
    "empty documents": [EOS_TOKEN_ID, EOS_TOKEN_ID, 7, EOS_TOKEN_ID, EOS_TOKEN_ID],
    "open_ended": [5, EOS_TOKEN_ID, 6, 6],
    "no_separator": [8] * 9,
    "empty": [],
    "straddling": [EOS_TOKEN_ID, 0x5001, 0x01C4],
    "long": [9] * 1000 + [EOS_TOKEN_ID] + [9] * 3 + [EOS_TOKEN_ID],
}


def brute_force():
    for name, token_ids in FILES.items():
        doc_ends = [
            offset
            for offset, token_id in enumerate(token_ids)
            if token_id == EOS_TOKEN_ID
        ]
        doc_ends += (
            [len(token_ids)] if token_ids and token_ids[-1] != EOS_TOKEN_ID else []
        )
        for index, (prev_end, end) in enumerate(zip([-1, *doc_ends], doc_ends)):
            yield name, index, prev_end + 1, end - prev_end - 1, end < len(token_ids)


def collect_token_counts(spark, path, token_format, block_tokens):
    rows = count_tokens(spark, path, token_format, block_tokens).collect()
    return sorted((row.file.rpartition("/")[2], *row[1:]) for row in rows)


def write_files(output_dir, dtype):
    for name, token_ids in FILES.items():
        (output_dir / name).write_bytes(
            np.array(token_ids, dtype).tobytes() + b"!" * (name == "plain")
        )


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 4), (">u4", 3), ("<u2", 4096)]
)
def test_count_tokens_handles_documents_spanning_blocks(
    spark, tmp_path, dtype, block_tokens
):
    write_files(tmp_path, dtype)
    assert collect_token_counts(
        spark, str(tmp_path), TokenFormat(EOS_TOKEN_ID, dtype), block_tokens
    ) == sorted(brute_force())


def test_count_tokens_reads_hadoop_only_filesystem(spark, tmp_path):
    write_files(tmp_path, "<u2")
    spark.conf.set("fs.viewfs.mounttable.tokens.link./data", tmp_path.as_uri())
    assert collect_token_counts(
        spark, "viewfs://tokens/data", TokenFormat(EOS_TOKEN_ID), 4
    ) == sorted(brute_force())


def test_round_trip_preserves_document_lengths(spark, tmp_path):
    rows = [([10, 13, 0xFFFF],), ([],), (None,), ([1] * 300_000,), ([1] * 300_000,)]
    output_dir = str(tmp_path / "shards")
    token_format = TokenFormat(EOS_TOKEN_ID)
    write_tokens(table(spark, rows, "token_ids array<int>"), output_dir, token_format)
    lengths = [
        row.n_tokens
        for row in count_tokens(spark, output_dir, token_format, 65_536).collect()
    ]
    assert sorted(lengths) == [0, 0, 3, 300_000, 300_000]


@pytest.mark.parametrize("bad_id", [EOS_TOKEN_ID, 70_000, None])
def test_write_tokens_rejects_invalid_token_ids(spark, tmp_path, bad_id):
    tokens_df = table(spark, [([1, bad_id],)], "token_ids array<int>")
    with pytest.raises(Exception, match="token ids must fit"):
        write_tokens(tokens_df, str(tmp_path / "shards"), TokenFormat(EOS_TOKEN_ID))


def test_count_tokens_returns_no_rows_for_empty_input(spark, tmp_path):
    output_dir = str(tmp_path / "shards")
    write_tokens(
        table(spark, [], "token_ids array<int>"), output_dir, TokenFormat(EOS_TOKEN_ID)
    )
    assert count_tokens(spark, output_dir, TokenFormat(EOS_TOKEN_ID)).collect() == []
