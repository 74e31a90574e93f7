import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tillwise.llm import tally
from tillwise.llm.batches import RaggedArray
from tillwise.llm.words import WordSpans


def word_totals(docs_df, aggregation):
    """Aggregate doc_id globally by word and return the per-word results for each document."""

    def emit_keyed_values(block):
        hashes = WordSpans(block["text"]).hashes()
        doc_ids = np.repeat(block["doc_id"].to_numpy(), hashes.sizes)
        return tally.KeyedValues(hashes.values, doc_ids, hashes.values), hashes

    def build_output(block, hashes, totals):
        totals_per_doc = RaggedArray(totals.astype(np.int64), hashes.bounds).to_lists()
        return pa.table({"doc_id": block["doc_id"], "totals": totals_per_doc})

    return tally.map_with_global_aggregates(
        docs_df,
        aggregation,
        emit_keyed_values,
        build_output,
        "doc_id long, totals array<long>",
    )


@pytest.mark.parametrize(("radix", "hops"), [(8, 1), (4, 2), (3, 3)])
def test_aggregates_are_independent_of_hop_count(spark, monkeypatch, radix, hops):
    monkeypatch.setattr(
        tally.ButterflyNetwork,
        "joining",
        lambda *_: tally.ButterflyNetwork(radix, hops, tasks=4),
    )
    rng = random.Random(hops)
    words_by_doc = {
        doc_id: [
            "everywhere",
            *(f"w{rng.randrange(900)}" for _ in range(rng.randrange(30))),
        ]
        for doc_id in range(1, 80)
    } | {80: []}
    docs_df = spark.createDataFrame(
        [(doc_id, " ".join(words)) for doc_id, words in words_by_doc.items()],
        "doc_id long, text string",
    )
    sums, minimums = Counter(), {}
    for doc_id, words in words_by_doc.items():
        for word in words:
            sums[word] += doc_id
            minimums.setdefault(word, doc_id)

    for aggregation, expected in ((tally.COUNT, sums), (tally.MIN, minimums)):
        actual = dict(word_totals(docs_df, aggregation).collect())
        assert actual == {
            doc_id: [expected[word] for word in words]
            for doc_id, words in words_by_doc.items()
        }


@pytest.mark.parametrize(
    ("corpus_bytes", "hops"), [(30e9, 1), (1e12, 2), (100e12, 2), (1e15, 3)]
)
def test_network_bounds_fan_out_and_routes_key_to_one_bucket(corpus_bytes, hops):
    num_blocks = math.ceil(corpus_bytes / tally.BLOCK_BYTES)
    network = tally.ButterflyNetwork.joining(num_blocks, partitions=2000)
    assert network.hops == hops
    assert num_blocks <= network.blocks <= 1.3 * num_blocks

    routing_keys = np.random.default_rng(0).integers(0, 2**64, 1_000_000, np.uint64)
    for hop in range(hops):
        assert (
            len(np.unique(network.receivers(num_blocks // 3, routing_keys, hop)))
            <= tally.FAN_OUT
        )

    def find_destination(block):
        for hop in range(hops):
            block = network.receivers(block, routing_keys[:1], hop).item()
        return block

    assert (
        len(
            {
                find_destination(block)
                for block in (0, 1, num_blocks // 2, network.blocks - 1)
            }
        )
        == 1
    )
