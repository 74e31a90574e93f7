import math
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import run_corpus_sql, collect_sorted_tuples, vectors
from tests.support import assert_same_rows, sample_data_dir
from tillwise.llm.hilbert_search import HilbertSearch, hilbert_keys
from tillwise.llm.jobs import hilbert_neighbours, threshold_top_k
from tillwise.llm.statements import THRESHOLD_TOP_K
from tillwise.llm.threshold_search import SortedLists, ThresholdSearch

INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [-math.inf]),
    (None, [9.0, 9.0]),
]
TIED_VECTORS = [
    (1, [1.0, 0.0]),
    (2, [1.0, 0.0]),
    (3, [1.0, 0.0]),
    (4, [-2.0, 0.5]),
    (5, [3.0]),
    (6, [0.0, 1.0, 4.0]),
]


def brute_force(rows, query_ids, k):
    matches = []
    for query_id in query_ids:
        query = dict(rows)[query_id]
        scored = [
            (-sum(a * b for a, b in zip(query, vec)), id_)
            for id_, vec in rows
            if id_ != query_id
        ]
        matches += [
            (query_id, rank, id_, -neg_score)
            for rank, (neg_score, id_) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(matches, key=repr)


def integers(rows):
    return [(id_, [math.floor(256 * x) for x in vec]) for id_, vec in rows]


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_hilbert_neighbours_meets_recall_target_with_exact_scores(spark):
    embeddings = pq.read_table(
        f"{sample_data_dir('sf0.1')}/embeddings.parquet"
    ).to_pydict()
    rows = list(zip(embeddings["vec_id"], embeddings["embedding"], strict=True))
    expected = brute_force(rows, [id_ for id_, _ in rows if id_ % 20 == 0], 20)
    actual = collect_sorted_tuples(hilbert_neighbours(spark, sample_data_dir("sf0.1")))
    assert len(actual) == len(expected)
    assert recall(actual, expected) >= 0.95
    scores = {(row[0], row[2]): row[3] for row in expected}
    assert all(
        row[3] == pytest.approx(scores.get((row[0], row[2]), row[3]), abs=1e-14)
        for row in actual
    )


def test_hilbert_search_uses_small_window_for_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(150, 24)), 20, axis=0) + rng.normal(
        0, 0.1, (3000, 24)
    )
    points[2000:] = points[2000]
    rows = list(enumerate(points.astype(np.float32).tolist()))
    df = vectors(spark, rows)
    result = HilbertSearch(k=10, probe_queries=60, page_rows=16).search(
        df, df.where("vec_id % 20 = 0")
    )
    assert (
        recall(
            collect_sorted_tuples(result.matches),
            brute_force(rows, range(0, 3000, 20), 10),
        )
        >= 0.9
    )
    assert result.window < 100


def test_hilbert_search_handles_ties_duplicates_and_invalid_vectors(spark):
    df = vectors(
        spark,
        [
            *TIED_VECTORS,
            *INVALID_VECTORS,
            TIED_VECTORS[0],
            (5, [2.0]),
            (7, [0.0, 0.0]),
            (8, []),
        ],
    )
    assert collect_sorted_tuples(HilbertSearch().search(df, df).matches) == brute_force(
        TIED_VECTORS, range(1, 7), 20
    )


def test_threshold_search_handles_ties_duplicates_and_invalid_vectors(spark):
    rows = [
        *TIED_VECTORS,
        (7, [0.0, 0.0]),
        (8, []),
        (9, [2.0**22 + 0.5, 3.0]),
        (10, [2.0**22 + 1.5, -1 / 256]),
    ]
    df = vectors(
        spark, [*rows, *INVALID_VECTORS, TIED_VECTORS[0], (5, [2.0]), (94, [3e38])]
    )
    assert collect_sorted_tuples(ThresholdSearch(k=4).search(df, df)) == brute_force(
        integers(rows), range(1, 11), 4
    )


def test_threshold_search_is_exact_across_shards_and_blocks(spark):
    rows = list(
        enumerate((np.random.default_rng(2).integers(-2, 3, (300, 3)) / 256).tolist())
    )
    df = vectors(spark, rows)
    matches_df = ThresholdSearch(task_cells=200).search(df, df.where("vec_id % 2 = 0"))
    assert collect_sorted_tuples(matches_df) == brute_force(
        integers(rows), range(0, 300, 2), 5
    )


@pytest.mark.parametrize("weights", [[3, -1, 0], [-5, -5, -5], [0, 0, 7]])
def test_threshold_algorithm_terminates_early_with_exact_results(weights):
    points = np.random.default_rng(3).normal(0, 100, (5000, 3)).astype(np.int64)
    matches, read_count = SortedLists(np.arange(5000), points).top(
        np.array([-1]), np.array([weights]), 5
    )
    assert (
        matches[1].tolist() == np.argsort(-points @ weights, kind="stable")[:5].tolist()
    )
    assert read_count < 1000


def test_searches_return_no_matches_for_empty_or_single_row_input(spark):
    for rows in ([], [(0, [1.0])]):
        df = vectors(spark, rows)
        assert HilbertSearch().search(df, df).matches.collect() == []
        assert ThresholdSearch().search(df, df).collect() == []


def test_top_k_job_matches_reference_sql(spark, sample_shop):
    assert_same_rows(
        threshold_top_k(spark, sample_shop).toArrow(),
        run_corpus_sql(THRESHOLD_TOP_K, sample_shop),
    )
