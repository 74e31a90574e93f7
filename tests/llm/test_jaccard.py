from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from tests.llm.corpus import (
    create_documents_df,
    random_words,
    run_corpus_sql,
    collect_sorted_tuples,
    split_words,
)
from tests.support import assert_same_rows
from tillwise.llm.components import connected_components
from tillwise.llm.jaccard import JaccardJoin, choose_size_boundary
from tillwise.llm.jobs import jaccard_groups
from tillwise.llm.statements import JACCARD_GROUPS
from tillwise.llm.tiles import TiledSimilarityJoin
from tillwise.runtime.small_tables import local_table


def brute_force(rows, width=5, threshold=Fraction(3, 4)):
    shingles = {}
    for doc_id, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    groups, degrees = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for a, b in combinations(shingles, 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= threshold * len(
            shingles[a] | shingles[b]
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if b not in groups[a]:
                groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return sorted(
        ((a, len(shingles[a]), min(groups[a]), degrees[a]) for a in shingles), key=repr
    )


def generate_text_families(seed):
    """Generate groups of similar texts from base texts of one or more words.

    Each variant is a random edit of an earlier text in its group.
    """
    rng, texts = Random(seed), []
    footer = random_words(rng, 12)
    for length in (1, 3, 6, 8, 9, 12, 16, 25, 40, 66, 70, 150, 700):
        variants = [random_words(rng, length) + footer * (length % 2)]
        for _ in range(20):
            words = list(rng.choice(variants))
            index = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[index : index + rng.randrange(2)] = random_words(
                rng, rng.randrange(2), 4
            )
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return list(enumerate(texts, start=-5))


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(boundary=0, cell_places=3),
        JaccardJoin(boundary=64, cell_places=4, block_bytes=5000),
        JaccardJoin(width=2, threshold=Fraction(1, 3), boundary=9, cell_places=8),
    ],
    ids=["by_cost", "lists_only", "most_subsets", "low_threshold"],
)
def test_every_join_strategy_matches_brute_force(spark, join):
    rows = generate_text_families(seed=1)
    assert collect_sorted_tuples(
        join.groups(create_documents_df(spark, rows))
    ) == brute_force(rows, join.width, join.threshold)


@pytest.fixture
def visits(monkeypatch):
    """Record the number of sets sent to tiles in each comparison."""
    counts = []
    original_linked = TiledSimilarityJoin._linked

    def linked_spy(tiled_join, tiled_sets_df):
        counts.append(tiled_sets_df.count())
        return original_linked(tiled_join, tiled_sets_df)

    monkeypatch.setattr(TiledSimilarityJoin, "_linked", linked_spy)
    return counts


def test_near_duplicates_differing_only_in_unique_words_are_compared_once(
    spark, visits
):
    long_text, short_text = (
        " ".join(random_words(Random(size), size)) for size in (60, 9)
    )
    rows = [(doc_id, f"{long_text} stamp{doc_id}") for doc_id in range(200)]
    # Each suffixed short text matches the original, but their similarity to each other is below
    # the threshold.
    rows += [(doc_id, f"{short_text} stamp{doc_id}") for doc_id in range(200, 205)]
    rows += [(205, long_text), (206, short_text)]
    assert collect_sorted_tuples(
        JaccardJoin(cell_places=8).groups(create_documents_df(spark, rows))
    ) == brute_force(rows)
    assert sum(visits) < 20


def test_components_avoid_all_pairs_comparison_in_large_clusters(spark, visits):
    rng = Random(4)
    base_words = random_words(rng, 150)
    edited = [
        [*base_words[:index], word, *base_words[index + 1 :]]
        for index in range(150)
        for word in "ab"
    ]
    shifted = [
        base_words[offset:] + random_words(Random(5), offset)
        for offset in range(15, 150, 15)
    ]
    rows = list(enumerate(map(" ".join, edited * 2 + shifted), start=1000))
    actual = collect_sorted_tuples(
        JaccardJoin(cell_places=10).components(create_documents_df(spark, rows))
    )
    assert actual == [row[:3] for row in brute_force(rows)]
    # An all-pairs comparison would replicate each of the 300 sets to 30 cells.
    assert sum(visits) < 6 * len(edited)


def generate_near_duplicates(rng, base_words, count, edits):
    """Yield copies with words replaced from a small vocabulary, so new shingles also overlap."""
    for _ in range(count):
        words = list(base_words)
        for index in rng.sample(range(len(base_words)), edits):
            words[index] = rng.choice("ab")
        yield " ".join(words)


def test_counts_near_duplicate_links_without_all_pairs_comparison(spark, visits):
    rng = Random(6)
    rows = list(
        enumerate(generate_near_duplicates(rng, random_words(rng, 200), 600, edits=2))
    )
    assert collect_sorted_tuples(
        JaccardJoin(cell_places=10).groups(create_documents_df(spark, rows))
    ) == brute_force(rows)
    # An all-pairs comparison would replicate each set to 60 cells.
    assert sum(visits) < 3 * len(rows)


def test_links_match_brute_force_for_duplicates_of_mixed_similarity(spark):
    rng = Random(7)
    base_words = random_words(rng, 120)
    texts = [
        text
        for original in (
            base_words,
            base_words[:105] + random_words(rng, 15),
            base_words[:60],
        )
        for edits in (1, 2, 4)
        for text in generate_near_duplicates(rng, original, 50, edits)
    ]
    rows = list(enumerate(texts + rng.choices(texts, k=100)))
    assert collect_sorted_tuples(
        JaccardJoin(cell_places=12).groups(create_documents_df(spark, rows))
    ) == brute_force(rows)


def test_components_match_brute_force_for_loosely_connected_groups(spark):
    rows = [*generate_text_families(seed=2), (900, None), (901, "")]
    actual = collect_sorted_tuples(
        JaccardJoin(cell_places=2).components(
            create_documents_df(spark, rows + rows[:3])
        )
    )
    assert actual == [row[:3] for row in brute_force(rows)]


def test_grouping_handles_edge_case_rows(spark):
    long_doc_words = random_words(Random(2), 120_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "Two  WORDS"),
        (5, "two\nwords "),
        (6, "Élan vital"),
        (7, "élan vital"),
        (8, "two words"),
        (9, "a b c d e f g"),
        (10, "a b c d e f g h"),
        (11, " ".join(long_doc_words)),
        (2**62, " ".join(long_doc_words[20_000:])),
        (13, " ".join(long_doc_words[:80_000])),
    ]
    ignored_rows = [rows[3], (10, "a shorter version"), (None, "two words")]
    actual = collect_sorted_tuples(
        JaccardJoin().groups(create_documents_df(spark, rows + ignored_rows))
    )
    assert actual == brute_force(rows)
    assert {(10, 4, 9, 1), (2**62, 99_996, 11, 1), (3, 0, 3, 0)} <= set(actual)


def test_empty_input_returns_no_groups(spark):
    assert JaccardJoin().groups(create_documents_df(spark, [])).collect() == []
    assert JaccardJoin().components(create_documents_df(spark, [])).collect() == []


def test_size_boundary_is_largest_size_where_subsets_are_cheaper(spark):
    rows = [
        (2, True, 2),
        (2, False, 90),
        (9, True, 30),
        (9, False, 40),
        (30, True, 50),
        (30, False, 5),
    ]
    entries_df = local_table(spark, rows, "size long, by_subset boolean, length long")
    assert choose_size_boundary(entries_df, largest_small=64) == 9
    assert choose_size_boundary(entries_df.where("size > 9"), largest_small=64) == 0


def test_components_merge_across_tasks(spark):
    path = Random(3).sample(range(100, 200), 24)
    edges = [*zip(path, path[1:]), (7, 5), (5, 7), (9, 9)]
    components_df = connected_components(
        local_table(spark, edges, "a long, b long"), edges_per_task=4
    )
    assert dict(components_df.collect()) == {
        node: min(path) for node in path if node > min(path)
    } | {7: 5}


def test_job_matches_reference_sql(spark, sample_shop):
    assert_same_rows(
        jaccard_groups(spark, sample_shop).toArrow(),
        run_corpus_sql(JACCARD_GROUPS, sample_shop),
    )
