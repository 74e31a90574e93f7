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
from tillwise.llm.jobs import repeated_passages
from tillwise.llm.repeats import remove_repeats, repeat_levels
from tillwise.llm.statements import REPEATED_PASSAGES


def brute_force(rows, window):
    def extract_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in extract_ngrams(text) if doc_id is not None else ():
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    results = []
    for doc_id, text in rows:
        removed_indices = set()
        for start, ngram in enumerate(extract_ngrams(text)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                removed_indices.update(range(start, start + window))
        remaining_words = [
            word
            for index, word in enumerate(split_words(text))
            if index not in removed_indices
        ]
        results.append(
            (doc_id, len(split_words(text)), len(removed_indices), remaining_words)
        )
    return sorted(results, key=repr)


def run_remove_repeats(spark, rows, **options):
    results = remove_repeats(create_documents_df(spark, rows), **options).collect()
    return sorted(((*row[:3], split_words(row.text)) for row in results), key=repr)


@pytest.mark.parametrize(("window", "levels"), [(50, 3), (7, 4), (3, 1)])
def test_shared_passage_removal_matches_brute_force(spark, window, levels):
    rng = Random(window)
    source_words = (
        random_words(rng, 400) + ["again"] * 70 + random_words(rng, 200, vocabulary=2)
    )

    def sample_passage():
        start = rng.randrange(len(source_words))
        length = rng.choice([window - 1, window, window + 1, 2 * window, 5])
        return source_words[start : start + length] + random_words(
            rng, rng.randrange(3)
        )

    rows = [
        (doc_id, " ".join(word for _ in range(4) for word in sample_passage()))
        for doc_id in rng.sample(range(-50, 500), 80)
    ]
    assert run_remove_repeats(
        spark, rows, window=window, levels=levels, block_bytes=4000
    ) == brute_force(rows, window)


def test_remove_repeats_handles_edge_case_rows(spark):
    rng = Random(1)
    long_doc_words = random_words(rng, 100_000)
    passage = " ".join(random_words(rng, 60))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, " ".join(long_doc_words)),
        (5, f"{passage} {passage}"),
        (5, passage),
        (None, passage),
        (7, "\t".join(long_doc_words[-50:])),
        (7, "\t".join(long_doc_words[-50:])),
        (7, " ".join(long_doc_words[-49:])),
        (8, passage.upper()),
    ]
    assert run_remove_repeats(spark, rows) == brute_force(rows, 50)


def test_preserves_whitespace_in_remaining_text(spark):
    docs = create_documents_df(
        spark, [(1, "a b c"), (2, " één\n\na  b\tc\nlast  line\n"), (3, "x a b c")]
    )
    assert collect_sorted_tuples(remove_repeats(docs, window=3, levels=1)) == [
        (1, 3, 0, "a b c"),
        (2, 6, 3, " één\n\nlast  line\n"),
        (3, 4, 3, "x "),
    ]


def test_passage_length_doubles_until_no_candidates_remain(spark):
    words = random_words(Random(2), 100)
    docs = create_documents_df(
        spark,
        [(1, " ".join(words)), (2, " ".join(words[:20])), (3, " ".join(words[-9:]))],
    )
    levels = [
        (length, passages_df.count())
        for length, passages_df in repeat_levels(docs, first_length=4)
    ]
    assert levels == [(8, 4), (16, 2), (32, 0)]


def test_empty_input_returns_no_rows(spark):
    assert run_remove_repeats(spark, []) == []


def test_job_matches_reference_sql(spark, sample_shop):
    assert_same_rows(
        repeated_passages(spark, sample_shop).toArrow(),
        run_corpus_sql(REPEATED_PASSAGES, sample_shop),
    )
