import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length

from rowloom.llm import exact_dedup, queries
from rowloom.llm.documents import lower_ascii
from rowloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparison import assert_same_rows, run_sql
from tests.llm.made_up_corpus import EDGE_CASE_ROWS, documents, count_by_columns


def reference_dedup(rows, select_id):
    ids_by_digest = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_digest[hashlib.sha256((text or "").encode().lower()).hexdigest()].append(
            doc_id
        )
    expected = Counter()
    for digest, ids in ids_by_digest.items():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        expected.update(
            (doc_id, keep_id, len(ids), n == ids.index(keep_id), digest)
            for n, doc_id in enumerate(ids)
        )
    return expected


def skewed_rows():
    rng = random.Random(0)
    return [
        (n - 300, "Hot text" if n % 3 == 0 else f"TEXT é{rng.randrange(400)}")
        for n in range(900)
    ]


def test_query_matches_reference_sql(spark, given_shop):
    expected = run_sql(queries.DUPLICATE_GROUPS_SQL, given_shop)
    assert_same_rows(queries.duplicate_groups(spark, given_shop).toArrow(), expected)


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_edge_case_rows_match_reference(odd_docs, keep, choose):
    assert count_by_columns(
        find_exact_duplicates(odd_docs, lower_ascii, keep), "*"
    ) == reference_dedup(EDGE_CASE_ROWS, choose)


@pytest.mark.parametrize("level_bits, segment_entries", [(1, 8), (3, 50)])
def test_result_is_independent_of_tree_parameters(spark, level_bits, segment_entries):
    result_df = find_exact_duplicates(
        documents(spark, skewed_rows(), 21),
        lower_ascii,
        "smallest",
        level_bits,
        segment_entries,
    )
    assert count_by_columns(result_df, "*") == reference_dedup(skewed_rows(), min)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda text: length(text).cast("bigint")
    )
    result_df = find_exact_duplicates(documents(spark, skewed_rows(), 5), lower_ascii)
    assert count_by_columns(result_df, "*") == reference_dedup(skewed_rows(), min)


def test_lowercasing_is_ascii_only_and_opt_in(spark):
    docs = documents(spark, [(1, "Äa"), (2, "äa"), (3, "ÄA")])
    assert count_by_columns(
        find_exact_duplicates(docs, lower_ascii), "doc_id", "keep_id"
    ).keys() == {(1, 1), (2, 2), (3, 1)}
    assert find_exact_duplicates(docs).where("NOT kept").isEmpty()


def test_drop_duplicates_keeps_one_full_row_per_text(odd_docs, any_scale):
    deduped_df = drop_exact_duplicates(odd_docs, lower_ascii, "largest")
    assert deduped_df.dtypes == odd_docs.dtypes
    expected = Counter(
        (doc_id, "key")
        for doc_id, _, _, is_kept, _ in reference_dedup(EDGE_CASE_ROWS, max)
        if is_kept
    )
    assert count_by_columns(deduped_df, "doc_id", "key") == expected


def test_rows_with_same_id_and_text_are_deduplicated(spark):
    docs = documents(
        spark,
        [
            (1, "a", "y"),
            (1, "a", "x"),
            (1, "a", "y"),
            (2, "a", "w"),
            (None, "b"),
            (None, "b"),
        ],
        2,
    )
    assert count_by_columns(drop_exact_duplicates(docs), "*") == {
        (1, "a", "x"): 1,
        (None, "b", None): 1,
    }


def test_empty_input_returns_no_rows(no_docs):
    assert (
        find_exact_duplicates(no_docs).collect()
        == drop_exact_duplicates(no_docs).collect()
        == []
    )
