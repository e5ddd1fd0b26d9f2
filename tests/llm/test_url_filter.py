"""All URLs in this file are synthetic test data."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from rowloom.llm import queries
from rowloom.llm.url_filter import (
    DEFAULT_BLOCK_RULES,
    WildcardAutomaton,
    classify_urls,
    build_site_rules,
)
from tests.comparison import assert_same_rows, run_sql
from tests.llm.made_up_corpus import count_by_columns, with_clashing_columns

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "http://",
        "http://net",
        "http://net/",
        "http://.net/",
        "x://a.NET?b/",
    ),
    *(
        "http://Example.Net/en/",
        "http://example.net/EN/",
        "http://example.net/en",
        "http://notexample.net/en/",
    ),
    *(
        "http://example.net:80/",
        "http://example.com/x.net/",
        "http://a.org/fr/?u=http://b.net/",
        "http://a.org#/fr/",
    ),
    *(
        "http://É.org/fr/é\n😀",
        "a?b://example.com/de/",
        "http://planet/",
        f"http://{'a.' * 5000}net/{'b' * 5000}",
    ),
]


@pytest.fixture(scope="module")
def odd_pages(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd-pages")
    pq.write_table(
        pa.table({"page_id": range(len(EDGE_CASE_URLS)), "url": EDGE_CASE_URLS}),
        data_dir / "pages.parquet",
    )
    return str(data_dir)


def glob_to_regex(glob):
    host, slash, path = glob.partition("/")
    parts = [(host, "[^/]"), (slash + path, ".")]
    return "".join(
        {"*": f"{wildcard}*", "?": wildcard}.get(c, re.escape(c))
        for part, wildcard in parts
        for c in part
    )


@pytest.mark.parametrize("shop_dir", ["given_shop", "odd_pages"], indirect=True)
def test_site_rules_match_reference_sql(spark, shop_dir):
    verdicts_df = queries.page_verdicts(spark, shop_dir)
    site_verdicts_df = verdicts_df.withColumn(
        "verdict", when(col("rule").isNotNull(), col("verdict"))
    ).drop("category")
    assert_same_rows(
        site_verdicts_df.toArrow(), run_sql(queries.SITE_VERDICTS_SQL, shop_dir)
    )
    assert all(
        row.verdict == ("block" if row.category else "allow")
        for row in verdicts_df.where("rule IS NULL").collect()
    )


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_regex_reference(seed):
    rng = random.Random(seed)
    globs = [
        "".join(rng.choices("aab./é*?", k=rng.randrange(9))) for _ in range(seed * 6)
    ]
    globs.sort(key=len, reverse=True)
    urls = ["".join(rng.choices("aab./é😀", k=rng.randrange(10))) for _ in range(500)]
    patterns = [re.compile(glob_to_regex(glob)) for glob in globs]
    expected = [
        next(
            (n for n, pattern in enumerate(patterns) if pattern.fullmatch(url)),
            len(globs),
        )
        for url in urls
    ]
    assert WildcardAutomaton(globs).first_matches(pa.array(urls)).tolist() == expected


def test_handles_literal_asterisks_bare_hosts_and_duplicate_rows(spark):
    urls = [
        "h://a.test/*x",
        "h://a.test/yx",
        "h://b.test",
        "h://casino.test/",
        "h://c.test/casino",
        "h://c.test/a.exe",
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame([*enumerate(urls), (None, None)] * 2, ["page_id", "url"])
    )
    rules = [
        *build_site_rules([("block", "a.test/*"), ("allow", "B.test")]),
        *DEFAULT_BLOCK_RULES,
    ]
    expected = {
        0: "a.test/*",
        1: None,
        2: "B.test",
        3: "gambling",
        4: None,
        5: "downloads",
        None: None,
    }
    assert count_by_columns(
        classify_urls(pages_df, rules), "page_id", "rule"
    ) == dict.fromkeys(expected.items(), 2)
    assert count_by_columns(
        classify_urls(pages_df, [], default="block"), "verdict"
    ) == {("block",): 14}
    assert classify_urls(pages_df.limit(0), rules).collect() == []
