"""Bloom filter cascade and URL rule tests, checked against reference SQL joins. All URLs are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimrisk.llm import queries, queries_sql
from claimrisk.llm.bloom_cascade import BloomCascade
from claimrisk.llm.url_filter import RuleCascades, classify_urls
from tests.llm.corpora import run_duckdb_query
from tests.support import assert_same_rows, make_dataframe, physical_plan

pytestmark = pytest.mark.overlapped

URL_CASES = {
    "http://A.Example.NET/en/x?q=/de/": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "x://net/#://org/fr/": ("net", "/", "net/", "block"),
    "https://É.example.com/de/\n": (
        "É.example.com",
        "/de/\n",
        "example.com/de/",
        "block",
    ),
    "https://example.com/de": ("example.com", "/de", None, "allow"),
    "https://example.org?/fr/": ("example.org", "", None, "allow"),
    "://"
    + "a." * 50_000
    + "org/fr/": ("a." * 50_000 + "org", "/fr/", "org/fr/", "allow"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(0, 40_000, 1, 2).selectExpr("id % 20000 AS key")
    cascade = BloomCascade.build(universe_df.where("key % 20 = 0"), universe_df, 20_000)
    assert len(cascade.levels) >= 3
    assert universe_df.where(cascade.levels[0].passes(F.col("key"))).count() > 2_000
    assert universe_df.where(
        cascade.contains(F.col("key")) != F.expr("key % 20 = 0")
    ).isEmpty()


def test_sample_pages_match_sql_without_join_shuffle_or_python_udf(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    expected = run_duckdb_query(
        queries_sql.URL_VERDICTS, pages=pq.read_table(f"{sample_dir}/pages.parquet")
    )
    assert_same_rows(verdicts_df.toArrow(), expected)
    assert not any(
        node in physical_plan(verdicts_df)
        for node in ("Join", "Exchange", "Python", "html")
    )


@pytest.mark.parametrize("urls", [[*URL_CASES, *URL_CASES], []])
def test_example_urls_get_expected_verdicts(spark, tmp_path, urls):
    pages = pa.table(
        {
            "page_id": pa.array(range(len(urls)), pa.int64()),
            "url": pa.array(urls, pa.string()),
        }
    )
    pq.write_table(pages, tmp_path / "pages.parquet")
    rows = sorted(queries.url_verdicts(spark, str(tmp_path)).collect())
    assert [row[1:] for row in rows] == [URL_CASES[url] for url in urls]


def test_edge_case_rules_across_multiple_cascades(spark):
    hosts, paths, verdicts = zip(
        ("A.test", None, "allow"),
        ("a.test", "/x", "allow"),
        ("a.test", "/x", "block"),
        ("b.test", "/", "allow"),
        ("test", "/yy", "block"),
        (None, "/", "allow"),
        ("c.test", "/", None),
    )
    urls = ["s://a.test", "s://w.a.test/xy", "s://b.test/yy", "s://c.test/"]
    pages_df = make_dataframe(
        spark, url=urls, page=range(4), best=range(4), verdict=range(4)
    )
    classified_df = classify_urls(
        pages_df,
        make_dataframe(spark, host=hosts, path=paths, verdict=verdicts),
        "review",
        rules_per_cascade=2,
    )
    assert classified_df.columns == [
        "url",
        "page",
        "best",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert [row[-2:] for row in classified_df.orderBy("page").collect()] == [
        ("a.test", "allow"),
        ("a.test/x", "block"),
        ("b.test/", "allow"),
        (None, "review"),
    ]


def test_unknown_verdict_raises_and_empty_rules_use_default(spark):
    pages_df = make_dataframe(spark, url=["s://a.test/"])
    rules_df = make_dataframe(spark, host=["a.test"], path=["/"], verdict=["deny"])
    with pytest.raises(ValueError, match="deny"):
        classify_urls(pages_df, rules_df)
    assert classify_urls(pages_df, rules_df.limit(0)).first()[-2:] == (None, "allow")


def test_large_mixed_rule_set_matches_reference_join(spark):
    rng = random.Random(3)

    def generate_labels(max_count):
        return [f"n{rng.randrange(400)}" for _ in range(rng.randint(0, max_count))]

    def generate_path(max_length):
        return "".join(rng.choices("/ab", k=rng.randint(0, max_length)))

    hosts = [
        ".".join([*generate_labels(5), f"site{rng.randrange(8_000)}", "test"])
        for _ in range(100_000)
    ]
    paths = [generate_path(rng.choice([3, 60])) for _ in hosts]
    verdicts = rng.choices(["allow", "block"], k=len(hosts))
    url_parts = [
        (".".join([*generate_labels(2), hosts[n]]), paths[n][: rng.randint(0, 90)])
        for n in range(2_000)
    ]
    url_parts += [
        (".".join([*generate_labels(6), "unlisted", "test"]), "/") for _ in range(500)
    ]
    urls = [f"s://{host}/{path[1:]}{generate_path(3)}" for host, path in url_parts]
    rule_columns = {"host": hosts, "path": paths, "verdict": verdicts}
    actual = (
        classify_urls(
            make_dataframe(spark, number=range(len(urls)), url=urls),
            make_dataframe(spark, **rule_columns),
        )
        .drop("url")
        .toArrow()
    )
    reference_sql = """
        SELECT number, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
        FROM pages p LEFT JOIN rules r ON split(p.host, '.')[-2] = split(r.host, '.')[-2]
            AND ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
        QUALIFY row_number() OVER (PARTITION BY number ORDER BY (length(rule), length(r.host), r.verdict) DESC) = 1
    """
    assert_same_rows(
        actual,
        run_duckdb_query(
            reference_sql, pages=actual.select(range(3)), rules=pa.table(rule_columns)
        ),
    )
    assert 500 < actual["rule"].null_count < 2_000


def test_candidates_are_derived_from_url_only_for_listed_hosts(spark):
    hosts, paths = zip(
        *(
            ("x." * depth + "listed.test", "/" * length)
            for depth in range(20)
            for length in range(30)
        )
    )
    rules_df = make_dataframe(spark, host=hosts, path=paths).selectExpr(
        "struct(*) AS key", "'block' AS verdict"
    )
    pages_df = make_dataframe(
        spark, host=["www.other.test", "www.listed.test"], path=["/a/long/path", "/ab"]
    )
    unlisted_row, listed_row = pages_df.select(
        RuleCascades.build(rules_df, pages_df).candidates
    ).collect()
    assert unlisted_row[0] == [] and listed_row[0] == [
        ("listed.test", path) for path in ("", "/", "/a", "/ab")
    ]
