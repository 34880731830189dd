import pytest
from pyspark.sql import functions as F

from feedworks.llm import queries, urls

# Synthetic URLs with their expected host, path, matching rule and verdict under the crawl rules.
CASES = [
    (
        "https://WWW.Example.ORG/es/1?x#y",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://example.org?next=/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("http://com/de/", "com", "/de/", "com/de/", "block"),
    ("a://É.com/de/b://x.org/", "É.com", "/de/b://x.org/", "com/de/", "block"),
    ("http://a.com/de", "a.com", "/de", None, "allow"),
    ("http://spam.com/fr/1", "spam.com", "/fr/1", "com/fr/", "allow"),
    (
        "https://www.Spam.net/a//b/?utm_source=x&q=1&p=2#top",
        "www.spam.net",
        "/a//b/",
        None,
        "block",
    ),
    ("https://spam.net/a/b?q=1", "spam.net", "/a/b", None, "allow"),
    (
        "http://a.com/de/" + "x" * 100_000,
        "a.com",
        "/de/" + "x" * 100_000,
        "com/de/",
        "block",
    ),
    ("file:///org/", "", "/org/", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]
LISTED = [
    "http://spam.com/fr/1",
    "http://me@spam.net.:80/a/./b?p=2&q=1",
    "no host",
    None,
] * 2


def test_rules_take_precedence_over_blocklist(spark):
    pages = spark.createDataFrame(
        [(None, case[0]) for case in CASES * 2], "page_id long, url string"
    )
    blocklist = spark.createDataFrame([(url,) for url in LISTED], "url string")
    actual = (
        queries.url_verdicts(pages, blocklist)
        .select("host", "path", "rule", "verdict")
        .collect()
    )
    assert sorted(map(tuple, actual), key=repr) == sorted(
        (case[1:] for case in CASES * 2), key=repr
    )


def test_canonical_url_normalizes_only_equivalent_forms(spark):
    expected = {
        "http://a@b@WWW.Sp%41m.net..:443/x/../%61/y/z/%2E%2e/..//b/.": "spam.net/a/b",
        "http://spam.net/../../a/..b/c..": "spam.net/a/..b/c..",
        "http://spam.net/a/..": "spam.net",
        "http://spam.net:8080/caf%C3%a9?%71=%31&p=a+b": "spam.net:8080/café?p=a+b&q=1",
        "http://spam.net/a%2Fb%3Fc?q=%26%2B%3D%2561": "spam.net/a%2Fb%3Fc?q=%26%2B%3D%2561",
        "http://spam.net/100%/%7e%zz": "spam.net/100%/~%zz",
        "http://spam.net/caf%E9": "spam.net/caf%E9",
        f"http://a{'.' * 200_000}b/": f"a{'.' * 200_000}b",
        "http:///a": None,
    }
    pages = spark.createDataFrame([(url,) for url in expected], "url string")
    assert dict(pages.select("url", urls.canonical_url("url")).collect()) == expected


@pytest.mark.parametrize("max_blocks, list_bytes", [(2**19, 2**25), (2, 0)])
def test_join_removes_false_positives_from_saturated_bloom_filter(
    spark, monkeypatch, max_blocks, list_bytes
):
    monkeypatch.setattr(urls, "MAX_LIST_BYTES", list_bytes)
    pages = spark.range(6000).selectExpr(
        "id AS key",
        "'http://a.net/' || greatest(id, 2000) AS url",
        "0 AS verdict",
        "1 AS row",
    )
    classified_df = urls.classify_urls(
        pages, listed=pages.filter("key % 4 = 0"), max_blocks=max_blocks
    )
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()
    expected = [
        (n, "block" if n < 2000 or n % 4 == 0 else "allow") for n in range(6000)
    ]
    assert sorted(classified_df.select("key", "verdict").collect()) == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(50_000).select("id", F.col("id").cast("string").alias("key"))
    candidates = urls._apply_bloom_filter(keys, keys.filter("id < 3200"), blocks=100)
    true_positives, false_positives = candidates.agg(
        F.count_if(F.col("id") < 3200), F.count_if(F.col("id") >= 3200)
    ).first()
    assert true_positives == 3200 and false_positives < 150


def test_handles_conflicting_null_and_empty_rules(spark):
    rules = [
        ("allow", "A.net", None),
        ("block", "a.net", ""),
        ("block", None, "/"),
        (None, "b.net", "/"),
    ]
    rules = spark.createDataFrame(rules * 2, "verdict string, host string, path string")
    pages = spark.createDataFrame([("x://a.net",), ("x://b.net/",)], "url string")
    classified_df = urls.classify_urls(pages, rules).select("url", "rule", "verdict")
    assert sorted(classified_df.collect()) == [
        ("x://a.net", "a.net", "block"),
        ("x://b.net/", None, "allow"),
    ]
    assert not urls.classify_urls(
        pages.limit(0), rules.limit(0), pages.limit(0)
    ).collect()


def test_classify_page_urls_reads_blocklist_file(spark, small, tmp_path):
    pages = spark.read.parquet(f"{small}/pages.parquet").collect()
    blocked_page = next(page for page in pages if ".net/" in page.url)
    (tmp_path / "list.txt").write_text(f"{blocked_page.url}\n")
    report = queries.classify_page_urls(
        spark, small, str(tmp_path / "list.txt")
    ).collect()
    assert len(report) == len(pages)
    assert [(row.page_id, row.verdict) for row in report if row.listed] == [
        (blocked_page.page_id, "block")
    ]
