import random
from collections import Counter
from fnmatch import fnmatchcase

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlens.llm import queries, queries_sql, url_filter
from tests.llm import corpora
from tests.support import assert_tables_equal, get_sample_data_dir

RULE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "path": pa.string(),
        "action": pa.string(),
        "priority": pa.int32(),
    }
)


def create_rules_df(spark, rules):
    return spark.createDataFrame(corpora.table(RULE_SCHEMA, rules))


def reference_filter_decision(host, path, rules):
    matches = [
        (len(site + prefix), action, site + prefix)
        for site, prefix, action in rules
        if fnmatchcase(path, prefix + "*")
        and (not site or fnmatchcase("." + host, "*." + site))
    ]
    _, action, rule = max(matches, default=(0, "allow", None))
    return host, path, rule, action


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_indexed_lookup_matches_brute_force(spark, max_broadcast_bytes):
    rng = random.Random(4)

    def random_string(fragments, min_count, max_count):
        return "".join(rng.choices(fragments, k=rng.randint(min_count, max_count)))

    def random_path(fragments):
        return rng.choice(["", "/", "/" + random_string(fragments, 1, 5)])

    host_parts = ["a", "bb", "c", ".", ".", "-"]
    path_parts = ["x", "Y", "/", ".", "+(", "\\"]
    rules = [
        (
            random_string([*host_parts, "*"], 3, 5),
            random_path([*path_parts, "*"]),
            rng.choice(url_filter.ACTIONS),
        )
        for _ in range(150)
    ]
    rules += [("", "/x/", "block"), ("*a*", "/Y*x", "block")]
    urls = [
        (random_string(host_parts, 0, 7), random_path(path_parts)) for _ in range(3000)
    ]
    pages_df = corpora.pages(
        spark, ((i, f"http://{host}{path}") for i, (host, path) in enumerate(urls))
    )
    result_df = url_filter.apply_url_rules(
        pages_df, create_rules_df(spark, rules), max_broadcast_bytes=max_broadcast_bytes
    )
    expected = [reference_filter_decision(*url, rules) for url in urls]
    assert [row[3:] for row in result_df.orderBy("page_id").collect()] == expected
    assert len({rule for _, _, rule, _ in expected}) > 40


def test_rules_are_indexed_by_rarest_complete_token(spark):
    rules = [
        ("example.com", "/en/shop", "block"),
        ("*ads.com", "", "block"),
        ("*bet*", "", "block"),
    ]
    tokens = ["com"] * 5 + ["example"] * 4 + ["en"] * 2 + [""] * 6
    url_tokens_df = spark.range(1).select(F.explode(F.lit(tokens)).alias("token"))
    index_df = url_filter._index_by_rarest_token(
        url_filter._compile_rules(create_rules_df(spark, rules)), url_tokens_df, True
    )
    assert dict(index_df.select("rule", "token").collect()) == {
        "example.com/en/shop": "en",
        "*ads.com": "com",
        "*bet*": "",
    }


def test_handles_url_edge_cases(spark):
    long_host = "a." * 200_000 + "net"
    cases = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "HTTP://M.Example.COM/en/A?b=http://c#d": (
            "m.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "http://É.www.example.com/en/\n#x": (
            "É.www.example.com",
            "/en/\n",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "http://a.org/x.net/es/": ("a.org", "/x.net/es/", None, "allow"),
        "http://my-bet.com/": ("my-bet.com", "/", "*^bet^*", "block"),
        "http://alphabet.org/bet": ("alphabet.org", "/bet", None, "allow"),
        f"://{long_host}/fr/": (long_host, "/fr/", "net/fr/", "block"),
    }
    rules_df = create_rules_df(
        spark,
        [*queries.SITE_RULES, ("*^bet^*", None, "block", 1), ("NET", "/fr/", "allow")],
    )
    pages_df = corpora.pages(spark, [(None, url) for url in cases] * 2)
    records = corpora.collect_records(
        url_filter.apply_url_rules(
            corpora.with_conflicting_columns(pages_df, "host", "rule", "token"),
            rules_df,
        )
    )
    decisions = [
        (r["url"], (r["host"], r["path"], r["rule"], r["verdict"])) for r in records
    ]
    assert Counter(decisions) == Counter([*cases.items()] * 2)
    assert corpora.preserves_conflicting_columns(records)


def test_handles_empty_inputs_and_rejects_unknown_actions(spark):
    pages_df = corpora.pages(spark, [(1, "http://a.com/")])
    rules_df = create_rules_df(spark, queries.SITE_RULES)
    assert (
        url_filter.apply_url_rules(pages_df, rules_df.limit(0), default="block")
        .first()
        .verdict
        == "block"
    )
    assert url_filter.apply_url_rules(pages_df.limit(0), rules_df).collect() == []
    with pytest.raises(ValueError, match="Actions"):
        url_filter.apply_url_rules(
            pages_df, create_rules_df(spark, [("a.com", "/", None)])
        )


def test_url_verdicts_query_matches_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.register(
            "pages", pa.Table.from_pylist(corpora.read_sample_rows("pages", "sf0.1"))
        )
        expected = pa.table(connection.sql(queries_sql.URL_VERDICTS_SQL))
    assert_tables_equal(
        queries.url_verdicts(spark, get_sample_data_dir("sf0.1")), expected
    )
