"""URL filtering with allow and block rules, using an inverted index to avoid a cross join.

A token is a maximal run of ASCII letters and digits. Each rule is indexed by whichever of its
literal tokens is rarest among the URLs. URLs are joined to the index by token, and only the
resulting candidate rules have their regular expressions evaluated. Everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.rows import columns_except
from orderlens.operators.joins import skew_aware_join
from orderlens.sources.scratch import materialize_to_parquet

ACTIONS = ("allow", "block")

# Rule sets up to this estimated size are broadcast. Larger ones use a skew-aware join on token.
MAX_BROADCAST_BYTES = 64 << 20

# Every URL has this token. It is the index key for rules that have no literal token.
_CATCH_ALL_TOKEN = ""

_TOKEN_PATTERN = "[A-Za-z0-9]+"
# A rule's token is literal only if neither a wildcard nor the rule's open end can extend it.
_LITERAL_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"
_TOKEN_BOUNDARY_PATTERN = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = "allow",
    url_column: str = "url",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the best matching ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A to Z lowercased,
    and the path from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path``, ``action`` and optionally ``priority``. A rule matches its host
    and all subdomains, and its path is matched as a prefix. In both, ``*`` matches any sequence of
    characters and ``^`` a token boundary. A null or empty host or path matches everything. The
    highest priority takes precedence, then the longest rule, then ``block``. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    All rows are preserved, including duplicates. Existing columns with these four names are replaced.
    """
    compiled = _compile_rules(rules)
    size_expr = F.sum(F.octet_length("pattern") + 2 * F.octet_length("rule") + 100)
    rule_bytes, n_invalid = compiled.agg(
        size_expr, F.count_if(~F.col("action").isin(*ACTIONS))
    ).first()
    if n_invalid or default not in ACTIONS:
        raise ValueError(f"Actions must be one of {ACTIONS}.")
    use_broadcast = (rule_bytes or 0) <= max_broadcast_bytes

    payload = F.struct(*columns_except(pages, "host", "path", "rule", "verdict"))
    rows = pages.select(
        payload.alias("row"), _extract_host_and_path(F.col(url_column)).alias("address")
    )
    addresses = materialize_to_parquet(rows.select("address").distinct())
    tokens = addresses.withColumn(
        "token", F.explode(_extract_tokens(F.col("address"), _TOKEN_PATTERN))
    )
    rule_index = _index_by_rarest_token(compiled, tokens, use_broadcast)
    if use_broadcast:
        candidates = tokens.join(F.broadcast(rule_index), "token")
    else:
        candidates = skew_aware_join(tokens, rule_index, "token", "inner")
    precedence = F.struct(
        "priority", F.length("rule").alias("length"), "action", "rule"
    )
    matches = candidates.filter(F.rlike("address", "pattern"))
    best_matches = matches.groupBy("address").agg(F.max(precedence).alias("winner"))
    return skew_aware_join(rows, best_matches, "address").select(
        "row.*",
        F.substring_index("address", "/", 1).alias("host"),
        F.regexp_extract("address", "(?s)/.*", 0).alias("path"),
        "winner.rule",
        F.coalesce("winner.action", F.lit(default)).alias("verdict"),
    )


def _extract_host_and_path(url: Column) -> Column:
    """Return the host and path as one string; the path begins at the first slash."""
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return F.concat_ws("", _lower_ascii(host), path)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _extract_tokens(text: Column, pattern: str) -> Column:
    return F.array_union(
        F.regexp_extract_all(text, F.lit(pattern), 0), F.array(F.lit(_CATCH_ALL_TOKEN))
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Return each rule with its regular expression and the tokens a matching URL must contain."""
    host = _lower_ascii(F.coalesce("host", F.lit("")))
    path = F.coalesce("path", F.lit(""))
    host_glob = F.when(host == "", "*").otherwise(host)
    subdomain_regex = F.when(host_glob.startswith("*"), "").otherwise(r"(?:[^/]*\.)?")
    host_regex = F.concat(
        subdomain_regex, _pattern_to_regex(host_glob, "[^/]*"), F.lit(r"(?=/|\z)")
    )
    priority = F.col("priority") if "priority" in rules.columns else F.lit(0)
    return rules.select(
        F.concat(host, path).alias("rule"),
        F.coalesce("action", F.lit("")).alias("action"),
        F.coalesce(priority, F.lit(0)).alias("priority"),
        F.concat(F.lit(r"(?s)\A"), host_regex, _pattern_to_regex(path, ".*")).alias(
            "pattern"
        ),
        _extract_tokens(F.concat(host, F.lit("^"), path), _LITERAL_TOKEN_PATTERN).alias(
            "tokens"
        ),
    )


def _pattern_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    with_boundaries = F.replace(escaped, F.lit("^"), F.lit(_TOKEN_BOUNDARY_PATTERN))
    return F.replace(with_boundaries, F.lit("*"), F.lit(wildcard_regex))


def _index_by_rarest_token(
    rules: DataFrame, url_tokens: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Index each rule by its ``token`` that occurs in the fewest distinct URLs."""
    rule_tokens = rules.withColumn("token", F.explode("tokens"))
    if use_broadcast:
        url_tokens = url_tokens.join(
            F.broadcast(rule_tokens.select("token")), "token", "left_semi"
        )
    with_counts = skew_aware_join(
        rule_tokens, url_tokens.groupBy("token").count(), "token"
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    by_rule = with_counts.groupBy("rule", "action", "priority", "pattern")
    return by_rule.agg(F.min(sort_key)["token"].alias("token"))
