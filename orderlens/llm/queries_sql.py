"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

EXACT_TOP_K_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS levels
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.levels, v.levels)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""

URL_VERDICTS_SQL = """
WITH rules(site, prefix, action) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
),
words AS (
    SELECT unnest(['adult', 'bets', 'casino', 'pills', 'poker', 'porn', 'spam', 'xxx']) AS word
),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
matched AS (
    SELECT *,
           (SELECT max_by({'rule': site || prefix, 'action': action}, length(site || prefix))
            FROM rules
            WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)) AS best,
           (SELECT word FROM words
            WHERE list_contains(regexp_extract_all(host, '[a-z0-9]+'), word)
            ORDER BY length(word) DESC, word DESC LIMIT 1) AS word
    FROM parts
)
SELECT page_id, host, path, best.rule AS rule,
       coalesce(best.action, if(word IS NULL, 'allow', 'block')) AS verdict,
       if(best IS NULL, '*^' || word || '^*', NULL) AS word_pattern
FROM matched
"""
