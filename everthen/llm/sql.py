"""DuckDB reference queries for the corpus job outputs that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _shingles_sql(table: str, key: str) -> str:
    words = r"regexp_extract_all(lower(text), '[0-9a-z\x{80}-\x{10FFFF}]+')"
    return f"""
    SELECT DISTINCT {key}, unnest([array_to_string(words[n : n + 4], ' ') FOR n IN range(1, len(words) - 3)]) AS shingle
    FROM (SELECT {key}, {words} AS words FROM {table})
    """


BENCHMARK_LEAKS_SQL = f"""
WITH wanted AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS shingles FROM ({_shingles_sql("benchmark", "item_id")})),
leaks AS (
    SELECT doc_id, item_id, count(*) / any_value(shingles) AS share
    FROM ({_shingles_sql("documents", "doc_id")}) JOIN wanted USING (shingle)
    GROUP BY ALL HAVING share >= 0.8
)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS items, coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id
"""

# Document and source sizes for the source mix. Document selection is random, so it is not covered here.
SOURCE_SIZES_SQL = f"""
SELECT doc_id, len({_WORDS_SQL.format("text")}) AS size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents
"""

# Each URL's components and matching site rule. The remaining classifications come from mined rules.
FITTING_SITE_RULES_SQL = f"""
WITH rules (site, start) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
), parsed AS (
    SELECT page_id, {_ASCII_LOWER_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(site || start, length(site || start)) AS rule
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, start)
GROUP BY ALL
"""

# Exact nearest neighbours, used as ground truth to measure the recall of the approximate search.
EXACT_NEIGHBOURS_SQL = """
SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.embedding::DOUBLE[], v.embedding::DOUBLE[]) AS score
FROM embeddings q JOIN embeddings v ON q.vec_id % 20 = 0 AND q.vec_id <> v.vec_id
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score DESC, v.vec_id) <= 20
"""
