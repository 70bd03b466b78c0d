"""Naive DuckDB reference queries for the corpus query columns that can be expressed in SQL."""

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _ascii_lower(expr: str) -> str:
    return f"translate(coalesce({expr}, ''), '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}')"


_WORDS_EXPR = (
    rf"regexp_extract_all({_ascii_lower('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WINDOW_STARTS_EXPR = "range(1, len(words) - size + 2)"
_NGRAMS_EXPR = (
    f"[array_to_string(words[i : i + size - 1], ' ') FOR i IN {_WINDOW_STARTS_EXPR}]"
)

BENCHMARK_HITS = f"""
WITH docs AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_EXPR} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS size, unnest({_NGRAMS_EXPR}) AS quote
    FROM items WHERE len(words) > 0
),
places AS (
    SELECT doc_id, size, unnest({_WINDOW_STARTS_EXPR}) AS place, unnest({_NGRAMS_EXPR}) AS quote
    FROM docs, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
    FROM places JOIN windows USING (size, quote)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

LICENSE_MENTIONS = f"""
WITH docs AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
mentions AS (
    SELECT doc_id, unnest(range(len(words))) AS word, unnest([
        CASE WHEN words[i : i + 1] = ['mit', 'license'] THEN 'mit'
            WHEN words[i : i + 1] = ['apache', 'license'] THEN 'apache'
            WHEN words[i : i + 2] = ['general', 'public', 'license'] THEN 'gpl' END
        FOR i IN range(1, len(words) + 1)
    ]) AS label
    FROM docs
)
SELECT docs.doc_id, any_value(len(words)) AS n_words, count(label) AS n_base,
    min(word) AS first_word, max(word) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN mentions ON docs.doc_id = mentions.doc_id AND label IS NOT NULL
GROUP BY docs.doc_id
"""

URL_VERDICTS = f"""
WITH rules(domain, prefix, verdict) AS (VALUES
    ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
),
parts AS (
    SELECT page_id, {_ascii_lower("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""

EXACT_NEIGHBOURS = """
WITH vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x <> 0 FOR x IN embedding])
)
SELECT query.vec_id AS query_id, other.vec_id,
    list_cosine_similarity(query.vector, other.vector) AS score
FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
WHERE query.vec_id % 50 = 0
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score DESC, other.vec_id) <= 5
"""

# Only valid for pages where a single <article> element contains all the main text and nothing else.
ARTICLE_TEXTS = r"""
WITH untagged AS (
    SELECT page_id, url, regexp_replace(
        regexp_extract(coalesce(html, ''), '(?s)<article>(.*)</article>', 1),
        '(<[^>]*>|\s)+', ' ', 'g'
    ) AS encoded
    FROM pages
)
SELECT page_id, url,
    encoded.trim().replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
        .replace('&#x27;', chr(39)).replace('&amp;', '&') AS text,
    length(text) AS n_chars
FROM untagged
"""
