"""Reference DuckDB SQL for the corpus query columns that have an exact expected result."""

BASE_STATISTICS = r"""
WITH parts AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN split(text, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS five FROM placed
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM (
        SELECT * FROM windows WHERE len(five) = 5
        QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
    ), range(5) steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM parts LEFT JOIN repeats USING (doc_id)
"""

FITTING_URL_RULES = """
WITH parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path, translate(
        regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS host FROM pages
), rules(domain, start) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'),
        ('com', '/de/')
)
SELECT page_id, host, path, arg_max(domain || start, length(domain || start)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
GROUP BY ALL
"""

LICENCE_NAMES = r"""
WITH parts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words FROM documents
), labelled AS (
    SELECT doc_id, generate_subscripts(words, 1) - 1 AS place, unnest([CASE
        WHEN words[n:n + 1] = ['mit', 'license'] THEN 'mit'
        WHEN words[n:n + 1] = ['apache', 'license'] THEN 'apache'
        WHEN words[n:n + 2] = ['general', 'public', 'license'] THEN 'gpl'
    END FOR n IN range(1, len(words) + 1)]) AS label FROM parts
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM parts LEFT JOIN (FROM labelled WHERE label IS NOT NULL) USING (doc_id) GROUP BY ALL
"""
