"""DuckDB reference queries for the corpus jobs expressible in SQL. The other jobs are tested against brute force."""

from string import ascii_lowercase, ascii_uppercase

_WORD = r"'[^\x20\x09-\x0D]+'"

_LINES = rf"""(
    SELECT *, len(regexp_extract_all(line, {_WORD})) AS n_words,
        lower(trim(regexp_replace(regexp_replace(line, '[\x20\x09-\x0D]+', ' ', 'g'), '[0-9]+', '0', 'g'), ' '))
            AS plain
    FROM (
        SELECT doc_id, [source] AS site, md5(text) AS content, unnest(string_split(text, chr(10))) AS line,
            generate_subscripts(string_split(text, chr(10)), 1) AS line_no
        FROM documents
    )
)"""

CROSS_SITE_BOILERPLATE = f"""
WITH marked AS (
    SELECT *, n_words > 0 AND count(DISTINCT site) OVER (PARTITION BY plain) >= 5 AS is_removed FROM {_LINES}
)
SELECT doc_id,
    if(count(line) = 0, NULL, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_removed), '')) AS text,
    count(*) FILTER (is_removed) AS n_removed_lines
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

QUALITY_VERDICTS = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD}) AS words FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM words QUALIFY len(five) = 5
),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeat_words
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS covered FROM repeated) GROUP BY doc_id
),
counted AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY site, plain) AS having_line,
        count(DISTINCT content) OVER (PARTITION BY site) AS on_site
    FROM {_LINES} WHERE n_words > 0
),
lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS dup_lines,
        sum(n_words) FILTER (having_line > 4 AND (having_line > 1000 OR having_line > 0.01 * on_site)) AS removed
    FROM counted GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(dup_lines, 0) AS n_dup_lines,
    coalesce(repeat_words, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND n_words - coalesce(removed, 0) >= greatest(10, 0.3 * n_words) AS kept,
    coalesce(removed, 0)::BIGINT AS n_removed_words
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)
"""

_FOLDED_WORDS = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""


def _ten_grams_sql(table: str, id_column: str) -> str:
    return f"""(
        SELECT id, place, total,
            list(word) OVER (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
        FROM (
            SELECT id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place
            FROM (SELECT {id_column} AS id, {_FOLDED_WORDS} AS words FROM {table})
        )
    )"""


BENCHMARK_OVERLAP = f"""
WITH windows AS (
    SELECT DISTINCT id::VARCHAR AS item_id, run FROM {_ten_grams_sql("benchmark", "item_id")}
    WHERE len(run) = least(10, total)
),
runs AS (
    SELECT id AS doc_id, place, run[1:size] AS run
    FROM {_ten_grams_sql("documents", "doc_id")}
    JOIN (SELECT DISTINCT len(run) AS size FROM windows) ON size <= len(run)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit_words, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + len(run))) AS word FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len({_FOLDED_WORDS}) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM documents LEFT JOIN hits USING (doc_id)
"""
