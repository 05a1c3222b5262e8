"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

SUBSTRING_DEDUP = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, count(*) OVER ahead AS size, md5(string_agg(word, ' ') OVER ahead) AS spelling
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
judged AS (
    SELECT *, size = 35 AND count(*) OVER (PARTITION BY spelling) > 1 AS repeated FROM windows
),
marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

NGRAM_JACCARD_JOIN = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    ) AS shingle
    FROM (
        SELECT doc_id, len(words) AS n, unnest(words) AS word,
            generate_subscripts(words, 1) AS place
        FROM split
    )
    QUALIFY place <= greatest(n - 3, 1)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
),
reached(doc_id, found) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = found
)
SELECT doc_id, n_shingles, min(found) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

QUALITY_RULES = rf"""
WITH split AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words
    FROM documents
),
triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS triple
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (FROM triples QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1),
        range(3) steps(step)
    GROUP BY doc_id
),
lines AS (
    SELECT *, lower(regexp_replace(line, '\PL+', '', 'g')) AS letters,
        len(regexp_extract_all(line, {_WORD_PATTERN})) AS line_words
    FROM (
        SELECT doc_id, source, md5(body) AS digest, unnest(string_split(body, chr(10))) AS line
        FROM split
    )
),
counted AS (
    SELECT *,
        letters <> '' AND count(DISTINCT digest) OVER (PARTITION BY source, letters) > 5 AS frequent
    FROM lines
),
weighed AS (
    SELECT *, sum(line_words) OVER page AS total, sum(line_words * frequent::INT) OVER page AS lost
    FROM counted WINDOW page AS (PARTITION BY doc_id)
),
claimed AS (
    SELECT *, frequent
        AND 2 * count(DISTINCT CASE WHEN 2 * lost > total THEN digest END) OVER holders
            > count(DISTINCT digest) OVER holders
        AND digest = first_value(digest) OVER (
            PARTITION BY source, letters ORDER BY 2 * lost <= total, total < 50, doc_id
        ) AS own
    FROM weighed WINDOW holders AS (PARTITION BY source, letters)
),
line_figures AS (
    SELECT doc_id,
        count(*) FILTER (line_words > 0) - count(DISTINCT line) FILTER (line_words > 0)
            AS n_dup_lines,
        count(*) FILTER (gone) AS n_removed_lines,
        coalesce(sum(line_words) FILTER (gone), 0)::BIGINT AS n_removed_words
    FROM (
        SELECT *, frequent
            AND NOT (own AND 2 * sum(line_words * own::INT) OVER page > lost) AS gone
        FROM claimed WINDOW page AS (PARTITION BY doc_id)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, n_dup_lines,
    coalesce(repeats.n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 2 * n_removed_words <= n_words AS kept, n_removed_lines, n_removed_words
FROM split JOIN line_figures USING (doc_id) LEFT JOIN repeats USING (doc_id)
"""
