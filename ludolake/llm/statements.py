"""DuckDB reference queries for tests, covering the corpus query columns expressible in SQL."""

_LOWERCASE_TEXT_SQL = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_NON_SPACE_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_PLAIN_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 5 = 1 AS held_out,
        unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_NON_SPACE_WORD_PATTERN}) || ['']) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""

LICENSE_NAMES_SQL = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_PLAIN_WORD_PATTERN}) AS words FROM documents),
placed AS (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM split),
named AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER text = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER text = 'public'
            AND lead(word, 2) OVER text = 'license' THEN 'gpl' END AS label
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN named USING (doc_id) GROUP BY ALL
"""

REVISITS_SQL = """
WITH firsts AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages)
SELECT page_id, payload_bytes, if(page_id = first_id, 'response', 'revisit') AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM firsts
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_NON_SPACE_WORD_PATTERN}) AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 4], ' ')
        FOR i IN range(1, greatest(len(words) - 3, 2)) IF len(words) > 0]) AS shingles
    FROM split),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM members AS a JOIN members AS b USING (shingle)
    GROUP BY source, target, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS source FROM sets
    UNION SELECT doc_id, target FROM reached JOIN links USING (source))
SELECT doc_id, len(shingles) AS n_shingles, min(source) AS component_id,
    doc_id = min(source) AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

TEXT_STATISTICS_SQL = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, {_NON_SPACE_WORD_PATTERN}) AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, {_NON_SPACE_WORD_PATTERN})]
            AS lines
    FROM documents),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS run
    FROM split),
repeated AS (SELECT * FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 3)) FROM repeated),
repeats AS (SELECT doc_id, count(*) AS repeat_words FROM covered GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeat_words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

CONTAMINATION_SQL = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_PLAIN_WORD_PATTERN}) AS words FROM documents),
items AS (SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_PLAIN_WORD_PATTERN}) AS words FROM benchmark),
windows AS (
    SELECT item_id::VARCHAR AS item_id, least(len(words), 13) AS width,
        unnest([array_to_string(words[i:i + 12], ' ')
            FOR i IN range(1, greatest(len(words) - 11, 2))]) AS run
    FROM items WHERE len(words) > 0),
runs AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ')
            FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM split, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
    FROM runs JOIN windows USING (width, run))
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""
