"""DuckDB SQL versions of the corpus queries expressible in plain SQL. Views use the table names."""

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

QUALITY_RULES_SQL = r"""
WITH split AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM windows WHERE three IS NOT NULL
          QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) AS steps(step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, source,
           len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           base_failed OR 100 * n_symbols > 30 * n_words OR 100 * n_dup_lines > 50 * len(lines)
               OR word_chars > 20 * n_words AS failed
    FROM split LEFT JOIN repeats USING (doc_id)
), counts AS (
    SELECT source, count(*) AS n, count(*) FILTER (failed) AS failures
    FROM measured WHERE source IS NOT NULL GROUP BY source
), moments AS (
    SELECT avg(failures / n) AS typical, var_pop(failures / n) AS spread, avg(1 / n) AS noise
    FROM counts
), hosts AS (
    SELECT source,
           spread - noise * typical * (1 - typical) AS between_hosts,
           CASE WHEN between_hosts <= 1e-12 THEN 1000
                ELSE least(1000, greatest(2, (typical * (1 - typical) - spread) / between_hosts))
           END AS strength,
           (failures + typical * strength) / (n + strength) AS host_rate,
           host_rate - 2 * sqrt(host_rate * (1 - host_rate) / (n + strength + 1))
               > greatest(0.5, typical) AS rejected
    FROM counts, moments
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT failed AND rejected IS NOT TRUE AS kept, host_rate, rejected IS TRUE AS host_rejected
FROM measured LEFT JOIN hosts USING (source)
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes p ON p.doc_id = a JOIN sizes q ON q.doc_id = b
    WHERE 100 * common >= 75 * (p.n + q.n - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, count(*) AS component_size
FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

BENCHMARK_MATCHES_SQL = r"""
WITH texts AS (
    SELECT true AS is_document, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT false, item_id, text FROM benchmark
), counts AS (
    SELECT is_document, id, term, count(*) AS tf
    FROM (SELECT is_document, id, unnest(regexp_extract_all(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
          FROM texts)
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf,
           count(DISTINCT id) OVER () AS documents,
           floor(1000 * ln((2 * documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))
               AS weight,
           75 + (25 * sum(tf) OVER (PARTITION BY id) * documents) // sum(tf) OVER () AS norm
    FROM counts WHERE is_document
), scores AS (
    SELECT asked.id AS item_id, doc_id,
           sum(asked.tf * weight::BIGINT
               * ((1000000000 * p.tf) // (1000 * p.tf + 12 * norm)))::BIGINT AS score
    FROM counts asked JOIN postings p USING (term) WHERE NOT is_document GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
