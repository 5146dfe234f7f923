"""DuckDB reference queries that independently compute the expected output of some jobs."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), referring AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
       NULL::VARCHAR AS error
FROM referring
"""

# DuckDB measures edit distance in bytes, so first map each line pair's distinct characters (up to 127) to single bytes.
DEDUPLICATED_LINES_SQL = r"""
WITH lines AS MATERIALIZED (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts)))::INTEGER AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
), firsts AS MATERIALIZED (
    SELECT line, min((doc_id, number)) AS place, length(line) AS size, length(line) // 3 AS third
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY line
), near AS (
    SELECT line FROM (
        SELECT b.line, a.line AS other, array_to_string(list_distinct(string_split(a.line || b.line, '')), '') AS used,
               array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes
        FROM firsts AS a JOIN firsts AS b ON a.size BETWEEN b.size - 2 AND b.size + 2
        WHERE a.place < b.place AND (
            contains(b.line, left(a.line, a.third)) OR contains(b.line, right(a.line, a.third))
            OR contains(b.line, substr(a.line, a.third + 1, a.third))
        )
    )
    WHERE levenshtein(translate(line, used, bytes), translate(other, used, bytes)) <= 2
), judged AS (
    SELECT doc_id, number, line, coalesce(place <> (doc_id, number), false) OR line IN (FROM near) AS goes
    FROM lines LEFT JOIN firsts USING (line)
)
SELECT doc_id, count(line) AS n_lines, coalesce(list(number ORDER BY number) FILTER (goes), []) AS removed_lines,
       coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), any_value(left(text, 0))) AS text
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

CONTAMINATION_SQL = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM benchmark
), windows AS (
    SELECT item_id::VARCHAR AS item_id, least(len(words), 10) AS size, words[start : start + 9] AS passage
    FROM items, unnest(range(1, greatest(len(words) - 8, 2))) AS places(start)
    WHERE len(words) > 0
), places AS (
    SELECT doc_id, start,
           list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM docs)
), stretches AS (
    SELECT doc_id, start, size, ahead[1 : size] AS passage FROM places, (SELECT DISTINCT size FROM windows)
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
    FROM stretches JOIN windows USING (size, passage)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents)
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 0)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS overlap
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT source, target FROM shared JOIN sizes a ON a.doc_id = source JOIN sizes b ON b.doc_id = target
    WHERE 100 * overlap >= 85 * (a.size + b.size - overlap)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links ON source = other
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

# One k-means iteration: assign each subvector to its nearest centroid, then recompute the codebooks.
_TRAINING_ITERATION_SQL = """assigned_{done} AS MATERIALIZED (
    SELECT vec_id, part, min((distance, entry)) AS nearest
    FROM (
        SELECT vec_id, part, entry, sum((own.value - book.value) * (own.value - book.value)) AS distance
        FROM components AS own JOIN books_{done} AS book USING (part, place) GROUP BY ALL
    )
    GROUP BY ALL
), books_{next} AS MATERIALIZED (
    SELECT part, place, entry, coalesce((total - (total % n + n) % n) // n, value) AS value
    FROM books_{done} LEFT JOIN (
        SELECT part, place, nearest[2] AS entry, sum(value) AS total, count(*) AS n
        FROM components JOIN assigned_{done} USING (vec_id, part) GROUP BY ALL
    ) USING (part, place, entry)
)"""

VECTOR_CODES_SQL = f"""
WITH kept AS (
    SELECT *, row_number() OVER (ORDER BY vec_id) - 1 AS rank FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), components AS MATERIALIZED (
    SELECT vec_id, place * 8 // len(embedding) AS part, place, floor(embedding[place + 1] * 4096.0)::BIGINT AS value
    FROM kept, unnest(range(len(embedding))) AS places(place)
), books_0 AS (
    SELECT part, place, rank AS entry, value FROM components JOIN kept USING (vec_id) WHERE rank < 16
), {", ".join(_TRAINING_ITERATION_SQL.format(done=i, next=i + 1) for i in range(7))}, coded AS (
    SELECT vec_id, string_agg(printf('%02x', nearest[2]), '' ORDER BY part) AS code, sum(nearest[1])::BIGINT AS error
    FROM assigned_6 GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(value, ',' ORDER BY part, entry, place)) FROM books_6) AS codebooks_sha256
FROM coded JOIN kept USING (vec_id)
"""
