"""DuckDB equivalents of the corpus queries whose results can be fully expressed in plain SQL."""

PAGE_ARCHIVES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referring AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM referring
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        list_transform(range(1, greatest(len(words) - 2, 2)), lambda i: array_to_string(words[i:i + 3], ' '))
    ) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlapping AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS shared
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS (
    SELECT overlapping.doc_id, other_id
    FROM overlapping JOIN sizes one USING (doc_id) JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * shared >= 85 * (one.n_shingles + other.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

REPEATED_LINES = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, generate_subscripts(lines, 1) AS position, unnest(lines) AS line FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), keepers AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT *, coalesce(keeper = doc_id, true) AS stays FROM keyed LEFT JOIN keepers USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (stays), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

NEAREST_ENTRIES = """
SELECT vec_id, part, entry, sum((value - centre) * (value - centre)) AS distance
FROM components JOIN {codebooks} USING (place) GROUP BY vec_id, part, entry
QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
"""

MOVED_ENTRIES = f"""
SELECT entry, place, coalesce(floor(avg(value))::BIGINT, centre) AS centre
FROM {{codebooks}} old LEFT JOIN (FROM components JOIN ({NEAREST_ENTRIES}) USING (vec_id, part)) USING (entry, place)
GROUP BY entry, place, old.centre
"""

VECTOR_CODES = f"""
WITH kept AS (
    FROM embeddings WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), components AS (
    SELECT vec_id, place, place * 16 // len(embedding) AS part, floor(256 * embedding[place + 1])::BIGINT AS value
    FROM (SELECT *, unnest(range(len(embedding))) AS place FROM kept)
), seeded AS (
    SELECT dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, place, value AS centre FROM components QUALIFY entry < 64
), moved_once AS ({MOVED_ENTRIES.format(codebooks="seeded")}),
moved_twice AS ({MOVED_ENTRIES.format(codebooks="moved_once")}),
coded AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM ({NEAREST_ENTRIES.format(codebooks="moved_twice")}) GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(centre, ',' ORDER BY part, entry, place))
        FROM moved_twice JOIN (SELECT DISTINCT place, part FROM components) USING (place)) AS codebooks_sha256
FROM coded JOIN kept USING (vec_id)
"""
