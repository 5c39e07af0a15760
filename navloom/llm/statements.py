"""Reference SQL implementations of six named queries, used by the tests for expected results.

They run on DuckDB over the same tables. They are brute force and not designed to scale.
"""

URL_VERDICTS = """
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
),
located AS (
    SELECT row_number() OVER () AS page_no, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM located p
LEFT JOIN rules r
  ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_no ORDER BY length(r.host || r.path) DESC) = 1
"""

RULE_VERDICTS = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS doc_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (SELECT doc_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_no, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS words
    FROM placed WINDOW w AS (PARTITION BY doc_no ORDER BY place)
),
repeated AS (
    SELECT doc_no, place FROM windows WHERE words IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_no, words) > 1
),
covered AS (
    SELECT doc_no, count(DISTINCT place) AS n
    FROM (SELECT doc_no, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY doc_no
),
measured AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '[A-Z]')) AS n_capitals,
           len(regexp_extract_all(body, '[[:digit:][:punct:]]')) AS n_non_letters,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words
    FROM split LEFT JOIN covered USING (doc_no)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 2 * n_dup_lines <= n_lines AND 10 * n_symbols <= n_words
           AND word_chars BETWEEN 2 * n_words AND 12 * n_words
           AND 2 * greatest(n_capitals, n_non_letters) <= word_chars AS kept
FROM measured
"""

NEAREST_VECTORS = """
WITH levels AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM levels q JOIN levels c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
"""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM split
),
shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w,
                     lead(word, 4) OVER w) AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n + b.n - shared)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one
),
components AS (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM documents JOIN components USING (doc_id) LEFT JOIN sizes USING (doc_id)
"""

DEDUPLICATED_LINES = r"""
WITH split AS (
    SELECT row_number() OVER () AS doc_no, doc_id,
           string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
),
placed AS (
    SELECT doc_no, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
),
keyed AS (
    SELECT *,
           translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM placed
),
judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS goes FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_no, doc_id
"""

_ASSIGNMENT_CTE = """
assigned{0} AS MATERIALIZED (
    SELECT row_no, vec_id, label, part, entry, point,
           list_sum([(point[i] - centre[i]) * (point[i] - centre[i])
                     FOR i IN range(1, len(point) + 1)]) AS distance
    FROM parts JOIN codebooks{0} USING (part)
    QUALIFY row_number() OVER (PARTITION BY row_no, part ORDER BY distance, entry) = 1
),"""

_CENTROID_UPDATE_CTE = """
means{0} AS (
    SELECT part, entry, place, floor(sum(x) / count(*))::BIGINT AS mean
    FROM (SELECT *, unnest(point) AS x, generate_subscripts(point, 1) AS place FROM assigned{0})
    GROUP BY ALL
),
codebooks{1} AS MATERIALIZED (
    SELECT part, entry, coalesce(list(mean ORDER BY place) FILTER (place > 0), centre) AS centre
    FROM codebooks{0} LEFT JOIN means{0} USING (part, entry)
    GROUP BY part, entry, codebooks{0}.centre
),"""

VECTOR_CODES_SQL = f"""
WITH scaled AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY vec_id) - 1 AS row_no, vec_id, label,
           [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector,
           len(embedding) // 16 AS width
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
),
parts AS MATERIALIZED (
    SELECT row_no, vec_id, label, part, vector[part * width + 1 : (part + 1) * width] AS point
    FROM scaled, range(16) AS positions(part)
),
codebooks0 AS (SELECT part, row_no AS entry, point AS centre FROM parts WHERE row_no < 64),
{"".join((_ASSIGNMENT_CTE + _CENTROID_UPDATE_CTE).format(iteration, iteration + 1) for iteration in range(2))}
{_ASSIGNMENT_CTE.format(2)}
digest AS (
    SELECT sha256(array_to_string(flatten(list(centre ORDER BY part, entry)), ',')) FROM codebooks2
)
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
       sum(distance)::BIGINT AS error,
       (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
       (FROM digest) AS codebooks_sha256
FROM assigned2
GROUP BY row_no, vec_id, label
"""
