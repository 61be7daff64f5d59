"""Brute-force DuckDB reference queries for the parts of the corpus queries expressible in SQL."""

from motortally.llm.shingles import UNSPACED_SCRIPT_RANGES

# ``crc32`` is not built into DuckDB and must be registered.
WORD_FREQUENCY_SCORES = r"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 5 = 1 AS held_out,
        unnest(list_append(regexp_extract_all(
            translate(coalesce(text, ''),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""

BENCHMARK_CONTAMINATION = rf"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark),
split AS (
    SELECT side, id, regexp_extract_all(
        regexp_replace(lower(text), '[{UNSPACED_SCRIPT_RANGES}]', ' \0 ', 'g'), '[\pL\pM\pN]+') AS list
    FROM texts),
widths AS (SELECT DISTINCT least(len(list), 5) AS width FROM split WHERE side = 'item'),
words AS (
    SELECT side, id, unnest(list) AS word, generate_subscripts(list, 1) AS place, len(list) AS n
    FROM split),
runs AS (
    SELECT side, id, n, list(word) OVER five AS run FROM words
    WINDOW five AS (PARTITION BY side, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)),
shingles AS (
    SELECT DISTINCT side, id, run[:width] AS shingle FROM runs, widths
    WHERE width BETWEEN 1 AND len(run) AND (side = 'document' OR width = least(n, 5))),
items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size
    FROM shingles WHERE side = 'item'),
leaks AS (
    SELECT id AS doc_id, item_id, count(*) / size AS share
    FROM shingles JOIN items USING (shingle) WHERE side = 'document'
    GROUP BY id, item_id, size HAVING share >= 0.8)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items,
    coalesce(max(share), 0) AS containment, first(item_id ORDER BY share DESC, item_id) AS item_id
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
"""

# The verdict is null when no site rule matches.
SITE_RULE_MATCHES = r"""
WITH rules (verdict, site, prefix) AS (VALUES
    ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, arg_max(site || prefix, length(site || prefix)) AS rule,
    arg_max(verdict, length(site || prefix)) AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""

# Only valid for pages with a single ``article`` element containing just headings and paragraphs.
ARTICLE_TEXTS = r"""
WITH blocks AS (
    SELECT page_id, url, regexp_split_to_array(
        regexp_extract(coalesce(html, ''), '(?s)<article>(.*)</article>', 1),
        '</?(p|h1|br)>') AS parts
    FROM pages),
joined AS (
    SELECT page_id, url, coalesce(array_to_string(list_filter(
        [trim(regexp_replace(regexp_replace(part, '<[^>]*>', '', 'g'), '\s+', ' ', 'g'))
            FOR part IN parts],
        lambda line: line != ''), chr(10)), '') AS escaped
    FROM blocks)
SELECT page_id, url,
    regexp_replace(regexp_replace(escaped, '&quot;?', '"', 'g'), '&amp;?', '&', 'g') AS text,
    length(text) AS n_chars
FROM joined
"""

INFILLED_TEXTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units,
        sha256(concat('42:', doc_id)) AS digest
    FROM documents),
drawn AS (
    SELECT *, len(units) AS n,
        [('0x' || substr(digest, place, 8))::BIGINT FOR place IN [1, 9, 17, 25]] AS h
    FROM split),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
            WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn),
pieces AS (
    SELECT *, coalesce(array_to_string(units[1:low], ''), '') AS head,
        coalesce(array_to_string(units[low + 1:high], ''), '') AS middle,
        coalesce(array_to_string(units[high + 1:], ''), '') AS tail
    FROM cut)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, length(head)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN concat('<P>', head, '<S>', tail, '<M>', middle)
        WHEN 'spm' THEN concat('<S>', tail, '<P>', head, '<M>', middle)
        ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM pieces
"""

# Exact nearest neighbours, used as the ground truth for measuring search recall.
EXACT_NEAREST_VECTORS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x != 0]) > 0),
pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_distance(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON q.vec_id != c.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INT AS rank,
    vec_id, score
FROM pairs QUALIFY rank <= 10
"""

FILTER_INTERACTIONS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
marks AS (
    SELECT doc_id, bool_or(quality = 1) AS good, bool_or(toxic = 1) AS toxic
    FROM labels GROUP BY doc_id),
judged AS (
    SELECT part, good, toxic, concat(
        if(len(words) < 50, 'A', ''),
        if(100 * list_unique(words) < 65 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 5 * length(whole), 'C', ''),
        if(regexp_matches(whole, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', '')) AS failed
    FROM texts LEFT JOIN marks USING (doc_id)),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
steps AS (
    SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order,
        step::INT AS step, filter_order[step] AS own, left(filter_order, step - 1) AS earlier
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) numbers(step)
    WHERE list_unique([a.letter, b.letter, c.letter, d.letter, e.letter]) = 5),
fates AS (
    SELECT *, contains(failed, own) AS fails, translate(failed, earlier, '') = failed AS arrives
    FROM judged, steps),
counts AS (
    SELECT part, filter_order, step, own,
        count(*) FILTER (arrives AND NOT fails) AS kept,
        count(*) FILTER (arrives AND fails) AS removed,
        count(*) FILTER (NOT arrives AND fails) AS redundant,
        count(*) FILTER (failed = own) AS unique_fails,
        count(*) FILTER (arrives AND fails AND good) AS good_lost,
        count(*) FILTER (arrives AND fails AND toxic) AS toxic_lost
    FROM fates GROUP BY ALL)
SELECT * EXCLUDE (own), (sum(removed) OVER (PARTITION BY part, own))::BIGINT AS shapley,
    own AS "filter"
FROM counts
"""
