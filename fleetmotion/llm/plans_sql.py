"""DuckDB SQL reference queries that the tests use to verify some of the corpus plans."""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
referring AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS least_id,
           IF(payload_bytes >= 100, nullif(least_id, page_id), NULL) AS first
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest,
       IF(first IS NULL, 'response', 'revisit') AS record_type, first AS refers_to
FROM referring"""

URL_VERDICTS = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
addresses AS (
    SELECT row_number() OVER () AS row_no, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT a.page_id, a.host, a.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM addresses a
LEFT JOIN rules r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(r.host || r.path) DESC) = 1"""

QUALITY_VERDICTS = r"""
WITH parsed AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT row_no, unnest(range(1, len(words) - 6)) AS start,
           unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS run
    FROM parsed),
repeated AS (
    SELECT row_no, start FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1),
covered AS (
    SELECT row_no, count(DISTINCT place) AS n
    FROM (SELECT row_no, unnest(range(start, start + 8)) AS place FROM repeated) GROUP BY row_no),
measured AS (
    SELECT doc_id, source, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           base_failed OR n_symbols > 0.1::DOUBLE * n_words
                       OR n_dup_lines > 0.03::DOUBLE * n_words AS rule_failed
    FROM parsed LEFT JOIN covered USING (row_no)),
hosts AS (
    SELECT source, count(*) AS n_docs, count_if(rule_failed) AS n_failed
    FROM measured WHERE source IS NOT NULL GROUP BY source),
moments AS (
    SELECT *, avg(n_failed / n_docs) OVER () AS mean, var_pop(n_failed / n_docs) OVER () AS spread,
           avg(1 / n_docs) OVER () AS noise
    FROM hosts),
shrunk AS (
    SELECT source, (spread / (mean * (1 - mean)) - noise) / (1 - noise) AS excess,
           IF(spread = 0 OR noise = 1, 2, greatest(2, 1 / greatest(excess, 1 / 1001) - 1)) AS w,
           (n_failed + mean * w) / (n_docs + w) AS host_failure_rate
    FROM moments)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND coalesce(host_failure_rate <= 0.5, true) AS kept, rule_failed,
       host_failure_rate, coalesce(host_failure_rate > 0.5, false) AS host_rejected
FROM measured LEFT JOIN shrunk USING (source)"""
