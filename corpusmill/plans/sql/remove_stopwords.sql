-- Stored token lists, each token stripped, without empty tokens and stopwords.
WITH stop AS (
    SELECT DISTINCT regexp_replace(line, '^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS word
    FROM stopwords
), docs AS (
    SELECT row_number() OVER () AS rid, kind, src_file, stored_at, tokens FROM stored_docs
), token_rows AS (
    SELECT rid, unnest(tokens) AS raw, generate_subscripts(tokens, 1) AS pos FROM docs
), kept AS (
    SELECT rid, list(token ORDER BY pos) AS tokens
    FROM (SELECT rid, pos,
                 regexp_replace(raw, '^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS token
          FROM token_rows)
    WHERE token <> '' AND token NOT IN (SELECT word FROM stop)
    GROUP BY rid
)
SELECT d.kind, d.src_file, d.stored_at,
       CASE WHEN d.tokens IS NULL THEN NULL ELSE coalesce(k.tokens, []) END AS tokens
FROM docs d LEFT JOIN kept k USING (rid)
