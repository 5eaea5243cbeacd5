-- Creation time of staged posts (epoch seconds as text) as a UTC instant, or a rejection.
WITH staged AS (
    SELECT DISTINCT ON (_id) _id, value FROM staged_posts
), trimmed AS (
    SELECT _id, value.created_at AS created_at,
           regexp_replace(value.created_at, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS s
    FROM staged
    WHERE value IS NOT NULL
), numbers AS (
    SELECT _id, created_at,
           CASE WHEN regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(s AS DECIMAL(38, 6)) END AS n
    FROM trimmed
), checked AS (
    SELECT _id, created_at, n, coalesce(n >= -62135596800 AND n < 253402300800, false) AS ok FROM numbers
)
SELECT _id, created_at,
       CASE WHEN ok THEN make_timestamp(TRY_CAST(n * 1000000 AS BIGINT)) END AS timestamp,
       NOT ok AS rejected
FROM checked
