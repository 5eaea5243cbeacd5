-- Pending staged rows that enrichment rejects, with the first reason.
WITH pending AS (
    SELECT DISTINCT ON (_id) _id, collection, key, value FROM staged_posts WHERE tokens IS NULL
), trimmed AS (
    SELECT *, regexp_replace(value.created_at, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS s FROM pending
), numbers AS (
    SELECT *, CASE WHEN regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN TRY_CAST(s AS DECIMAL(38, 6)) END AS n
    FROM trimmed
), reasons AS (
    SELECT _id, collection, key,
           CASE WHEN value IS NULL THEN 'no_value'
                WHEN value.content IS NULL THEN 'no_content'
                WHEN value.comment_comment IS NULL THEN 'no_comments'
                WHEN len(list_filter(value.comment_comment, lambda c: c.comment IS NULL)) > 0 THEN 'null_comment'
                WHEN NOT coalesce(n >= -62135596800 AND n < 253402300800, false) THEN 'bad_time'
           END AS reason
    FROM numbers
)
SELECT _id, collection, key, reason FROM reasons WHERE reason IS NOT NULL
