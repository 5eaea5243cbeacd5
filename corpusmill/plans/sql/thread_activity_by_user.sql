-- Threads, comments and characters per author over the latest staging of each thread.
WITH staged AS (
    SELECT DISTINCT ON (_id) * FROM staged_posts
), latest AS (
    SELECT *, row_number() OVER (PARTITION BY collection, key ORDER BY staged_at DESC, _id DESC) AS rn
    FROM staged
)
SELECT value.user AS "user", collection,
       count(*) AS threads,
       sum(coalesce(len(value.comment_comment), 0)) AS comments,
       sum(coalesce(length(value.content), 0)) AS chars
FROM latest
WHERE rn = 1 AND value IS NOT NULL
GROUP BY ALL
