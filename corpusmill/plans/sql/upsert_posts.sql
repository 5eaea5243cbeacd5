-- The latest staging of each (collection, key), without the staging id.
SELECT collection, key, value, tokens, staged_at
FROM (SELECT *, row_number() OVER (PARTITION BY collection, key ORDER BY staged_at DESC, _id DESC) AS rn
      FROM staged_posts)
WHERE rn = 1
