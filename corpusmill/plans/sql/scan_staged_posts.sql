-- One row per staged document id.
SELECT DISTINCT ON (_id) _id, collection, key, value, tokens, staged_at FROM staged_posts
