-- Each staged thread as its body and comments joined by newlines, or a rejection.
WITH staged AS (
    SELECT DISTINCT ON (_id) _id, value FROM staged_posts
), texts AS (
    SELECT _id,
           CASE WHEN value IS NULL OR value.content IS NULL OR value.comment_comment IS NULL
                     OR len(list_filter(value.comment_comment, lambda c: c.comment IS NULL)) > 0
                THEN NULL
                ELSE array_to_string(list_concat([value.content],
                                                 list_transform(value.comment_comment, lambda c: c.comment)), chr(10))
           END AS text
    FROM staged
)
SELECT _id, text, text IS NULL AS rejected FROM texts
