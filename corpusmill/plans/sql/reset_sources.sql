-- The document table without the web-document kinds.
SELECT * FROM stored_docs WHERE kind NOT IN ('blog', 'news', 'magazines', 'bbs')
