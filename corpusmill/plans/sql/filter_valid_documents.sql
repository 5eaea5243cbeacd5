-- Stored documents with at least one token.
SELECT * FROM stored_docs WHERE len(tokens) > 0
