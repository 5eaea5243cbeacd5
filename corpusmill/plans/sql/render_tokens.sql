-- Stored tokens joined with '/'.
SELECT kind, src_file, stored_at, array_to_string(tokens, '/') AS rendered FROM stored_docs
