-- Every stored document, as written per kind and read back.
SELECT src_file, kind, source_url, timestamp, domain, text, tokens, new_attr, stored_at FROM stored_docs
