-- Visible paths (name not starting with '_' or '.') with their latest version's time and size.
SELECT src_file, max(modified) AS modified, arg_max(length, modified) AS length
FROM crawl_files
WHERE NOT regexp_matches(regexp_extract(src_file, '[^/]*$'), '^[_.]')
GROUP BY src_file
