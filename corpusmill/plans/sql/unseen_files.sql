-- Routed page files not yet stored under their own kind.
WITH fragments AS (
    SELECT kind, unnest(string_split(paths, ':')) AS fragment FROM routes
), matches AS (
    SELECT DISTINCT c.src_file, f.kind, f.fragment
    FROM (SELECT DISTINCT src_file FROM crawl_files) c
    JOIN fragments f ON f.fragment <> '' AND contains(c.src_file, f.fragment)
), routed AS (
    SELECT src_file, kind
    FROM (SELECT *, row_number() OVER (PARTITION BY src_file ORDER BY length(fragment) DESC, kind, fragment) AS rn
          FROM matches)
    WHERE rn = 1
)
SELECT r.kind, r.src_file
FROM routed r
WHERE regexp_matches(regexp_extract(r.src_file, '[^/]*$'), '\.txt$')
  AND r.kind IN ('blog', 'news', 'magazines', 'bbs')
  AND NOT EXISTS (SELECT 1 FROM stored_docs s WHERE s.kind = r.kind AND s.src_file = r.src_file)
