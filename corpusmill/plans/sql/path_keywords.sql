-- Search keywords of each post file from its parent directory name.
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
SELECT src_file, string_split(regexp_extract(src_file, '([^/]*)/[^/]*$', 1), ' ') AS keywords
FROM routed
WHERE kind = 'weibo' AND regexp_matches(regexp_extract(src_file, '[^/]*$'), '\.txt$')
