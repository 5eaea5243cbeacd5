-- Kind of each routed path: longest matching fragment, then smallest kind.
WITH fragments AS (
    SELECT kind, unnest(string_split(paths, ':')) AS fragment FROM routes
), matches AS (
    SELECT DISTINCT c.src_file, f.kind, f.fragment
    FROM (SELECT DISTINCT src_file FROM crawl_files) c
    JOIN fragments f ON f.fragment <> '' AND contains(c.src_file, f.fragment)
)
SELECT src_file, kind, fragment
FROM (SELECT *, row_number() OVER (PARTITION BY src_file ORDER BY length(fragment) DESC, kind, fragment) AS rn
      FROM matches)
WHERE rn = 1
