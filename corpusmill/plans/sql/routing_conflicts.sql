-- Paths that fragments of two or more kinds match, with the kind routing chooses.
WITH fragments AS (
    SELECT kind, unnest(string_split(paths, ':')) AS fragment FROM routes
), matches AS (
    SELECT DISTINCT c.src_file, f.kind, f.fragment
    FROM (SELECT DISTINCT src_file FROM crawl_files) c
    JOIN fragments f ON f.fragment <> '' AND contains(c.src_file, f.fragment)
), chosen AS (
    SELECT src_file, kind
    FROM (SELECT *, row_number() OVER (PARTITION BY src_file ORDER BY length(fragment) DESC, kind, fragment) AS rn
          FROM matches)
    WHERE rn = 1
)
SELECT m.src_file, list_sort(list(DISTINCT m.kind)) AS kinds, any_value(c.kind) AS chosen
FROM matches m JOIN chosen c USING (src_file)
GROUP BY m.src_file
HAVING count(DISTINCT m.kind) >= 2
