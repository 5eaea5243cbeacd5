-- Routed versions, paths and bytes per kind and host directory, with their share.
WITH fragments AS (
    SELECT kind, unnest(string_split(paths, ':')) AS fragment FROM routes
), versions AS (
    SELECT DISTINCT ON (src_file, modified) src_file, modified, length FROM crawl_files
), matches AS (
    SELECT v.src_file, v.modified, v.length, f.kind, f.fragment
    FROM versions v
    JOIN fragments f ON f.fragment <> '' AND contains(v.src_file, f.fragment)
), routed AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY src_file, modified
                                     ORDER BY length(fragment) DESC, kind, fragment) AS rn
        FROM matches)
    WHERE rn = 1
), grouped AS (
    SELECT kind, string_split(src_file, '/')[5] AS host,
           count(*) AS files, count(DISTINCT src_file) AS paths, sum(length) AS bytes
    FROM routed GROUP BY ALL
)
SELECT kind, host, files, paths, bytes, files / sum(files) OVER () AS share FROM grouped
