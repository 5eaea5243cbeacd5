-- Re-crawl summary per path.
SELECT src_file,
       count(DISTINCT modified) AS versions,
       min(modified) AS first_modified,
       max(modified) AS last_modified,
       arg_max(length, modified) AS last_length
FROM crawl_files
GROUP BY src_file
