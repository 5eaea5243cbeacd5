-- Distinct non-empty stoplist lines, stripped of Unicode whitespace.
SELECT DISTINCT word
FROM (SELECT regexp_replace(line, '^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS word
      FROM stopwords)
WHERE word <> ''
