-- Staged rows still waiting for enrichment.
SELECT DISTINCT _id, collection, key FROM staged_posts WHERE tokens IS NULL
