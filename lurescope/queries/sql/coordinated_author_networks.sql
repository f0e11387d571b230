WITH RECURSIVE members AS (
    SELECT DISTINCT author_hash, narrative_signature
    FROM story_posts SEMI JOIN coordinated_clusters USING (narrative_signature) WHERE known_author IS NOT NULL
), ties AS (
    SELECT DISTINCT a.narrative_signature AS one, b.narrative_signature AS other
    FROM members a JOIN members b USING (author_hash)
), reach AS (
    SELECT * FROM ties
    UNION
    SELECT reach.one, ties.other FROM reach JOIN ties ON ties.one = reach.other
), networks AS (
    SELECT one, min(author_hash) AS network_id, count(DISTINCT author_hash) AS network_authors,
        count(DISTINCT other) AS network_clusters
    FROM reach JOIN members ON narrative_signature = other GROUP BY one
)
SELECT author_hash, network_id, network_authors, network_clusters, count(*) AS author_clusters
FROM members JOIN networks ON one = narrative_signature GROUP BY ALL
