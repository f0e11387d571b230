WITH RECURSIVE terms AS (
    SELECT narrative_signature AS name, signature_term_count AS size, unnest(string_split(narrative_signature[4:], '|')) AS term
    FROM narrative_cluster_stats
), links AS (
    SELECT a.name AS one, b.name AS other
    FROM terms a JOIN terms b USING (term) WHERE a.name != b.name
    GROUP BY a.name, b.name, a.size, b.size HAVING 4 * count(*) >= 3 * (a.size + b.size - count(*))
), reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.one, links.other FROM reach JOIN links ON links.one = reach.other
), members AS (
    SELECT one AS narrative_signature, min(other) AS family_id FROM reach GROUP BY one
)
SELECT * FROM members JOIN (
    SELECT family_id, count(DISTINCT narrative_signature) AS family_narratives, count(*) AS family_posts,
        count(DISTINCT known_author) AS family_authors
    FROM members JOIN story_posts USING (narrative_signature) GROUP BY family_id
) USING (family_id)
