WITH considered AS (
    SELECT s.post_id, p.known_author, p.narrative_signature, string_split(lower(n.normalized_text), ' ') AS words,
        s.risk_band != 'Low' OR p.narrative_signature IN (SELECT narrative_signature FROM coordinated_clusters) AS flagged
    FROM score_posts s JOIN story_posts p USING (post_id) JOIN normalize_post_text n USING (post_id)
        JOIN lure_pattern_counts c USING (post_id)
    WHERE c.scam_signal_count = 0
), runs AS (
    SELECT post_id, unnest([words[i:i + 1] FOR i IN range(1, len(words))] || [words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS run
    FROM considered
), stopwords AS (
    SELECT term FROM lexicon_terms WHERE list_name = 'stopword'
), used AS (
    SELECT DISTINCT post_id, array_to_string(run, ' ') AS phrase FROM runs
    WHERE run[1] NOT IN (SELECT term FROM stopwords) AND run[-1] NOT IN (SELECT term FROM stopwords)
), counted AS (
    SELECT phrase, count(*) AS posts, count(*) FILTER (flagged) AS flagged_posts,
        count(DISTINCT known_author) FILTER (flagged) AS authors,
        count(DISTINCT narrative_signature) FILTER (flagged AND narrative_signature != '') AS narratives,
        avg(flagged::INT) / (SELECT avg(flagged::INT) FROM considered) AS lift,
        min(post_id) FILTER (flagged) AS example_post_id
    FROM used JOIN considered USING (post_id) GROUP BY phrase
)
SELECT * FROM counted WHERE flagged_posts >= 4 AND authors >= 3
