SELECT narrative_signature, coordination_risk, list_filter([
    if(round(coordination_risk, 9) >= 0.35, 'COORDINATED_NARRATIVE_CLUSTER', NULL),
    'MULTI_AUTHOR_SAME_NARRATIVE',
    if(platforms >= 2, 'CROSS_PLATFORM_SPREAD', NULL),
    'SHORT_TIME_WINDOW_CLUSTER'
], lambda code: code IS NOT NULL) AS cluster_list
FROM coordinated_clusters
