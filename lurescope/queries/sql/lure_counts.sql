SELECT id,
    count(*) FILTER (group_name = 'financial_bait')::INT AS financial_bait_count,
    count(*) FILTER (group_name = 'phishing_threat')::INT AS phishing_threat_count,
    count(*) FILTER (group_name = 'engagement_bait')::INT AS engagement_bait_count,
    count(*) FILTER (group_name = 'adult_or_leak_bait')::INT AS adult_or_leak_bait_count,
    count(*) FILTER (group_name = 'health_miracle')::INT AS health_miracle_count,
    count(*) FILTER (group_name = 'prize_fee')::INT AS prize_fee_count,
    count(*) FILTER (group_name = 'debt_relief')::INT AS debt_relief_count,
    count(*) FILTER (group_name = 'urgency_bait')::INT AS urgency_bait_count,
    count(*) FILTER (group_name = 'fomo_trigger')::INT AS fomo_trigger_count,
    count(*) FILTER (group_name = 'loss_aversion_trigger')::INT AS loss_aversion_trigger_count,
    count(*) FILTER (group_name = 'social_proof_trigger')::INT AS social_proof_trigger_count,
    count(*) FILTER (group_name = 'authority_impersonation')::INT AS authority_impersonation_count,
    count(*) FILTER (group_name = 'wallet_verification')::INT AS wallet_verification_count,
    count(*) FILTER (group_name = 'trading_bot_bait')::INT AS trading_bot_bait_count,
    count(*) FILTER (group_name = 'market_manipulation')::INT AS market_manipulation_count,
    count(*) FILTER (group_name = 'political_mobilization')::INT AS political_mobilization_count,
    count(pattern_id)::INT AS scam_signal_count,
    count(DISTINCT group_name)::INT AS scam_signal_groups
FROM SUBJECT LEFT JOIN pattern_hits__SUBJECT USING (id) GROUP BY id
