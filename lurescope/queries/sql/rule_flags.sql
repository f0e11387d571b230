WITH facts AS (
    SELECT *, least(1, 7 * call_to_action_count / greatest(word_count, 1)) AS cta, round(cta, 9) AS c,
        financial_bait_count > 0 AS financial,
        phishing_threat_count > 0 AS phishing,
        engagement_bait_count > 0 AS engagement,
        adult_or_leak_bait_count > 0 AS adult,
        health_miracle_count > 0 AS health,
        prize_fee_count > 0 AS prize,
        debt_relief_count > 0 AS debt,
        urgency_bait_count > 0 AS urgency,
        fomo_trigger_count > 0 AS fomo,
        loss_aversion_trigger_count > 0 AS loss,
        social_proof_trigger_count > 0 AS social,
        authority_impersonation_count > 0 AS authority,
        wallet_verification_count > 0 AS wallet,
        trading_bot_bait_count > 0 AS trading,
        market_manipulation_count > 0 AS market,
        political_mobilization_count > 0 AS political
    FROM lure_counts__SUBJECT JOIN token_counts__SUBJECT USING (id)
)
SELECT id, cta,
    phishing OR wallet OR trading OR prize_fee_count >= 2
        OR financial AND (engagement OR c >= 0.35)
        OR engagement AND c >= 0.50
        OR adult AND (engagement OR urgency)
        OR health AND c >= 0.20
        OR debt AND c >= 0.10
        OR loss AND urgency
        OR authority AND (urgency OR loss OR c >= 0.20)
        OR market AND (financial OR engagement OR urgency)
        OR fomo AND (financial OR market OR engagement) AND (urgency OR c >= 0.20) AS high_lure,
    political AND c >= 0.35 OR political_mobilization_count >= 2 AND (urgency OR c >= 0.20) AS political_high,
    scam_signal_groups >= 2 OR political OR fomo OR loss OR social OR authority OR engagement AND c >= 0.25 AS review_lure
FROM facts
