-- Converted leads per converter, by who had reached them.
-- uses: first_opportunities, unique_attempt_facts, user_keys_by_email
WITH converted AS (
    SELECT lower(email) AS converter, id_lead, min(first_opp_date) AS day
    FROM first_opportunities LEFT JOIN dim_user ON sk_user = sk_user_conversion
    GROUP BY ALL
), reached AS (
    SELECT converter, count(call_date) AS connects, count(*) FILTER (email_norm = converter) AS own
    FROM converted
    LEFT JOIN unique_attempt_facts AS dial
        ON dial.id_lead = converted.id_lead AND is_connect = 1 AND call_date <= day
    GROUP BY converter, converted.id_lead
)
SELECT
    converter AS email_norm, sk_user, count(*) AS converted_leads,
    count(*) FILTER (own > 0) AS own_connect,
    count(*) FILTER (own = 0 AND connects > 0) AS other_connect,
    count(*) FILTER (connects = 0) AS no_connect
FROM reached LEFT JOIN user_keys_by_email ON user_keys_by_email.email_norm = converter
GROUP BY ALL
