-- One row per dialer account.
SELECT
    id_agent,
    max(COLUMNS(['user_name', 'login', 'email'])),
    max(lower(email)) AS email_norm,
    string_split(email_norm, '@')[2] AS email_domain,
    if(count(email) = count(*), 'Partner_BPO_1', 'UNKNOWN') AS sales_company
FROM dialer_users
GROUP BY id_agent
