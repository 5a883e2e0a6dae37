-- The largest warehouse key of each lower-cased email.
SELECT DISTINCT ON (email_norm) lower(email) AS email_norm, sk_user
FROM dim_user
WHERE email_norm NOTNULL
ORDER BY sk_user DESC
