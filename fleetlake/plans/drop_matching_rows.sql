-- Accounts whose e-mail does not fully match the dropped domain (NULL never matches).
SELECT id, first_name, last_name, email, gender, ip_address, timezone('UTC', last_login) AS last_login,
       account_balance, country, favorite_color, timezone('UTC', updated_at) AS updated_at
FROM accounts
WHERE email IS NULL OR NOT regexp_full_match(email, '.*@inbox\.invalid')
