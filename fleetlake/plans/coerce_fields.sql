-- Balances truncated to whole longs and with precision capped at 12 digits.
SELECT id, account_balance,
       TRY_CAST(trunc(account_balance) AS BIGINT) AS balance_long,
       TRY_CAST(account_balance AS DECIMAL(12, 2)) AS balance_p12
FROM accounts
