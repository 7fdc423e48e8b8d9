-- The last snapshot per account_id, which is how campaigns name their account.
SELECT DISTINCT ON (account_id) * FROM adaccounts ORDER BY _time_extracted DESC, COLUMNS(*) DESC
