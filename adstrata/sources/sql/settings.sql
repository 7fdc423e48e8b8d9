-- Each account's last settings.
SELECT DISTINCT ON (account_id) * FROM account_settings
ORDER BY _time_extracted DESC, COLUMNS(*) DESC
