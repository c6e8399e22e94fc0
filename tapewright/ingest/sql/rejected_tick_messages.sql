-- The messages that cannot be landed.
SELECT * FROM ${screened_messages} WHERE reason IS NOT NULL
