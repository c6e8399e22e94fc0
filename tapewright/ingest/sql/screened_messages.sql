-- The topic's messages with the reason why they cannot be landed, null if they can.
WITH documents AS (SELECT *, payload AS text FROM tick_messages)
SELECT message_offset, sent_at, reason, payload FROM ${json_faults}
