-- Packed class of every indicator row whose four labels are 0 or 1.
SELECT row_id, CAST(8 * peer_work + 4 * reflection + 2 * additional_resources + reminders AS BIGINT) AS class
FROM indicators
WHERE coalesce(peer_work IN (0, 1), false) AND coalesce(reflection IN (0, 1), false) AND coalesce(additional_resources IN (0, 1), false) AND coalesce(reminders IN (0, 1), false)
