-- The malfunctioning flag of every drone-minute.
SELECT window_start, device_id, malfunctioning FROM status
