-- Drone-minutes flagged as malfunctioning.
SELECT * FROM status WHERE malfunctioning
