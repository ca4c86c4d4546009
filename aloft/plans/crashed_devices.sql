-- Drone-minutes flagged as crashed.
SELECT * FROM status WHERE crashed
