-- Every row of the stored status table.
SELECT device_id, latitude, longitude, malfunctioning, crashed FROM fleet_status
