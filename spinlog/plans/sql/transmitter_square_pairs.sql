SELECT station, 'value' AS kind, transmitters AS number FROM stations
UNION ALL SELECT station, 'square' AS kind, transmitters * transmitters AS number FROM stations
