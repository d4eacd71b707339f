SELECT station, transmitters AS value, transmitters * 2 AS doubled FROM stations
