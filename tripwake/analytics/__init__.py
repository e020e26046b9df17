"""Reports on data quality, speeds, trips, punctuality, ridership and the stop network."""
