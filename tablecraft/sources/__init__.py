"""Source readers for Parquet directories, CSV files and feeds that contain multiple deliveries."""
