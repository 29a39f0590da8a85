"""Streaming ingestion that updates tables as new files arrive."""
