"""Readers and writers for the star: Parquet landings and headered CSV exports."""
