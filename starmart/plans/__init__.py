"""End-to-end jobs. Each takes a session and the folder holding the star's landings
(``<star_dir>/<table>.parquet``), plus optional parameters, and returns a DataFrame."""
