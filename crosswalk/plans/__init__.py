"""End-to-end jobs. Each ``run_*`` function takes a session and the input folder and returns a DataFrame."""
