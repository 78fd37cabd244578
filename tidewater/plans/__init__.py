"""Jobs: each reads stored tables under a root folder and returns a DataFrame."""
