"""Named jobs: each reads the domain tables from a folder and returns a DataFrame."""
