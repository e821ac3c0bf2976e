"""Named jobs: each reads the landed tables of a data folder and returns its result."""
