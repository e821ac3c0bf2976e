"""DataFrame -> DataFrame operators; keys, parameters and ordering columns are arguments."""
