"""Jobs and named reports that read their inputs from a data folder."""
