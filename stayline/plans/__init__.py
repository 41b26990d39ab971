"""Jobs: each builds one result from the landed tables under a data folder."""
