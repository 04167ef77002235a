"""Jobs that load source data through staging into the star schema."""
