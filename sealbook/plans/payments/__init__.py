"""L1 payment graph analysis to identify relationships between market participants."""
