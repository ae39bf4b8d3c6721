"""Pre-load source checks and post-load audits of the dimensions and facts."""
