"""The warehouse load: sources to staging, and staging to the star schema."""
