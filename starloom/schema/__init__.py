"""Table definitions: the specification classes, the staging layer and the star schema."""
