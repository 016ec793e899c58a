"""Table definitions for the source tables and the star schema."""
