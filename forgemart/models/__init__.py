"""The staging views and the star schema."""
