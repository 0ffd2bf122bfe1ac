"""A Spark warehouse for the repositories, commits and issues of a code-hosting service."""

__version__ = "0.1.0"
