"""Reports on repositories, commits, issues and contributors."""
