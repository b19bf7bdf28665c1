"""Reports on repositories, commits, questions, tags and languages."""
