"""Spark jobs and reports on developer activity: repositories on a code host, questions on a
Q&A site, and the correlation between the two for each programming language."""

__version__ = "0.1.0"
