"""Data sources: topics, landing directories, sockets and archived tables."""
