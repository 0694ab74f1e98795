"""Text streaming jobs: word counts and trends."""
