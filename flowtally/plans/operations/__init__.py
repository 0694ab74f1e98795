"""Job operations: launching by name, quarantine, monitoring and supervised delivery."""
