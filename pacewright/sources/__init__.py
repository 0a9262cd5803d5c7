"""Input readers and storage for the tables that jobs write."""
