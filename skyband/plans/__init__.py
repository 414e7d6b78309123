"""Query plans: the shared preparation chain, the query catalogue and end-to-end reports."""
