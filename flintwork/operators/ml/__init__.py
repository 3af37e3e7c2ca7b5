"""Feature scaling, clustering and classification."""
