"""Candidate classifiers (MLlib) and the persisted model bundle."""
