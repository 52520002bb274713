"""Reusable DataFrame operators: de-duplication, log folds, graph reachability, skew-safe ordering, sampling."""
