"""Record linkage beyond the exact-match cascade: transitive clustering, fuzzy matching and model-based scoring."""
