"""Column-level text functions: normalisation, analysis rules, masking, similarity."""
