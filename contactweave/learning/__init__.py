"""Models trained on the source tables to resolve matches and locations that exact-match rules miss."""
