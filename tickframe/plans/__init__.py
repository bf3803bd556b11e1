"""End-to-end jobs: price store, features, strategy and the studies."""
