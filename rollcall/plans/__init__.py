"""Composed jobs: intake loads, the batch store, and the queries over a data root."""
