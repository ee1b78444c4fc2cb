"""DataFrame operators: staging, star schema, quality, history, sizing, snapshots."""
