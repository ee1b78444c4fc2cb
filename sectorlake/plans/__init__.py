"""Plans over the operators: the star view, the warehouse, replays and reports."""
