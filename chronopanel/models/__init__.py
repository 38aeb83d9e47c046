"""Models fitted to all series of a panel in parallel, and their walk-forward validation."""
