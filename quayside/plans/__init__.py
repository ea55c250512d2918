"""Composite jobs: stage load, warehouse build, refreshes, exports and the full run."""
