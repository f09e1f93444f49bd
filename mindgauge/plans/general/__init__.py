"""Analysis of the battery's general factor and its sensitivity to task selection."""
