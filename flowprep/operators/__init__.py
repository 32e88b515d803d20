"""DataFrame operators: recipes, prepare steps, numbering, keyed updates, checks, graphs, matching."""
