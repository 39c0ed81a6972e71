"""DataFrame-to-DataFrame operators: nesting, tiled similarity, ranking and graph components."""
