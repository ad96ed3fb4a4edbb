"""Jobs that compose the operators: the model graph, stored-table builds and the daily run."""
