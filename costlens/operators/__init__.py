"""DataFrame operators of the cost pipeline, one module per stage."""
