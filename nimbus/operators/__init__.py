"""DataFrame -> DataFrame operators of the refinery, one module per concern."""
