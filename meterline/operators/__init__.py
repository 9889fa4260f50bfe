"""DataFrame -> DataFrame steps of the batch and speed layers."""
