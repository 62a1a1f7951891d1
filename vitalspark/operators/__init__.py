"""DataFrame -> DataFrame operators over all cases at once."""
