"""DataFrame -> DataFrame operators of the bath productivity report."""
