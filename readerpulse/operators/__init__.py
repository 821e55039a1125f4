"""DataFrame -> DataFrame operators of the engagement jobs."""
