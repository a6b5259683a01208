"""DataFrame -> DataFrame operators of the loads."""
