"""DataFrame operators of the catalog loads and their maintenance jobs."""
