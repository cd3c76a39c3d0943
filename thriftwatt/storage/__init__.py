"""Output storage: the cluster's shared directory, stored tables, session views and databases."""
