"""Models of the weather sensitivity of consumption, fitted with Spark aggregations over all rows."""
