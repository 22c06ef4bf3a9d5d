"""Statistical models of enrollment behaviour, fitted and applied on Spark."""
