"""Statistical models of production and failures, fitted on the cluster."""
