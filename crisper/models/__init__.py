"""Statistical models of demand, spoilage and customer response, fitted on the cluster."""
