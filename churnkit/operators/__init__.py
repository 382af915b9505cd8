"""DataFrame operators of the churn workflow, one module per concern."""
