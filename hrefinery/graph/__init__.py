"""Rankings, components, distances and anomalies of the domain graph."""
