"""DataFrame → DataFrame steps of the recommender and the clickstream reports."""
