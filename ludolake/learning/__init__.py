"""Machine learning models trained on the catalog: scores, popularity, genres and segments."""
