"""Models for rating prediction, recommendations, vertex embeddings and entity resolution, all trained with Spark."""
