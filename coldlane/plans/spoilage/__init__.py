"""Container state and the spoilage model."""
