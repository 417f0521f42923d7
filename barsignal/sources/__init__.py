"""Reading, cleaning and writing the engine's tables."""
