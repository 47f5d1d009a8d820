"""Read, conform and validate extracts from the four source order systems."""
