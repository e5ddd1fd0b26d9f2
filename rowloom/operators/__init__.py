"""Matrix operators: DataFrame transformations that do not read from or write to user paths."""
