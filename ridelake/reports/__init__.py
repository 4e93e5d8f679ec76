"""Reports and dashboard tiles. Each takes the narrowest view that contains its required columns."""
