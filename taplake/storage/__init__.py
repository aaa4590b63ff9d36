"""Storage layer: path-based tables, declared catalog tables, named files and working directories."""
