"""DataFrame -> DataFrame steps: decode, flatten, type, clean, load, export."""
