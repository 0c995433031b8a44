"""Column-level building blocks: label packing, row validation, number parsing."""
