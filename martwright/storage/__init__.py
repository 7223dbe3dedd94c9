"""Storage layer: table schemas, scratch directories and the mart store."""
