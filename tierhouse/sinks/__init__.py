"""Writers for catalog tables."""
