"""Writers for text reports and incrementally updated tables."""
