"""Models trained on historical traffic."""
