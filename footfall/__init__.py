"""Product-view analytics for click-tracking streams, on Spark."""
