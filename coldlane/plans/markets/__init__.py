"""Market recommendations, planning and allocation."""
