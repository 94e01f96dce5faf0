"""DataFrame -> DataFrame steps: cleaning, reports, extraction and analytics."""
