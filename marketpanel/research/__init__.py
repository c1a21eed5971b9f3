"""Statistical analyses and machine learning models for the research panel and scored posts."""
