"""The pipeline: cleaning, loading, star schema, reports, checks, sketches and the model."""
