"""Structured Streaming jobs: restated facts, the funnel and alerts."""
