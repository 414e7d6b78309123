"""Structured Streaming jobs that keep the monthly fact and yearly figures current from report deliveries."""
