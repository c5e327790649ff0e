"""Structured Streaming jobs: page extraction and refresh as crawl pages and replies land."""
