"""Composite jobs: gold views, extraction, transform to silver, multi-domain loads."""
