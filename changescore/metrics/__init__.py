"""Monitoring pipelines that turn raw readings into samples, charts, alert states and digests."""
