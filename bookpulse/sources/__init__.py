"""Readers that turn raw inputs (captures, rosters, log and state files) into typed rows."""
