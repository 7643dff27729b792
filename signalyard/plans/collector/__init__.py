"""Decoding, encoding, routing and validation of OTLP messages."""
