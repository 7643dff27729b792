"""PII detection using validated regex patterns, plus a skip-chain conditional random field for what they miss."""
