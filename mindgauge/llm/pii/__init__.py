"""PII detection using exact pattern matching and a skip-chain conditional random field."""
