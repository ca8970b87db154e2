"""PII detection and redaction using Spark SQL expressions and gradient-boosted trees."""
