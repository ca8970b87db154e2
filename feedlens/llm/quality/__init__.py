"""Document quality filtering and scoring with learned rules and a factorisation machine."""
