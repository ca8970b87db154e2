"""Word-level language identification with support for code-switched text."""
