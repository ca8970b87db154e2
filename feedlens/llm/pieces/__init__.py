"""SentencePiece encoding and decoding, with source offsets for every encoded piece."""
