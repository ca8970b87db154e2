"""Parse settings from a SentencePiece model file, which is a serialized protobuf."""

from collections.abc import Iterator
from dataclasses import dataclass

from feedlens.llm.pieces.normalizer import CharacterMap, Normalizer

# Field numbers and enum values from the public SentencePiece protobuf schema.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _USER_DEFINED = 3, 4
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BPE = 2
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

# Later protobuf fields override earlier ones, so appending this message to a model disables normalization.
_NO_NORMALIZER = bytes(
    [
        _NORMALIZER << 3 | 2,
        6,
        _CHARACTER_MAP << 3 | 2,
        0,
        _DUMMY_PREFIX << 3,
        0,
        _SQUEEZE_SPACES << 3,
        0,
    ]
)


@dataclass(frozen=True)
class PieceModel:
    """The bytes of a BPE model with byte fallback."""

    proto: bytes

    def __post_init__(self) -> None:
        trainer_spec = self._settings(_TRAINER)
        if trainer_spec.get(_MODEL_TYPE) != _BPE or not trainer_spec.get(
            _BYTE_FALLBACK
        ):
            raise ValueError("Only BPE models with byte fallback are supported.")
        if trainer_spec.get(_SPACE_AS_SUFFIX) or not self._settings(_NORMALIZER).get(
            _ESCAPE_SPACES, 1
        ):
            raise ValueError(
                "Only models that mark spaces at the start of a piece are supported."
            )
        piece_types = (
            dict(_iter_protobuf_fields(piece)).get(_PIECE_TYPE)
            for number, piece in _iter_protobuf_fields(self.proto)
            if number == _PIECE
        )
        if _USER_DEFINED in piece_types:
            raise ValueError("Models with user-defined symbols are not supported.")

    @classmethod
    def read(cls, path: str) -> "PieceModel":
        """Read a ``.model`` file. The path only needs to be accessible from the driver."""
        with open(path, "rb") as file:
            return cls(file.read())

    def normalizer(self) -> Normalizer:
        """Build the normalizer that the model was trained with."""
        normalizer_spec = self._settings(_NORMALIZER)
        compiled_map = normalizer_spec.get(_CHARACTER_MAP)
        return Normalizer(
            CharacterMap(compiled_map) if compiled_map else None,
            add_prefix=bool(normalizer_spec.get(_DUMMY_PREFIX, 1)),
            squeeze_spaces=bool(normalizer_spec.get(_SQUEEZE_SPACES, 1)),
        )

    def for_normalized_text(self) -> bytes:
        """Return the serialized model with the same vocabulary and normalization disabled."""
        return self.proto + _NO_NORMALIZER

    def _settings(self, field: int) -> dict[int, int | bytes]:
        return dict(
            _iter_protobuf_fields(
                b"".join(
                    value
                    for number, value in _iter_protobuf_fields(self.proto)
                    if number == field
                )
            )
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
