"""Parse the SentencePiece model file settings that its Python API does not expose."""

from collections.abc import Iterator
from dataclasses import dataclass

# Field numbers and enum values of the public sentencepiece_model.proto.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE = 3
_MODEL_TYPE = 3
_WHITESPACE_AS_SUFFIX = 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_COLLAPSE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2
_USER_DEFINED, _UNUSED = 4, 5

# Protocol buffer wire types.
_VARINT = 0
_DELIMITED = 2
_FIXED_WIDTHS = {1: 8, 5: 4}


@dataclass(frozen=True)
class ModelSettings:
    is_bpe: bool
    dummy_prefix: bool
    rewrites_text: bool

    @classmethod
    def read(cls, serialized: bytes) -> "ModelSettings":
        """Parse a model's settings; raise ValueError if the lattice cannot reproduce its output."""
        fields = list(_parse_fields(serialized))
        trainer, normalizer = (
            dict(
                _parse_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        piece_types = {
            dict(_parse_fields(piece)).get(_PIECE_TYPE)
            for field_number, piece in fields
            if field_number == _PIECES
        }
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or piece_types & {_USER_DEFINED, _UNUSED}:
            raise ValueError(
                "the model must be unigram or BPE, without user-defined or unused pieces"
            )
        if trainer.get(_WHITESPACE_AS_SUFFIX) or not normalizer.get(
            _ESCAPE_SPACES, True
        ):
            raise ValueError("the model must mark spaces at the start of words")
        rewrites_text = normalizer.get(_CHARACTER_MAP) or normalizer.get(
            _COLLAPSE_SPACES, True
        )
        return cls(
            model_type == _BPE,
            bool(normalizer.get(_DUMMY_PREFIX, True)),
            bool(rewrites_text),
        )


def _parse_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type in (_VARINT, _DELIMITED):
            value, offset = _read_varint(message, offset)
        if wire_type != _VARINT:
            size = value if wire_type == _DELIMITED else _FIXED_WIDTHS[wire_type]
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
