"""Encode and decode WARC 1.1 records in dictionary-compressed Zstandard frames.

An archive starts with a skippable frame that holds the dictionary. Each record is a separate
frame, which allows random access by offset while the dictionary compresses shared content.
See the IIPC's "Zstandard Compression for WARC Files".
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import zstandard

from epipanel.errors import MalformedInputError

# Skippable frames have one of sixteen magic numbers; the format reserves one for the dictionary.
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = "<II"
EMPTY_SKIPPABLE_FRAME = struct.pack(_SKIPPABLE_HEADER, SKIPPABLE_MAGIC, 0)

_BLANK_LINE = b"\r\n\r\n"
_SAMPLES_PER_DICTIONARY_BYTE = 40
_MIN_DICTIONARY_BYTES = 1024
_MIN_DICTIONARY_SAMPLES = 16
_READ_BYTES = 1 << 14


class Record(NamedTuple):
    """A WARC record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return "sha1:" + base64.b32encode(sha1).decode()


def format_message(start_line: str, fields: Mapping[str, object], body: bytes) -> bytes:
    """Serialize a WARC or HTTP message, omitting header fields whose value is None."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE + body


def parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a message into its header fields, keyed by lowercase name, and its body."""
    header, _, body = message.partition(_BLANK_LINE)
    parts = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in parts}, body


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block's length and digest to the header."""
    digest = format_digest(hashlib.sha1(block).digest())
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    return format_message("WARC/1.1", fields, block + _BLANK_LINE)


def parse_record(record: bytes) -> Record:
    """Parse a WARC record, validating its block against the declared length and digest."""
    fields, body = parse_message(record)
    block = body.removesuffix(_BLANK_LINE)
    if not record.startswith(b"WARC/") or fields.get("content-length") != str(
        len(block)
    ):
        raise MalformedInputError("a frame does not hold exactly one WARC record")
    declared = fields.get("warc-block-digest", "")
    actual = hashlib.sha1(block).digest()
    if declared.startswith("sha1:") and declared != format_digest(actual):
        raise MalformedInputError(
            f"record {fields.get('warc-record-id')} fails its digest"
        )
    return Record(fields, block)


def compress_archive(
    records: Sequence[bytes], dictionary_bytes: int, level: int
) -> bytes:
    """Compress records into an archive, with a dictionary trained on an evenly spaced sample."""
    total_bytes = sum(map(len, records))
    dict_size = max(
        _MIN_DICTIONARY_BYTES,
        min(dictionary_bytes, total_bytes // _SAMPLES_PER_DICTIONARY_BYTE),
    )
    samples = list(
        records[:: max(1, total_bytes // (dict_size * _SAMPLES_PER_DICTIONARY_BYTE))]
    )
    if len(samples) < _MIN_DICTIONARY_SAMPLES:
        # Dictionary training fails with too few samples, so split them into smaller chunks.
        joined = b"".join(samples)
        step = max(1, len(joined) // _MIN_DICTIONARY_SAMPLES)
        samples = [
            joined[start : start + step] for start in range(0, len(joined), step)
        ]
    dictionary = zstandard.train_dictionary(
        dict_size, samples, k=256, d=8, split_point=1.0, level=level
    )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    header = struct.pack(_SKIPPABLE_HEADER, DICTIONARY_MAGIC, len(compressed_dict))
    return b"".join([header, compressed_dict, *map(compressor.compress, records)])


def decompress_archive(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed bytes of each record in an archive."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while offset < len(archive):
            magic, size = struct.unpack_from(_SKIPPABLE_HEADER, archive, offset)
            if magic & ~0xF == SKIPPABLE_MAGIC:
                offset += struct.calcsize(_SKIPPABLE_HEADER)
                if magic == DICTIONARY_MAGIC:
                    decompressor = _build_decompressor(
                        bytes(archive[offset : offset + size])
                    )
            else:
                record, size = _decompress_frame(decompressor, archive[offset:])
                yield offset, size, record
            offset += size
    except (struct.error, zstandard.ZstdError) as error:
        raise MalformedInputError(f"damaged frame at byte {offset}: {error}") from error


def _build_decompressor(dict_data: bytes) -> zstandard.ZstdDecompressor:
    if dict_data.startswith(zstandard.FRAME_HEADER):
        dict_data = zstandard.decompress(dict_data)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dict_data))


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, data: memoryview
) -> tuple[bytes, int]:
    stream = decompressor.decompressobj()
    parts = []
    bytes_read = 0
    while not stream.eof:
        if not (chunk := data[bytes_read : bytes_read + _READ_BYTES]):
            raise zstandard.ZstdError("the archive ends inside it")
        parts.append(stream.decompress(chunk))
        bytes_read += len(chunk)
    return b"".join(parts), bytes_read - len(stream.unused_data)
