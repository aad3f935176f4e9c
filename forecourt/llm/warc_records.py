"""Serialize WARC records and recover the intact records from corrupt archives."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = rb"WARC/1\.[01]\r\n"
_FIELD = rb"[!-9;-~]++:[^\r\n]*+(?:\r\n[ \t][^\r\n]*+)*+\r\n"
_RECORD_START = re.compile(_VERSION_LINE)
_MEMBER_OR_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE)
_HEADER = re.compile(rb"%s((?:%s)++)\r\n" % (_VERSION_LINE, _FIELD))
_MANDATORY = frozenset({"warc-type", "warc-record-id", "warc-date", "content-length"})

_STEP_BYTES = 1 << 13
_HEADER_BYTES = 1 << 22
_GAP_ROW_BYTES = 1 << 24


class Record(NamedTuple):
    """An intact record with lower-case header names. If gzipped, `offset` is that of its member."""

    offset: int
    headers: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A byte range containing no intact record, and its first validation error.

    Gaps larger than 16 MB are split into chunks. For a gap inside a valid gzip member, `offset` is
    the member's offset.
    """

    offset: int
    content: bytes
    reason: str


class _IntactUnit(NamedTuple):
    """A valid gzip member or plain record, and the first validation error in the preceding gap."""

    start: int
    end: int
    items: Iterator[Record | Gap]
    damage_before: str | None


class _CorruptionError(Exception):
    """Raised when a record or gzip member fails validation."""


def sha1_base32(content: bytes) -> str:
    """Return the Base32 SHA-1 digest conventional in WARC files, without the `sha1:` prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC 1.1 record, adding the block digest and length and omitting null headers."""
    digest = f"sha1:{sha1_base32(block)}"
    fields = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def salvage_records(
    archive: BinaryIO, max_bytes: int, start: int = 0, end: int | None = None
) -> Iterator[Record | Gap]:
    """Iterate over the intact records of a seekable archive and the gaps between them, in order.

    After a validation error, scanning resumes at the next byte and looks for a valid gzip member or
    record. Length fields in corrupt records are never used to skip ahead. Only one record or member
    is held in memory at a time, and any larger than `max_bytes` fails validation.

    `start` and `end` select a byte range. They must be offsets at which a sequential read of the
    whole archive finds a valid member or record.
    """
    return _Archive(archive, max_bytes, may_hold_members=True).items(start, end)


def find_sync_offsets(
    archive: BinaryIO, max_bytes: int, start: int, end: int
) -> tuple[int, int]:
    """Return the offsets of the first valid member or record at or after `start` and `end`.

    The scan begins at `start`, which may be any byte. Each offset defaults to the archive size.
    """
    reader = _Archive(archive, max_bytes, may_hold_members=True)
    offsets = (unit.start for unit in reader.units(start, reader.size))
    first = next(offsets)
    return first, next(
        (offset for offset in chain([first], offsets) if offset >= end), reader.size
    )


class _Archive:
    """Reader for a WARC file or the decompressed content of one of its gzip members."""

    def __init__(self, stream: BinaryIO, max_bytes: int, may_hold_members: bool):
        self.stream = stream
        self.size = stream.seek(0, io.SEEK_END)
        self.max_bytes = max_bytes
        self.may_hold_members = may_hold_members

    def items(self, start: int = 0, end: int | None = None) -> Iterator[Record | Gap]:
        """Yield records and gaps as described in `salvage_records`."""
        intact_end = start
        for unit in self.units(start, self.size if end is None else end):
            yield from self._gaps(intact_end, unit.start, unit.damage_before)
            for item in unit.items:
                yield item._replace(offset=unit.start)
            intact_end = unit.end

    def units(self, offset: int, stop: int) -> Iterator[_IntactUnit]:
        """Yield the valid units starting in `[offset, stop)`, then an empty sentinel at `stop`."""
        reason = None
        while offset < stop:
            try:
                items, end = self._unit(offset)
            except _CorruptionError as error:
                offset, reason = self._next_start(offset + 1), reason or str(error)
                continue
            yield _IntactUnit(offset, end, items, reason)
            offset, reason = end, None
        yield _IntactUnit(stop, stop, iter(()), reason)

    def _read(self, offset: int, size: int) -> bytes:
        self.stream.seek(min(offset, self.size))
        return self.stream.read(size)

    def _gaps(self, start: int, end: int, reason: str) -> Iterator[Gap]:
        for offset in range(start, end, _GAP_ROW_BYTES):
            yield Gap(
                offset, self._read(offset, min(end - offset, _GAP_ROW_BYTES)), reason
            )

    def _next_start(self, start: int) -> int:
        pattern = _MEMBER_OR_RECORD_START if self.may_hold_members else _RECORD_START
        for offset in range(start, self.size, _STEP_BYTES):
            if match := pattern.search(
                self._read(offset, _STEP_BYTES + len(_VERSION_LINE))
            ):
                return offset + match.start()
        return self.size

    def _unit(self, offset: int) -> tuple[Iterator[Record | Gap], int]:
        """Parse the member or record at `offset` and return its items and end offset."""
        if (
            self.may_hold_members
            and self._read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC
        ):
            inflated, end = self._inflate(offset)
            return (
                _Archive(inflated, self.max_bytes, may_hold_members=False).items(),
                end,
            )
        record, end = self._record(offset)
        return iter([record]), end

    def _inflate(self, offset: int) -> tuple[BinaryIO, int]:
        """Return a gzip member's decompressed content and end offset. zlib checks CRC and size."""
        inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
        content = io.BytesIO()
        while not inflater.eof:
            if not (chunk := self._read(offset, _STEP_BYTES)):
                raise _CorruptionError("truncated gzip member")
            try:
                content.write(inflater.decompress(chunk))
            except zlib.error as error:
                raise _CorruptionError("corrupt gzip member") from error
            if content.tell() > self.max_bytes:
                raise _CorruptionError("oversized gzip member")
            offset += len(chunk)
        return content, offset - len(inflater.unused_data)

    def _headers(self, offset: int) -> tuple[dict[str, str], int]:
        chunk = self._read(offset, _STEP_BYTES)
        if not _RECORD_START.match(chunk):
            raise _CorruptionError("no version line")
        header = _HEADER.match(
            chunk if _BLANK_LINE in chunk else self._read(offset, _HEADER_BYTES)
        )
        if not header:
            raise _CorruptionError("malformed header")
        unfolded = re.sub(r"\r\n[ \t]+", " ", header[1].decode(errors="replace"))
        fields = (line.partition(":") for line in unfolded.split("\r\n")[:-1])
        return {
            name.lower(): value.strip() for name, _, value in fields
        }, offset + header.end()

    def _record(self, offset: int) -> tuple[Record, int]:
        headers, block_start = self._headers(offset)
        if not _MANDATORY <= headers.keys():
            raise _CorruptionError("missing mandatory field")
        if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
            raise _CorruptionError("wrong content length")
        length = int(headers["content-length"])
        if self._read(block_start + length, len(_BLANK_LINE)) != _BLANK_LINE:
            raise _CorruptionError("wrong content length")
        if length > self.max_bytes:
            raise _CorruptionError("oversized record")
        block = self._read(block_start, length)
        if not _matches_digest(block, headers.get("warc-block-digest", "")):
            raise _CorruptionError("wrong block digest")
        return Record(offset, headers, block), block_start + length + len(_BLANK_LINE)


def _matches_digest(block: bytes, digest_header: str) -> bool:
    """Check a block against a Base32 or hex digest. Unknown algorithms are accepted unchecked."""
    algorithm, _, expected = digest_header.lower().rstrip("=").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
