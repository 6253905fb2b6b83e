"""Length-delimited records with TFRecord framing.

A record consists of the payload length (8 bytes), the masked checksum of the length (4 bytes), the payload,
and the masked checksum of the payload (4 bytes). All integers are little-endian.
"""

import struct
from collections.abc import Sequence

from txnscreen.llm.records.checksums import Checksummer

_HEADER_BYTES, _FOOTER_BYTES = 12, 4


class CorruptRecordError(ValueError):
    """Raised when a record's length or checksums do not match its content."""


class RecordFramer:
    """Frames and validates records in batches."""

    def __init__(self) -> None:
        self._checksummer = Checksummer()

    def frame(self, payloads: Sequence[bytes]) -> list[bytes]:
        lengths = [struct.pack("<Q", len(payload)) for payload in payloads]
        crcs = [
            struct.pack("<I", crc)
            for crc in self._checksummer.masked([*lengths, *payloads])
        ]
        return [
            b"".join(fields)
            for fields in zip(lengths, crcs, payloads, crcs[len(payloads) :])
        ]

    def unframe(
        self, records: Sequence[bytes], locations: Sequence[object]
    ) -> list[bytes]:
        """Return the payloads, or raise `CorruptRecordError` with the corrupt record's location."""
        payloads = [record[_HEADER_BYTES:-_FOOTER_BYTES] for record in records]
        for record, expected, location in zip(records, self.frame(payloads), locations):
            if record != expected:
                raise CorruptRecordError(f"The record at {location} is damaged")
        return payloads
