"""Encode and decode WARC 1.1 records: responses, and revisits that refer to a response with the same payload."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

# Constants defined by the WARC specification.
_VERSION = b"WARC/1.1"
_HTTP_RESPONSE = "application/http; msgtype=response"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_PLACEHOLDER_URL = "about:invalid"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(rb"[\x00-\x20\x7f]")


class Record(NamedTuple):
    """A parsed WARC record. For a revisit, `payload` is None and `refers_to` is the original response's `record_id`."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    payload_digest: str | None
    refers_to: str | None
    payload: bytes | None


def record_id(key: str, duplicate_index: int = 0) -> str:
    """Return a deterministic record ID from the page key and the row's index among its duplicates."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{key}/{duplicate_index}').urn}>"


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(
    warc_record_id: str,
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    date: str,
    refers_to: str | None,
) -> bytes:
    """Encode a response with generated headers, lengths and digests, or a payload-free revisit if `refers_to` is set."""
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    block = http_headers + _BLANK_LINE + (b"" if refers_to else payload)
    escaped_url = _UNSAFE_HEADER_CHARS.sub(
        lambda match: b"%%%02X" % match[0][0], url or b""
    )
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": warc_record_id,
        "WARC-Date": date,
        "WARC-Target-URI": escaped_url.decode(errors="replace") or _PLACEHOLDER_URL,
        "WARC-Page-ID": page_id,
        "WARC-Profile": refers_to and _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": refers_to,
        "WARC-Payload-Digest": digest(payload),
        "WARC-Block-Digest": digest(block),
        "Content-Type": _HTTP_RESPONSE,
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return _VERSION + header.encode() + _BLANK_LINE + block + _BLANK_LINE


def decode_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Raises `ValueError` on a length or SHA-1 digest mismatch."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.partition(b":")
            fields[name.decode().lower()] = value.strip().decode(errors="replace")
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"record {fields['warc-record-id']} has the wrong length")
        yield _parse_record(fields, block)


def _parse_record(fields: dict[str, str], block: bytes) -> Record:
    _verify_digest(fields, "warc-block-digest", block)
    payload = None
    if fields["warc-type"] != "revisit":
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = block.partition(_BLANK_LINE)[2] if is_http else block
        _verify_digest(fields, "warc-payload-digest", payload)
    url = fields.get("warc-target-uri")
    return Record(
        record_id=fields["warc-record-id"],
        record_type=fields["warc-type"],
        page_id=int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        url=None if url == _PLACEHOLDER_URL else url,
        payload_digest=fields.get("warc-payload-digest"),
        refers_to=fields.get("warc-refers-to"),
        payload=payload,
    )


def _verify_digest(fields: dict[str, str], field_name: str, content: bytes) -> None:
    expected_digest = fields.get(field_name, "")
    if expected_digest.startswith("sha1:") and expected_digest != digest(content):
        raise ValueError(
            f"record {fields['warc-record-id']} doesn't match its {field_name}"
        )
