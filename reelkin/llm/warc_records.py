"""Serialize and parse individual WARC 1.1 records."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

# The version line and revisit profile defined by the WARC standard.
VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_NO_URL = "urn:x-page:unknown"


class Record(NamedTuple):
    """A parsed page record. Revisits store the payload's size and digest, but not the payload."""

    record_id: str
    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


RECORD_SCHEMA = (
    "record_id string, page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary"
)


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> tuple[str, bytes]:
    """Return the id and bytes of a response record, or of a revisit of the page ``refers_to``.

    Record ids are derived from the page id and payload digest, so a revisit can reference its
    response without a lookup.
    """
    digest = payload_digest(payload)
    record_id = _record_id(f"{page_id}/{digest}")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or _NO_URL, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers)
    if refers_to is None:
        return record_id, _serialize_record(fields, block + payload)
    fields["WARC-Profile"] = REVISIT_PROFILE
    fields["WARC-Refers-To"] = f"<{_record_id(f'{refers_to}/{digest}')}>"
    fields["WARC-Refers-To-Page-ID"] = refers_to
    return record_id, _serialize_record(fields, block)


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` metadata record written at the start of a file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{_record_id(file_name)}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: reelkin\r\nformat: WARC File Format 1.1\r\n"
    )


def parse_record(data: bytes) -> Record:
    """Parse :func:`build_page_record` output, validating its length and, for responses, digest."""
    version, fields, body = _parse_header(data)
    length = int(fields["Content-Length"])
    if version != VERSION or body[length:] != _BLANK_LINE:
        raise ValueError("not a whole WARC record")
    _, http_headers, payload = _parse_header(body[:length])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and payload_digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return Record(
        record_id=fields["WARC-Record-ID"].strip("<>"),
        page_id=page_id,
        url=None if fields["WARC-Target-URI"] == _NO_URL else fields["WARC-Target-URI"],
        record_type=fields["WARC-Type"],
        refers_to=refers_to,
        payload_bytes=int(http_headers["Content-Length"]),
        payload_digest=digest,
        payload=payload if is_response else None,
    )


def _record_id(name: str) -> str:
    return uuid.uuid5(uuid.NAMESPACE_URL, name).urn


def _serialize_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_header(data: bytes) -> tuple[str, dict[str, str], bytes]:
    header, _, body = data.partition(_BLANK_LINE)
    first_line, *lines = header.decode().split("\r\n")
    return first_line, dict(line.split(": ", 1) for line in lines), body


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return (
        _serialize_header(VERSION, {**fields, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
