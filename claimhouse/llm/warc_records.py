"""Encode and decode WARC 1.1 records: responses, which store a payload, and revisits, which reference an equal one."""

import re
import uuid
from typing import NamedTuple
from urllib.parse import quote

# The profile that the WARC 1.1 standard defines for revisits whose payload is stored elsewhere.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A decoded WARC record. ``refers_to`` is a record id, and a revisit's ``payload`` is empty."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    declared_digest: str
    refers_to: str | None
    payload: bytes


def record_id(page_id: int | None, url: str | None, digest: str) -> str:
    """Return a deterministic id derived from the page, so that any task can reference a record written by another."""
    return uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id} {digest} {url}").urn


def encode(
    page_id: int | None,
    url: str | None,
    digest: str,
    size: int,
    content: bytes | str,
    date: str,
) -> bytes:
    """Encode a response if ``content`` is the payload, or a revisit if it is the id of the record that stores it."""
    is_revisit = isinstance(content, str)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}".encode()
    block = http_header + BLANK_LINE + (b"" if is_revisit else content)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{record_id(page_id, url, digest)}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{content}>" if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return warc_header.encode() + BLANK_LINE + block + BLANK_LINE


def decode(record: bytes) -> Record:
    """Parse a record written by :func:`encode`. Raise ``ValueError`` if its length differs from the declared one."""
    warc_header, _, body = record.partition(BLANK_LINE)
    version, *lines = warc_header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if (
        not version.startswith("WARC/")
        or body[int(fields["Content-Length"]) :] != BLANK_LINE
    ):
        raise ValueError(f"Record {fields.get('WARC-Record-ID')} is damaged.")
    return Record(
        record_id=fields["WARC-Record-ID"].strip("<>"),
        record_type=fields["WARC-Type"],
        page_id=int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None,
        url=fields["WARC-Target-URI"],
        declared_digest=fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        refers_to=fields.get("WARC-Refers-To", "").strip("<>") or None,
        payload=body.removesuffix(BLANK_LINE).partition(BLANK_LINE)[2],
    )
