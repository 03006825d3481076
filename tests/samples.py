"""Builders for small crawl test inputs. All pages, archives and sites are synthetic."""

import gzip
import json
from datetime import UTC, date, datetime

NOON = datetime(2024, 7, 1, 12, tzinfo=UTC)
NOON_ISO = "2024-07-01T12:00:00Z"

SUFFIX_RULES = [
    *(
        (rule, "icann")
        for rule in (
            "com",
            "org",
            "edu",
            "net",
            "uk",
            "co.uk",
            "co.uk",
            "*.ck",
            "!www.ck",
            "ZÜ.org",
        )
    ),
    ("blogspot.com", "private"),
]


def make_wat_record(source="https://page.com/", links=(), stamp=NOON_ISO) -> str:
    """Return the WAT JSON record for a crawled page. Links passed as strings become ``href`` elements."""
    elements = [{"href": link} if isinstance(link, str) else link for link in links]
    header = {"WARC-Type": "response", "WARC-Date": stamp, "WARC-Target-URI": source}
    payload = {"HTTP-Response-Metadata": {"HTML-Metadata": {"Links": elements}}}
    return json.dumps(
        {"Envelope": {"WARC-Header-Metadata": header, "Payload-Metadata": payload}}
    )


def make_wat_file_rows(file_name: str, *lines: str) -> list[tuple]:
    return [
        (file_name, line_number, line, NOON)
        for line_number, line in enumerate(lines, 1)
    ]


def warc_record(
    block: bytes, kind="response", uri="https://page.com/", stamp=NOON_ISO
) -> bytes:
    headers = {
        "WARC-Type": kind,
        "WARC-Target-URI": uri,
        "WARC-Date": stamp,
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.0\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n"


def make_http_response(body: bytes, *headers: str, content_type="text/html") -> bytes:
    lines = [
        "HTTP/1.1 200 OK",
        *([f"Content-Type: {content_type}"] if content_type else []),
        *headers,
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body


def make_html_record(*hrefs: str, uri="https://page.com/") -> bytes:
    return warc_record(
        make_http_response(
            "".join(f'<a href="{href}">x</a>' for href in hrefs).encode()
        ),
        uri=uri,
    )


def zipped(*records: bytes) -> bytes:
    return b"".join(gzip.compress(record, mtime=0) for record in records)


def raw_links(*links: tuple) -> list[tuple]:
    """Build ``crawl_links`` rows from ``(source, target)`` or ``(source, target, day)`` tuples."""
    return [
        (
            link_id,
            source,
            target,
            f"https://{source}.com/",
            f"https://{target}.com/",
            *(day or [date(2024, 1, 1)]),
            None,
        )
        for link_id, (source, target, *day) in enumerate(links, 1)
    ]


def make_stored_link(link_id, target_domain="a", **overrides) -> tuple:
    row = {
        "link_id": link_id,
        "file_name": "f",
        "source_url": "https://page.com/",
        "source_domain": "page",
        "target_url": f"https://{target_domain}.com/",
        "target_domain": target_domain,
        "is_homepage": True,
        "subsection": None,
        "country": None,
        "category": None,
        "is_ad_based": False,
        "created_at": NOON,
    }
    return tuple((row | overrides).values())


_RECORDS = (
    make_html_record("http://b.com"),
    make_html_record("http://c.com", uri=None),
    warc_record(b"?"),
    make_html_record(),
)

TINY_CRAWL = {
    "crawl_manifest": [
        (n, "wat", f"x/{name}")
        for n, name in enumerate(["one", "one", "two", "bare", "lost"])
    ],
    "wat_lines": [
        *make_wat_file_rows(
            "one",
            "WARC/1.0",
            make_wat_record(
                links=["http://shop.com", "http://shop.com", "http://007.com/a"]
            ),
        )
        * 2,
        *make_wat_file_rows(
            "two", make_wat_record(links=["http://news.org/index.php"], stamp=None)
        ),
        *make_wat_file_rows("bare", make_wat_record(links=["/inside"])),
        *make_wat_file_rows("unlisted", make_wat_record(links=["http://other.com"])),
    ],
    "warc_files": [
        ("cut.warc.gz", NOON, zipped(*_RECORDS)[:-3]),
        ("void.warc.gz", NOON, None),
    ],
    "suffix_rules": SUFFIX_RULES,
    "host_ips": [("shop.com", 5)],
    "ip_ranges": [(0, 9, "XA")],
    "site_directory": [],
    "lookup_files": [("ad_domains.json", '["shop.com"]')],
    "crawl_links": raw_links(("a", "shop"), ("a", "shop", date(2024, 6, 1))),
    "stored_links": [make_stored_link(1, "shop")],
}
