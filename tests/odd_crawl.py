"""Generate a small, random synthetic crawl covering the edge cases its schema allows."""

import json
import random
from datetime import UTC, date, datetime

from tests.samples import (
    NOON,
    NOON_ISO,
    SUFFIX_RULES,
    make_wat_file_rows,
    make_wat_record,
)

# The last two values sort differently by code point than by UTF-16 code unit.
_TEXTS = [
    "",
    " ",
    "a",
    "A",
    "007",
    "*",
    "a,\"b'\\",
    "x\r\ny",
    "unknown",
    "\N{FULLWIDTH TILDE}",
    "\N{ROCKET}",
]
_HOSTS = [
    *(
        "a.com",
        "A.COM",
        "www.a.org",
        "shop.edu",
        "u@news.co.uk:80",
        "007.net.",
        " a.com ",
        "é.zü.org",
        "x.y.ck",
    ),
    *(
        "www.ck",
        "co.uk",
        "",
        "a..com",
        "10.0.0.1",
        "[::1]",
        "[a.com",
        "a",
        "\N{ROCKET}.com",
        "x.blogspot.com",
    ),
]
_URL_ENDINGS = [
    "",
    "/",
    "//",
    "/index.php",
    "/index.html;x",
    "/a/b",
    "/A b",
    "?q=/a",
    "#/b",
    "/\t\N{ROCKET}",
    "/;a/b",
]
_SITES = [
    "a.com",
    "A.com",
    "a.org",
    "shop.edu",
    "007.net",
    "10.0.0.1",
    "a",
    "",
    "\N{ROCKET}.com",
]
_FILES = ["", "one", "One", "two.warc.gz", "a b", "late"]
_DAYS = [
    date(1500, 3, 1),
    date(2023, 12, 31),
    date(2025, 1, 1),
    date(2024, 10, 3),
    date(2024, 10, 4),
]
_DAYS += [date(2024, month, day) for month in (1, 2, 4) for day in (1, 8, 29)]
_TIMES = [
    None,
    NOON,
    NOON.replace(microsecond=1),
    datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
]


def make_edge_case_crawl(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def sample_ids(count):
        return rng.sample(range(-5000, 10**12, 10**9 + 7), count)

    def choose_nullable(values):
        return choice([None, *values])

    def make_url():
        return (
            choice(["http://", "https://", "https://", "HTTP://", "//", ""])
            + choice(_HOSTS)
            + choice(_URL_ENDINGS)
        )

    def make_wat_line():
        elements = [
            make_url(),
            make_url(),
            make_url(),
            {"path": "A@/href", "url": make_url()},
            {"url": make_url()},
            {"href": 1},
            None,
        ]
        record = make_wat_record(
            choose_nullable([make_url(), make_url(), make_url(), 7]),
            rng.choices(elements, k=5),
            choose_nullable([NOON_ISO, "?"]),
        )
        return choice([record] * 6 + [record[:-9], "", "WARC/1.0", "[]", "{}"])

    def make_random_stored_link(link_id):
        endpoints = (
            choose_nullable([make_url()]),
            choose_nullable(_TEXTS),
            choose_nullable([make_url(), make_url(), make_url()]),
            choose_nullable(_TEXTS),
        )
        attributes = choice(
            [(None, None), (choose_nullable(_TEXTS), choose_nullable(_TEXTS))]
        )
        flags = choose_nullable([True, False]), choose_nullable([True, False])
        return (
            link_id,
            choose_nullable(_FILES),
            *endpoints,
            flags[0],
            choose_nullable(_TEXTS),
            *attributes,
            flags[1],
            choice(_TIMES),
        )

    lines = [
        row
        for name in _FILES[:-1]
        for row in make_wat_file_rows(name, *(make_wat_line() for _ in range(25)))
    ]
    addresses = [0, 5, 255, 256, 2**31, 2**32 - 1]
    metric_names = ["inbound_links_count", "outbound_links_count", ""]
    folders = ["", " ", "a/", "a/b/", "/B/c/"]
    return {
        "crawl_manifest": [
            (n, choice(["wat", "wat", "warc", "WAT"]), choice(folders) + choice(_FILES))
            for n in sample_ids(30)
        ],
        "wat_lines": lines + lines[::3],
        "warc_files": [("late", NOON, None)],
        "crawl_links": [
            (
                n,
                choice(_TEXTS),
                choice(_TEXTS),
                make_url(),
                make_url(),
                choice(_DAYS),
                choice(_TIMES),
            )
            for n in sample_ids(200)
        ],
        "stored_links": [make_random_stored_link(n) for n in sample_ids(300)],
        "known_domains": [
            (-n, text, None, 1.0, None, "", choice(_TIMES), None)
            for n, text in enumerate(_TEXTS[::2])
        ],
        "domain_metrics": [
            (n, choice(metric_names), -n, choice(_TEXTS), choice(_DAYS), choice(_TIMES))
            for n in sample_ids(200)
        ],
        "host_ips": [(choice(_SITES), choose_nullable(addresses)) for _ in range(14)],
        "site_directory": [(choice(_SITES), choose_nullable(_TEXTS)) for _ in range(5)],
        "ip_ranges": [
            (
                choose_nullable(addresses),
                choose_nullable(addresses),
                choose_nullable(_TEXTS),
            )
            for _ in range(20)
        ],
        "suffix_rules": SUFFIX_RULES,
        "lookup_files": [
            ("ad_domains.json", json.dumps([*rng.choices(_SITES, k=5), None, 7])),
            (
                "content_categories.json",
                json.dumps(
                    {"a.o": "", "0": None, ".c": choice(_TEXTS), "\N{ROCKET}": "Space"}
                ),
            ),
        ],
    }
