"""Generate edge-case tables for a small site. All data, including the corrupted text, is synthetic."""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sitelens.sources.tables import SCHEMAS
from tests.support import BASE_TIMESTAMP, make_request

COUNTRIES = [
    *(
        "Iran",
        "Iran",
        "Cuba",
        " Syria ",
        " Iran\t",
        "iraq",
        "NORTH KOREA",
        "North Korea",
    ),
    *("South Sudan", "Verim", "Verim", "São Verim", "", " ", None),
]
NUMBERS = [
    *(
        "42",
        " 42 ",
        "+7",
        "-3",
        "0",
        "007",
        "25000",
        "4.0",
        "1e3",
        "17-25",
        "٤٢",
        "4\n2",
        "",
        None,
    ),
    *("9223372036854775807", "9223372036854775808", "-9223372036854775808"),
]
PATHS = [
    *(
        "/",
        "/",
        "",
        "//",
        "%2F",
        "/webdir/2.html",
        "/webdir/2.html",
        "//webdir/2.html",
        "/empty",
    ),
    *(
        "/webdir/a%20b.html",
        "/webdir/a+b.html",
        "/webdir/men%C3%BC.html",
        "/logo.png",
        "/x%zz%",
    ),
    *("/%E2%82", "/%FF%ED%A0%80", "/o'k", '/"q"\\', "/graph/1.html", "/graph/9.html"),
]
QUERIES = [
    *(
        None,
        None,
        None,
        None,
        None,
        None,
        "",
        "file=2.html",
        "file=a+b.html",
        "file=",
        "file",
    ),
    *(
        "FILE=2.html",
        "file=&file=2.html",
        "profile=1&%66ile=2.html&file=x",
        "a=1&&a=2&b==%26&=c",
    ),
]
ZONE_PATHS = [
    "p/1/zones/a",
    "p/1/zones/a",
    "p/1/zones/b",
    "a",
    "zones/",
    "<p>no</p>",
    None,
]
PAYLOADS = [
    *(
        b"{}",
        b"42",
        b"null",
        b' [1, 2.50, -0, 1e2, true, "it\'s"]\n',
        b'"\\u00e9\\u0000\\"\'"',
    ),
    *(
        b"",
        b" ",
        b"{bad",
        b"{'a': 1}",
        b'{"a": 1,}',
        b"NaN",
        b"{} {}",
        b"01",
        b'"\t"',
        b'"\xff"',
    ),
    b'{"country": "Cuba", "country": "Iran", "path": 7, "timestamp": "2025-02-30T00:00:00"}',
    b'{"country": "Iran", "country": null, "nested": {"country": "Cuba"}}',
    b'{"timestamp": "2025-01-31T08:05:09.12", "country": " Cuba", "method": "GET", "path": "a,}"}',
    b'{"country": "Cuba", "path": "/", "timestamp": "2025-01-31T24:00:00"}',
    b'{"country": "Cuba", "path": "/", "timestamp": "2025-01-31T08:05:09.1234567"}',
    b'{"country": "Cuba", "path": "/", "timestamp": "2025-03-09T02:30:00"}',
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def _generate_pages(rng: random.Random) -> list[dict]:
    names = [f"graph/{i}.html" for i in range(24)]
    names += [
        "graph/a b+%20.html",
        "graph/_é/.😀:.html",
        "graph/￮.html",
        "graph/3.HTML",
        "top.html",
    ]
    unmatched_targets = [
        "graph/gone.html",
        "graph/1.html#top",
        "2.html",
        "graph/\n2.html",
    ]
    markup = [
        *(
            "href='graph/1.html'",
            'href=""',
            'href = "graph/2.html"',
            "Für Straße x_1 don't x² ½",
        ),
        *("İstanbul ΟΔΟΣ éa", "the end the end", ""),
    ]
    pages = []
    for name in names:
        targets = rng.choices(
            [*names, *unmatched_targets, name, "graph/0.html"], k=rng.randrange(4)
        )
        link_attrs = [
            f'{rng.choice(["href", "HREF", "data-href"])}="{target}"'
            for target in targets * 2
        ]
        separator = rng.choice(["\n", "\r\n", "\r", " "])
        html = separator.join([*link_attrs, *rng.choices(markup, k=3)]) + rng.choice(
            ["", separator]
        )
        pages.append({"name": name, "html": html})
    cycle_pages = [
        {"name": f"graph/r{i}.html", "html": f'href="graph/r{(i + 1) % 3}.html"'}
        for i in range(3)
    ]
    blank_pages = [
        {"name": "graph/null.html", "html": None},
        {"name": "graph/empty.html", "html": ""},
    ]
    return pages + cycle_pages + blank_pages


def _generate_request_log(rng: random.Random) -> list[dict]:
    log = [
        make_request(
            request_id,
            # Align most timestamps to five-minute intervals so ties and exact boundary values are common.
            seconds=rng.choice([0, 41_400])
            + 300 * rng.randrange(24)
            + rng.choice([0, 0, 0, 1e-6, 0.5]),
            delay=rng.choice([0, 1, 600, 601, 200_000]),
            method=rng.choice(["GET"] * 12 + ["POST", "HEAD", "get", "TRACE"]),
            path=rng.choice(PATHS),
            query=rng.choice(QUERIES),
            x_country=rng.choice(COUNTRIES),
            x_gender=rng.choice(["Male", " Female　", "male", "", None]),
            x_age=rng.choice(NUMBERS),
            x_income=rng.choice(NUMBERS),
            client_ip=rng.choice(
                ["10.0.0.1", "10.0.0.2", f"10.0.0.{rng.randrange(40)}"]
            ),
            zone_path=rng.choice(ZONE_PATHS),
            storage_error=rng.choice([False, False, False, None, True]),
        )
        for request_id in rng.sample(range(-1000, 1000), 600)
    ]
    log += rng.choices(log, k=60) + [log[0]] * 40
    return rng.sample(log, len(log))


def _generate_messages(rng: random.Random, log: list[dict]) -> list[dict]:
    payloads = list(PAYLOADS)
    for row in log:
        if row["x_country"] in ("Iran", "Cuba"):
            sent_at = row["ts"] + timedelta(
                microseconds=rng.choice([-1, 0, 600_000, 1_000_000, 1_000_001])
            )
            target = row["path"] + ("" if row["query"] is None else f"?{row['query']}")
            timestamp = sent_at.replace(tzinfo=None).isoformat()
            message = {
                "country": row["x_country"],
                "path": target,
                "timestamp": timestamp,
            }
            payloads.append(json.dumps(message).encode())
    messages = [
        {
            "message_id": i,
            "publish_time": BASE_TIMESTAMP + timedelta(seconds=i * 75.12),
            "payload": payload,
        }
        for i, payload in enumerate(payloads)
    ]
    messages += rng.choices(messages, k=60)
    return rng.sample(messages, len(messages))


def _generate_client_tables(rng: random.Random) -> dict[str, list[dict]]:
    countries = [
        "Verim",
        "Verim",
        "verim",
        "A-B",
        "A B",
        'A, "B"',
        "",
        None,
        "Øst",
        "Zed",
    ]
    ips = [
        {
            "ip_id": i,
            "client_ip": rng.choice([f"10.0.0.{rng.randrange(30)}"] * 9 + [None]),
            "country": rng.choice(countries),
        }
        for i in range(30)
    ]
    clients = [
        {
            "client_id": 2**62 - 7 * i,
            "gender": rng.choice(
                ["Male", "Male", "Female", "Female", "male ", "", None]
            ),
            "age": rng.choice([0, 30, None]),
            "income_range_id": rng.choice([1, 1, 2, 3, None]) if i else 99,
            "ip_id": rng.choice([0, rng.randrange(33), rng.randrange(33), None]),
        }
        for i in range(120)
    ]
    client_ids = (
        [client["client_id"] for client in clients[:90]]
        + [clients[3]["client_id"]] * 8
        + [5, None]
    )
    requests = [
        {"request_id": i, "client_id": rng.choice(client_ids)} for i in range(300)
    ]
    return {"ips": ips, "site_clients": clients, "client_requests": requests}


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    pages = _generate_pages(rng)
    log = _generate_request_log(rng)
    object_contents = {
        "webdir/2.html": b"two",
        "webdir/a b.html": b"space",
        "webdir/a+b.html": b"plus",
        "webdir/menü.html": "menü".encode(),
        "logo.png": b"\x89PNG\xff",
        "empty": b"",
        "empty/..": b"never asked for",
    }
    income_bounds = {4: (None, 6), 1: (7, 42), 2: (40, 1000), 3: (30_000, None)}
    return {
        "web_pages": pages,
        "documents": [
            {
                "doc_id": doc_id,
                "text": page["html"],
                "lang": rng.choice(["de", "en", "", None]),
            }
            for doc_id, page in enumerate(pages)
        ],
        "bucket_objects": [
            {"name": name, "content": data} for name, data in object_contents.items()
        ],
        "request_log": log,
        "forbidden_messages": _generate_messages(rng, log),
        "income_ranges": [
            {"income_range_id": range_id, "min_income": low, "max_income": high}
            for range_id, (low, high) in income_bounds.items()
        ],
        **_generate_client_tables(rng),
    }


def append(folder: Path, table_name: str, rows: list[dict]) -> None:
    """Append rows to a table in the data folder as a new Parquet file."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in columns})
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file, then rename it so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def write(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        append(folder, table_name, tables.get(table_name, []))
    return str(folder)
