"""A complete set of small input tables in which almost every value is an edge case.

All shops, products and documents are synthetic, and much of the text is deliberately malformed.
Values are drawn from short lists so that key collisions and ties are common.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

from linkhealth.sources.inputs import TABLE_SCHEMAS
from tests.frames import write_parquet

SHOPS = [f"s{n}.example" for n in range(9)] + [
    "under_score.test",
    "S0.example",
    " s1.example",
    "",
]
NUMBERS = [
    "1",
    "2",
    "9",
    "10",
    "12",
    "123",
    "4000000000001",
    "4000000000002",
    "x_y",
    "",
]
PLAIN_HANDLES = [
    "hat",
    "hat-123",
    "wool-hat-red",
    "wool-hat-red-2",
    "green-usb",
    "gift-card",
    "ab",
]
EDGE_CASE_HANDLES = [
    *(
        "",
        " hat\t",
        "HAT",
        "a,b",
        'say-"hi"',
        "a+b",
        "a b",
        "100%",
        "back\\slash",
        "\\N",
    ),
    *(
        "caf\u00e9",
        "cafe\u0301",
        "\u0130nce",
        "\uff5e-sock",
        "\U0001f9e6-sock",
        "two\nlines",
    ),
    "long-" * 60,
]
ENCODED_HANDLES = [
    "caf%C3%A9",
    "caf%c3%a9",
    "caf%E9",
    "a%20b",
    "a%2Bb",
    "100%25",
    "%48AT",
    "%-1",
]
SECTIONS = [
    *(
        "products",
        "products",
        "products",
        "collections",
        "pages",
        "fr/products",
        "EN-US/products",
    ),
    *("en-us/products", "us-en/products", "us/en/products", "en/us/products"),
]
URL_SUFFIXES = ["", "", "", "", "", "", "/", "//", "?v=1/2", "#top"]
STATUSES = [
    200,
    200,
    304,
    399,
    400,
    403,
    404,
    404,
    404,
    404,
    410,
    599,
    600,
    999,
    None,
    None,
    None,
]
RUN_STAMPS = [
    *(
        ("2024-01-09", "2024-01-16"),
        ("2024-01-16", "2024-01-23"),
        ("2024-01-16", "2024-01-24"),
    ),
    *(
        ("2024-01-23", "2024-01-30"),
        ("2024-02-23", "2024-02-30"),
        ("2024-03-01", "2024-03-08"),
    ),
    *(("2024-1-5", "2024-1-12"), ("007", "a/b=c d")),
]

_PERIOD_START = datetime(2024, 1, 23, tzinfo=UTC)
BOUNDARY_TIMESTAMPS = [
    _PERIOD_START + timedelta(days=days, microseconds=micros)
    for days in (-14, -8, -7, 0, 1, 7, 8)
    for micros in (-1, 0, 1, 2, 61_000_000)
]
MALFORMED_BODIES = [
    None,
    "",
    '{"error": "gone"}',
    "<html><body><p>closed</p></body></html>",
    "<urlset><url><loc>https://s0.example/products/hat</loc></url><url><loc>htt",
    "<urlset><url><loc>https://s0.example/products/hat?a=1&b=2</loc></url></urlset>",
    "<urlset><url><loc>https://s0.example/products/hat</loc></url></urlset>trailing text",
    "<urlset><url><loc>https://s0.example/products/hat</loc></url></urlset><urlset/>",
]
DELAYS = [None, 5, 5, 5, 5, 29_730, 30_000, 30_001]


def write_edge_case_tables(folder: Path, seed: int = 0) -> None:
    """Write every input table as `<folder>/<name>.parquet`."""
    generator = _TableGenerator(seed)
    products = generator.products()
    urls = sorted({url for _, _, url in products if url is not None})
    tables = {
        "product_meta": products,
        "product_details": generator.observations(),
        "probe_results": [
            (url, *generator.statuses()) for url in urls if generator.random() < 0.9
        ],
        "sitemap_docs": generator.documents(),
        "published_urls": generator.published(),
        "shop_links": generator.links(),
        "probe_log": generator.probe_log(urls),
        "redirect_hops": generator.redirects(urls),
        "match_labels": generator.labelled_pairs(),
    }
    published_urls = sorted(
        {url for _, url, _, _ in tables["published_urls"] if url is not None}
    )
    tables["http_responses"] = generator.responses(urls, published_urls)
    for name, rows in tables.items():
        write_parquet(folder / f"{name}.parquet", rows, TABLE_SCHEMAS[name])


class _TableGenerator(random.Random):
    def or_null(self, value, null_probability=0.07):
        return None if self.random() < null_probability else value

    def with_copies(self, rows):
        return rows + self.choices(rows, k=len(rows) // 8)

    def shop(self):
        return SHOPS[0] if self.random() < 0.3 else self.choice(SHOPS)

    def handle(self):
        return self.choice(PLAIN_HANDLES if self.random() < 0.5 else EDGE_CASE_HANDLES)

    def product(self, shop):
        return (
            f"{shop}_{self.choice(NUMBERS)}"
            if self.random() < 0.95
            else self.choice(NUMBERS)
        )

    def statuses(self):
        return self.choice(STATUSES), self.choice(STATUSES + [404] * 8)

    def link(self, shop):
        host = shop if self.random() < 0.85 else self.shop()
        handle = self.handle() if self.random() < 0.85 else self.choice(ENCODED_HANDLES)
        return f"https://{host}/{self.choice(SECTIONS)}/{handle}{self.choice(URL_SUFFIXES)}"

    def products(self):
        rows = []
        for _ in range(220):
            shop = self.shop()
            url = self.link(shop).removeprefix("https://")
            url = self.choice(
                [url] * 15 + ["", "no-slash", f"www.{url}", f"http://{url}"]
            )
            id_prefix = shop if self.random() < 0.9 else self.shop()
            rows.append(tuple(map(self.or_null, (self.product(id_prefix), shop, url))))
        return self.with_copies(rows)

    def observations(self):
        rows = [
            (
                self.shop(),
                self.choice(NUMBERS),
                self.handle(),
                self.choice(BOUNDARY_TIMESTAMPS),
            )
            for _ in range(260)
        ]
        high_churn_rows = [
            (SHOPS[1], "1", self.choice(PLAIN_HANDLES[:3]), ts)
            for ts in BOUNDARY_TIMESTAMPS
        ]
        mirrored_rows = [
            ("mirror.example", *row[1:]) for row in rows if row[0] == SHOPS[2]
        ]
        rows_with_nulls = [tuple(map(self.or_null, row)) for row in rows]
        return self.with_copies(rows_with_nulls + high_churn_rows + mirrored_rows)

    def published(self):
        urls = [self.link(self.shop()) for _ in range(70)] + ["", "\\N"]
        rows = [
            (
                self.product(self.shop()),
                self.or_null(self.choice(urls)),
                *self.choice(RUN_STAMPS),
            )
            for _ in range(110)
        ]
        return self.with_copies(rows)

    def links(self):
        rows = []
        for _ in range(260):
            shop = self.choice([SHOPS[0], *SHOPS[:4], *SHOPS[-4:]])
            url = self.link(shop)
            handle = url.rpartition("/")[2] if self.random() < 0.95 else self.handle()
            rows.append(tuple(map(self.or_null, (shop, url, handle))))
        cross_shop_rows = [(self.shop(), *row[1:]) for row in self.sample(rows, 25)]
        rows = self.with_copies(rows + cross_shop_rows)
        link_numbers = self.sample(range(-50, 1000), len(rows))
        return [(link_no, *row) for link_no, row in zip(link_numbers, rows)]

    def probe_log(self, urls):
        rows = [
            (
                probe_id,
                url.partition("/")[0],
                url,
                self.choice(BOUNDARY_TIMESTAMPS),
                *self.statuses(),
            )
            + (self.or_null(self.randrange(5000)),)
            for probe_id, url in enumerate(self.choices(urls, k=600))
        ]
        return self.with_copies(rows)

    def redirects(self, urls):
        hops = {}
        targets = [self.link(self.shop()) for _ in range(60)]
        edge_case_urls = [
            "no-scheme",
            "https:///x",
            "HTTP://WWW.www.S3.example?x",
            "a://b#c://d",
            None,
        ]
        for source in (
            [f"https://www.{url}" for url in urls] + targets[:35] + edge_case_urls[:-1]
        ):
            without_www = source.replace("www.", "", 1)
            hops[source] = self.choice(
                [*self.sample(targets, 6), without_www, self.choice(edge_case_urls)]
            )
        for name, target in (
            ("long", "https://long.test/products/end"),
            ("lost", None),
        ):
            chain = [f"https://{name}{n}.test/" for n in range(34)]
            hops.update(zip(chain, [*chain[1:], target]))
        statuses = [301] * 8 + [308] * 4 + [302, 307]
        return [
            (source, self.choice(statuses), target) for source, target in hops.items()
        ]

    def responses(self, urls, published_urls):
        start_urls = [
            f"{scheme}://www.{url}" for url in urls for scheme in ("https", "http")
        ]
        request_urls = sorted(
            {url.partition("#")[0] for url in start_urls + published_urls}
        )
        chain = [f"https://chain.test/{n}" for n in range(33)]
        rows = [
            (url, 302, f"/{n + 1}#top", None, 0, 9) for n, url in enumerate(chain[:-1])
        ]
        for url in self.sample(request_urls, len(request_urls) * 9 // 10):
            status = self.or_null(
                self.choice([200, 200, 301, 303, 308, 404, 404, 503, 999])
            )
            location = self.choice(
                [*chain[:5], url, self.choice(request_urls), "", None]
            )
            rows.append((url, status, location, None, None, self.choice(DELAYS)))
        return [*rows, (chain[-1], 200, None, None, None, None)]

    def labelled_pairs(self):
        rows = []
        for pair_id in range(-10, 70):
            shop = self.shop()
            handle = self.handle()
            is_match = self.random() < 0.4
            link = f"https://{shop}/products/{handle}" if is_match else self.link(shop)
            text_fields = map(self.or_null, (f"{shop}/products/{handle}", handle))
            rows.append(
                (
                    pair_id,
                    self.product(shop),
                    *text_fields,
                    link,
                    self.or_null(is_match),
                )
            )
        return rows

    def entry(self, tag, url):
        loc = self.choice([escape(url), f"\n  {escape(url)}\t", f"<![CDATA[{url}]]>"])
        image = (
            "<image:image><image:loc>https://img.example/hat</image:loc></image:image>"
        )
        extra = self.choice(
            ["", "", image, "<!-- <loc>https://old.example/hat</loc> -->"]
        )
        empty_entry = self.choice([""] * 12 + [f"<{tag}/>", f"<{tag}><loc/></{tag}>"])
        return f"{empty_entry}<{tag}>{extra}<loc>{loc}</loc></{tag}>"

    def body(self, root, entries):
        if self.random() < 0.18:
            return self.choice(MALFORMED_BODIES)
        prolog = self.choice(["", '<?xml version="1.0" encoding="UTF-8"?>\n'])
        return f'{prolog}<{root} xmlns="http://schemas.example/0.9">{"".join(entries)}</{root}>\n'

    def documents(self):
        paths = ["sitemap_products_1.xml?from=1&to=2", "fr/sitemap_products_1.xml"]
        paths += [
            "sitemap_collections_1.xml",
            "SITEMAP_PRODUCTS.xml",
            "nested.xml",
            "sitemap.xml",
        ]
        documents = {}
        for shop in SHOPS:
            sitemap_urls = [f"https://{shop}/{path}" for path in paths]
            for url in sitemap_urls[:-1]:
                entries = [
                    self.entry("url", self.link(shop))
                    for _ in range(self.randrange(25))
                ]
                entries += [
                    self.entry("sitemap", self.choice(sitemap_urls[-3:]))
                ] * self.randrange(2)
                documents[url] = self.body("urlset", entries)
            child_urls = [
                *self.choices(sitemap_urls, k=5),
                sitemap_urls[0],
                f"https://{self.shop()}/{paths[0]}",
            ]
            tags = self.choices(["sitemap", "url"], weights=[4, 1], k=len(child_urls))
            documents[sitemap_urls[-1]] = self.body(
                "sitemapindex", map(self.entry, tags, child_urls)
            )
        return [document for document in documents.items() if self.random() < 0.93]
