"""Generate small random test feeds from pools of synthetic edge-case values.

The pools are small to force duplicate keys and collisions, and include null, '' and malformed values.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from bindery.schemas import (
    DEAL_HEADERS,
    FEED_SCHEMAS,
    PROMO_HEADERS,
    TRAFFIC_HEADERS,
    TRAFFIC_METRICS,
)
from tests.raw_files import build_csv_bytes, build_preamble, build_workbook_bytes

MISSING_VALUES = [None, ""]
ISBNS = [f"97900000000{n:02}" for n in range(24)] + [
    "979-0000000001",
    "9790000000018.0",
    " 9790000000001",
    "nan",
    *MISSING_VALUES,
]
ASINS = [f"B{n:02}" for n in range(30)] + ["b01", " B02", *MISSING_VALUES]
TITLES = [
    *(f"The {word} Mill" for word in ("Red", "Rod", "Road", "Old", "Glass", "Paper")),
    "the red mill ",
    "The  Red Mill",
    "Café: A Life!",
    "Cafe\u0301: A Life!",
    'Œuvre, "Straße" \\ Łódź',
    "Two\r\nlines\n",
    "Мельница 📚",
    "Мельница 📖",
    "📚" * 255,
    "x" * 256,
    "a",
    " ",
    "None",
    *MISSING_VALUES,
]
NUMBERS = [
    "0",
    "1",
    "2",
    "4",
    "3.9",
    " 7 ",
    "+5.",
    "-.5",
    "1.995",
    "1.99",
    "120.0",
    "1,024",
    "1e3",
]
NUMBERS += [
    "$2.50",
    "NaN",
    "3\n",
    "\t3",
    ".",
    "999999.995",
    "99999999.995",
    "9" * 19,
    *MISSING_VALUES,
]
METRICS = [
    "1,234.5%",
    "0.25%",
    "0.25%",
    "-3.2%",
    "(3.2%)",
    "<0.01%",
    "3.%",
    ".5",
    "0",
    "−2.5%",
]
METRICS += ["-$5", "1e5", "1.2.3", "1 2", "—", "-", "-,5", " ", *MISSING_VALUES]
FLAGS = ["Yes", "No", "yes", " Yes", "Y", "true", "false", *MISSING_VALUES]
SHOPS = ["Quill", "quill", "B&N", "Barnes & Noble", "Lirébo"]
URLS = ["https://a.example/1", 'https://a.example/"2"', *MISSING_VALUES]
SUBJECTS = [
    "FIC001000",
    "FIC002000",
    "HIS001000",
    "fic001000",
    "FI",
    "nan",
    "None",
    *MISSING_VALUES,
]
EMAILS = [
    "a@x.example",
    " A@X.example ",
    "É@x.example",
    "b+t@y.example",
    "c@z",
    "d@.z",
    "e@z.",
]
EMAILS += [
    "f@.a.b",
    "@x.example",
    "g@h@x.example",
    "i j@x.example",
    "k@x.example\n",
    "l@ ",
]
EMAILS += ["m" * 250 + "@x.example", '"n",o@x.example', *MISSING_VALUES]
EDGE_CASE_JSON = [
    "{}",
    "[]",
    " [ ] ",
    "7",
    '"6"',
    "null",
    '{"6": [',
    "[] x",
    "[7, null]",
    *MISSING_VALUES,
]
TABS = ["March 2019", "May 2020 b", "Ocotober 2018", "form 2019"] * 3
TABS += ["October 2018", "March  2019", "Form 2020", "Metadata", "Ideas", ""]
SENDER = "marketing@publisher.example"


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each feed to ``data_dir`` as Parquet. Omitted feeds are empty and missing fields are null."""
    for name, schema in FEED_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every feed, in random order."""
    generator = _RandomDataGenerator(seed)
    table_specs = {
        "books": (generator.book, 60),
        "newsletter_books": (generator.newsletter, 30),
        "pricing": (generator.edition, 45),
        "kep_titles": (generator.retired_asin, 20),
        "retail_catalog": (generator.listing, 30),
        "promo_rows": (generator.promotion, 300),
        "traffic_files": (generator.traffic_file, 30),
        "traffic_rows": (generator.traffic_line, 900),
        "deal_rows": (generator.deal, 200),
        "subscriber_rows": (generator.subscriber, 120),
        "mail_messages": (generator.message, 150),
        "landed_files": (generator.landed_file, 30),
        "mail_attachments": (generator.attachment, 600),
    }
    tables = {
        name: generator.table(name, make_row, n_rows)
        for name, (make_row, n_rows) in table_specs.items()
    }
    tables["mail_messages"] += tables["mail_messages"][:30]
    return tables


class _RandomDataGenerator(random.Random):
    def table(self, name, make_row, n_rows):
        """Generate rows, about a third of which duplicate an earlier row with up to two fields changed."""
        rows = [make_row()]
        while len(rows) < n_rows:
            row = make_row()
            if name != "landed_files" and self.random() < 1 / 3:
                row = self.choice(rows) | dict(
                    self.sample(list(row.items()), self.randint(0, 2))
                )
            rows.append(row)
        key_column = FEED_SCHEMAS[name].names[0]
        rows = [{key_column: row_id} | row for row_id, row in enumerate(rows, 1)]
        return self.sample(rows, len(rows))

    def pick(self, **pools):
        return {name: self.choice(pool) for name, pool in pools.items()}

    def some(self, pool, max_items=3):
        return (
            None
            if self.random() < 0.15
            else self.choices(pool, k=self.randint(0, max_items))
        )

    def comma_list(self, pool):
        items = self.some(pool)
        return (
            None
            if items is None
            else self.choice([",", ",", ", ", "\xa0,\t"]).join(items)
        )

    def links(self):
        return self.some(
            [self.pick(name=SHOPS + MISSING_VALUES, url=URLS) for _ in range(3)]
        )

    def sites(self):
        return {site: self.links() for site in self.sample("613", self.randint(1, 3))}

    def book(self):
        links = [
            json.dumps(self.sites()),
            json.dumps(self.links()),
            self.choice(EDGE_CASE_JSON),
        ]
        flag_columns = (
            "award_winner",
            "bundle",
            "marketingservices",
            "publicdomain",
            "libraryprice",
        )
        return self.pick(
            primary_isbn=ISBNS,
            title=TITLES,
            asin=ASINS,
            publisher=["North", "north", *MISSING_VALUES],
            series_name=["Mills", "Tides", "Maps", *MISSING_VALUES],
            description=[
                "<p>a &amp; b</p>",
                "a<b\nc>d <i",
                "a<b\rc>d",
                ' "q", \\ ',
                *MISSING_VALUES,
            ],
            reviewquote=TITLES,
            partner_title=[None, None, None, None, "false", ""],
            bisacs=[self.some(SUBJECTS, 5)],
            legacy_slugs=[self.some(["the-red-mill", "Old Name", *MISSING_VALUES], 1)],
            retailer_site_links=links,
            **dict.fromkeys(flag_columns, FLAGS),
            **dict.fromkeys(("price", "volume", "page_count", "apple_ean"), NUMBERS),
        )

    def newsletter(self):
        return self.pick(
            primary_isbn=ISBNS, retailer_links=[self.sites()] * 4 + [{}, None]
        )

    def edition(self):
        return self.pick(
            isbn13=ISBNS, primary_isbn13=ISBNS, title=TITLES, active=[1, 1, 0, None]
        )

    def retired_asin(self):
        return self.pick(isbn13=ISBNS, asin_kep=ASINS)

    def listing(self):
        return self.pick(asin=ASINS, reference_id=ISBNS, activate=[1, 1, 1, 0, 2, None])

    def promotion(self):
        dates = [
            str(date(2020, 11, 20) + timedelta(self.randrange(40))) for _ in range(2)
        ]
        malformed_dates = [
            "TBD",
            "tbd",
            "2020-02-30",
            "2020-1-5",
            " 2020-12-01",
            *MISSING_VALUES,
        ]
        return self.pick(
            tab=TABS,
            sheet_index=[0],
            campaign_type=["Deal", "Deal", "Deal", "deal", "c" * 101, *MISSING_VALUES],
            country=[self.comma_list(["US", "US", "UK", "us", ""])],
            promo_date=[min(dates)] * 30 + dates + malformed_dates,
            end_date=[max(dates), min(dates)] * 15 + malformed_dates,
            primary_isbn=ISBNS[:4] * 8 + ISBNS,
            promo_price=["0", "1.99", "2"] * 6 + NUMBERS,
            retailer=[self.comma_list([*SHOPS, "", "r" * 95 + "B&N"])],
            title_list=["A", "B", "C", *MISSING_VALUES],
        )

    def traffic_file(self):
        months = [date(2020, month, 1) for month in (5, 6, 9, 10, 11, 12)] * 2
        months += [
            date(2019, 12, 1),
            date(2017, 12, 1),
            date(2021, 1, 1),
            date(2020, 4, 15),
        ]
        month = self.choice(months)
        preambles = [build_preamble(month)] * 15 + [
            build_preamble(months[0]),
            build_preamble(month)[:40],
            *MISSING_VALUES,
        ]
        return self.pick(
            file_name=[f"traffic_{month:%Y%m%d}.csv"] * 15
            + ["traffic_20200231.csv", "t.csv"],
            landed_at=[
                datetime(2020, 7, 19),
                datetime(2020, 7, 20),
                datetime(2021, 1, 5),
            ],
            preamble=preambles,
        )

    def traffic_line(self):
        metrics = dict.fromkeys(TRAFFIC_METRICS, METRICS)
        return self.pick(file_id=range(5, 33), asin=ASINS, title=TITLES, **metrics)

    def deal(self):
        dates = ["11/25/2020", "12/1/2020", "12/01/2020", "12/9/2020", "3/4/2019"] * 3
        dates += ["1/5/19", "2/30/2019", "12/1/2020 ", *MISSING_VALUES]
        isbns = self.comma_list([isbn or "" for isbn in ISBNS])
        pools = dict.fromkeys(DEAL_HEADERS, NUMBERS) | {
            "report_date": [
                date(2020, 12, 20),
                date(2021, 1, 5),
                *[date(2021, 1, 19)] * 2,
            ],
            "campaign_id": [str(n) for n in range(30)] + NUMBERS,
            "title": [
                *TITLES,
                "The Rad Mil",
                "Teh Old Mill",
                "Мельница",
                "b",
                "Unknown",
            ],
            "author": ["Ann", "Bo", *MISSING_VALUES],
            "category": ["Crime", "crime", *MISSING_VALUES],
            "state": ["Completed"] * 5 + ["Running", *MISSING_VALUES],
            "isbns": [isbns, f'="{isbns or ""}"'],
            "asins": [self.comma_list([asin or "" for asin in ASINS])],
        }
        date_pools = dict.fromkeys(
            ("submitted_date", "featured_date", "end_date"), dates
        )
        return self.pick(**pools | date_pools)

    def subscriber(self):
        timestamps = [
            "2020-03-08 02:30:00",
            "2019-12-31 23:59:59",
            "2020-02-30 00:00:00",
            "05/25/2020",
        ]
        return self.pick(
            export_date=[date(2020, month, 20) for month in (8, 9, 10, 12)],
            profile_id=[f"p{n}" for n in range(20)]
            + ["P1", "p" * 256, *MISSING_VALUES],
            email=EMAILS + EMAILS[:1] * 20,
            signup_time=timestamps + MISSING_VALUES,
            signup_source=["site", *MISSING_VALUES],
            country=["US", "UK", None],
            opens=NUMBERS,
        )

    def message(self):
        report_date = self.choice(
            [date(2021, 1, 19), date(2021, 1, 20), date(2020, 9, 30)] * 2
        )
        subject = f"FW: Featured Deal Results CSV ({report_date})"
        subjects = [subject] * 6 + [
            f"RE: {subject}",
            f"{subject} again",
            subject.lower(),
            None,
        ]
        subjects += [
            f"{subject}\n",
            subject + subject.replace("19", "18"),
            subject[:-3] + "41)",
        ]
        noon = datetime(report_date.year, report_date.month, report_date.day, 12)
        bodies = [
            "verification code: 12345678",
            "a verification code: 📚1",
            "verification code: ",
        ]
        return self.pick(
            sender=[SENDER] * 10
            + [SENDER.upper(), "a@x.example", "b@x.example", *MISSING_VALUES],
            subject=subjects,
            received=[noon + timedelta(days) for days in range(-3, 4)] + [None],
            unread=[True, True, True, False, None],
            body=[*bodies, "Verification code: 1", *MISSING_VALUES],
            attachments=[self.some(["r.csv", "s.csv", None])],
        )

    def landed_file(self):
        file_name = self.traffic_file()["file_name"]
        path, make_content = self.choice(
            [
                ("promos/grid.xlsx", self.workbook),
                (f"traffic/account/{file_name}", lambda: self.report(file_name)),
                ("lists/list.csv", self.export),
                ("dumps/books.jsonl", self.dump),
            ]
        )
        landed_at = datetime(2021, 1, 10) + timedelta(minutes=30 * self.randrange(6))
        content = self.choice([make_content()] * 6 + [b"", b"\n"])
        return {"file_path": path, "landed_at": landed_at, "content": content}

    def attachment(self):
        columns = self.sample(list(DEAL_HEADERS), len(DEAL_HEADERS))
        rows = [
            [*map(self.deal().get, columns)][: self.choice([5, 31, 31])]
            for _ in range(4)
        ]
        complete_csv = self.csv([[*map(DEAL_HEADERS.get, columns), "Title"], *rows])
        invalid_contents = [
            complete_csv[: self.randrange(len(complete_csv))],
            b"",
            b"\x89PNG",
            self.export(),
        ]
        contents = [complete_csv] * 8 + invalid_contents
        return self.pick(
            message_id=range(1, 151), position=[0, 0, 0, 1], content=contents
        )

    def sheet(self, headers, make_row):
        columns = self.sample(list(headers), len(headers) - self.randint(0, 1))
        rows = [make_row() for _ in range(self.randrange(12))]
        data_rows = [["note", *(row[column] for column in columns)] for row in rows]
        return [["Notes", *(headers[column] for column in columns)], *data_rows]

    def csv(self, records, first_line=None):
        csv_options = self.pick(
            line_end=["\n", "\r\n"], quote_all=[True, False], mark=[True, False]
        )
        content = build_csv_bytes(records, first_line=first_line, **csv_options)
        return self.choice([content, content.rstrip(b"\r\n")])

    def workbook(self):
        tabs = self.sample(sorted(set(TABS)), 4)
        sheets = {tab: self.sheet(PROMO_HEADERS, self.promotion) for tab in tabs}
        return build_workbook_bytes(sheets, shared=self.random() < 0.5)

    def report(self, file_name):
        file_date = (
            f"{file_name[8:12]}-{file_name[12:14]}-01"
            if file_name.startswith("traffic_")
            else "2020-05-01"
        )
        stated_date = self.choice(
            [date.fromisoformat(file_date)] * 4 + [date(2020, 5, 1)]
        )
        return self.csv(
            self.sheet(TRAFFIC_HEADERS, self.traffic_line), build_preamble(stated_date)
        )

    def export(self):
        records = [self.some([*TITLES, *EMAILS, "NULL"], 4) or [] for _ in range(12)]
        return self.csv([["Id"], *records])

    def dump(self):
        lines = []
        for _ in range(8):
            overrides = self.pick(
                volume=[3, 3.0], apple_ean=[9790000000001.0], partner_title=[False]
            )
            overrides |= self.pick(
                bisacs=["FIC", {"a": [1]}, [1.5, None]], unknown=[{"title": "x"}]
            )
            book = self.book() | {
                "retailer_site_links": self.choice([self.sites(), self.links()])
            }
            line = json.dumps(
                book | dict(self.sample(list(overrides.items()), 2)), ensure_ascii=False
            )
            truncated = line[: self.randrange(len(line))]
            malformed = [truncated, line + line, f"{line},{line}", f"[{line}]"]
            lines.append(
                self.choice(
                    [line] * 9 + [line + "\r", "", " ", "null", "{}", *malformed]
                )
            )
        return "\n".join(lines).encode()
