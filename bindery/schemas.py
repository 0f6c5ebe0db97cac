"""Explicit schemas for the input feeds and header mappings for their raw files.

Schemas are never inferred. Identifiers and report cells are read as strings and cast later, so a
leading zero or a malformed cell never changes a column's type.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(**field_types: DataType) -> StructType:
    """Build a schema of nullable fields in keyword argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def replace_varchar_with_string(schema: StructType) -> StructType:
    """Replace ``varchar(n)`` with ``string``, since tables allow lengths but DataFrames do not."""
    return build_schema(
        **{
            f.name: STRING if isinstance(f.dataType, VarcharType) else f.dataType
            for f in schema
        }
    )


# Column name -> header in the promotion workbook.
PROMO_HEADERS = {
    "campaign_type": "Campaign Type",
    "country": "Country",
    "promo_date": "Promo Date",
    "end_date": "End Date",
    "primary_isbn": "Primary ISBN",
    "promo_price": "Promo Price",
    "retailer": "Retailer",
    "title_list": "Title List",
}

# Column name -> header in the retailer's monthly traffic report.
TRAFFIC_HEADERS = {
    "asin": "ASIN",
    "title": "Product Title",
    "total_gv_pct": "% of Total GVs",
    "change_gv_prior_month": "Change in Glance View - Prior Period",
    "change_gv_last_year": "Change in GV Last Year",
    "uv_prior_month": "Unique Visitors - Prior Period",
    "uv_last_year": "Unique Visitors - Last Year",
    "conv_pctl": "Conversion Percentile",
    "change_conv_prior_month": "Change in Conversion - Prior Period",
    "change_conv_last_year": "Change in Conversion Last Year",
    "fast_track_gv": "Fast Track Glance View",
    "fast_track_gv_prior_month": "Fast Track Glance View - Prior Period",
    "fast_track_gv_last_year": "Fast Track Glance View - Last Year",
}
TRAFFIC_METRICS = tuple(
    name for name in TRAFFIC_HEADERS if name not in ("asin", "title")
)

MARKETS = ("us", "uk", "ca", "in", "au")

# Column name -> header in the deal report.
DEAL_HEADERS = {
    "campaign_id": "Campaign ID",
    "title": "Title",
    "author": "Author",
    "submitted_date": "Submitted Date",
    "featured_date": "Featured Date",
    "end_date": "End Date",
    "category": "Category",
    "deal_cost": "Deal Cost",
    "state": "State",
    **{f"deal_price_{m}": f"Deal Price ({m.upper()})" for m in MARKETS},
    **{
        f"estimated_{m}_subscribers": f"Estimated {m.upper()} Subscribers"
        for m in MARKETS
    },
    **{f"total_clicks_{m}": f"Total Clicks ({m.upper()})" for m in MARKETS},
    **{f"total_sales_{m}": f"Total Sales ({m.upper()})" for m in MARKETS},
    "isbns": "ISBNS",
    "asins": "ASINS",
}

LINK_ARRAY_TYPE = ArrayType(build_schema(name=STRING, url=STRING))

BOOK_DOCUMENT_SCHEMA = build_schema(
    primary_isbn=STRING,
    title=STRING,
    asin=STRING,
    google_id=STRING,
    publisher=STRING,
    bisac_status=STRING,
    series_name=STRING,
    image=STRING,
    print=STRING,
    territories=STRING,
    pub_date=STRING,
    onsaledate=STRING,
    price=STRING,
    format=STRING,
    volume=STRING,
    page_count=STRING,
    apple_ean=STRING,
    description=STRING,
    reviewquote=STRING,
    partner_title=STRING,
    award_winner=STRING,
    bundle=STRING,
    marketingservices=STRING,
    publicdomain=STRING,
    libraryprice=STRING,
    bisacs=ArrayType(STRING),
    legacy_slugs=ArrayType(STRING),
    retailer_site_links=STRING,
)

# Book fields kept as JSON strings because they are objects in some documents and arrays in others.
BOOK_JSON_FIELDS = ("retailer_site_links",)

NEWSLETTER_DOCUMENT_SCHEMA = build_schema(
    primary_isbn=STRING, retailer_links=MapType(STRING, LINK_ARRAY_TYPE)
)

LIST_EXPORT_SCHEMA = build_schema(
    profile_id=STRING,
    email=STRING,
    signup_time=STRING,
    signup_source=STRING,
    country=STRING,
    opens=STRING,
)

FEED_SCHEMAS = {
    "books": StructType([StructField("doc_id", LONG), *BOOK_DOCUMENT_SCHEMA]),
    "newsletter_books": StructType(
        [StructField("entry_id", LONG), *NEWSLETTER_DOCUMENT_SCHEMA]
    ),
    "pricing": build_schema(
        isbn13=STRING, primary_isbn13=STRING, title=STRING, active=INT
    ),
    "kep_titles": build_schema(isbn13=STRING, asin_kep=STRING),
    "retail_catalog": build_schema(asin=STRING, reference_id=STRING, activate=INT),
    "promo_rows": build_schema(
        row_id=LONG, tab=STRING, sheet_index=INT, **dict.fromkeys(PROMO_HEADERS, STRING)
    ),
    "traffic_files": build_schema(
        file_id=LONG, file_name=STRING, landed_at=TIMESTAMP_NTZ, preamble=STRING
    ),
    "traffic_rows": build_schema(
        row_id=LONG, file_id=LONG, **dict.fromkeys(TRAFFIC_HEADERS, STRING)
    ),
    "deal_rows": build_schema(
        row_id=LONG, report_date=DATE, **dict.fromkeys(DEAL_HEADERS, STRING)
    ),
    "subscriber_rows": StructType(
        [*build_schema(row_id=LONG, export_date=DATE), *LIST_EXPORT_SCHEMA]
    ),
    "mail_messages": build_schema(
        message_id=LONG,
        sender=STRING,
        subject=STRING,
        received=TIMESTAMP_NTZ,
        unread=BooleanType(),
        body=STRING,
        attachments=ArrayType(STRING),
    ),
    "landed_files": build_schema(
        file_id=LONG, file_path=STRING, landed_at=TIMESTAMP_NTZ, content=BinaryType()
    ),
    "mail_attachments": build_schema(
        attachment_id=LONG,
        message_id=LONG,
        position=INT,
        file_name=STRING,
        content=BinaryType(),
    ),
}
