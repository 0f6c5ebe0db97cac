"""Parse retailer links from a top-level JSON array or an object of arrays keyed by site number."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    from_json,
    lit,
    rlike,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from bindery.functions import ColumnOrName, as_column
from bindery.functions.json_text import is_json_value, parse_variant
from bindery.schemas import LINK_ARRAY_TYPE


def parse_sites(text: ColumnOrName, sites: Sequence[str]) -> Column:
    """Parse link lists as a variant, returning null unless the text is exactly one JSON value.

    Variants do not support duplicate keys. JSON containing them is rebuilt from the arrays for
    ``sites`` or from its top-level array, keeping the last value for each key.
    """

    def parse_links(items: Column) -> Column:
        return transform(
            items, lambda item: from_json(item, LINK_ARRAY_TYPE.elementType)
        )

    site_arrays = [from_json(text, f"`{site}` array<string>")[site] for site in sites]
    links_by_site = struct(
        *(parse_links(items).alias(site) for site, items in zip(sites, site_arrays))
    )
    deduped_json = when(
        rlike(text, lit(r"\A\s*\{")),
        to_json(links_by_site, {"ignoreNullFields": "false"}),
    ).otherwise(to_json(parse_links(from_json(text, "array<string>"))))
    return coalesce(
        parse_variant(text), when(is_json_value(text), try_parse_json(deduped_json))
    )


def get_site_links(variant: ColumnOrName, site: str | None) -> Column:
    """Return the link array for ``site`` (the top-level array for ``None``), or null if absent."""
    return try_variant_get(
        variant, "$" if site is None else f"$['{site}']", LINK_ARRAY_TYPE.simpleString()
    )


def coalesce_site_links(variant: ColumnOrName, sites: Sequence[str]) -> Column:
    """Return the first non-null array among ``sites``, even if empty, else the top-level array."""
    return coalesce(*(get_site_links(variant, site) for site in (*sites, None)))


def placeholder_links(value: str | None) -> Column:
    """Build a one-link array with ``value`` in both fields so books without links stay in the feed."""
    placeholder = lit(value).cast("string")
    return array(struct(placeholder.alias("name"), placeholder.alias("url")))


def normalize_links(
    name: ColumnOrName = "name", url: ColumnOrName = "url"
) -> list[Column]:
    """Alias link fields as ``retailer`` and ``product_uri``. The URL is null if the name is null."""
    name = as_column(name)
    return [
        name.alias("retailer"),
        when(name.isNotNull(), as_column(url)).alias("product_uri"),
    ]
